CREATE TABLE Directors (
  id STRING,
  name STRING,
  PRIMARY KEY (id) NOT ENFORCED
)
TBLPROPERTIES ('topic' = 'directors', 'key.format' = 'raw', 'value.format' = 'json')
