CREATE TABLE Movies (
  id STRING,
  name STRING,
  directorId STRING,
  nominatedToOscar BOOLEAN,
  PRIMARY KEY (id) NOT ENFORCED
)
TBLPROPERTIES ('topic' = 'movies', 'key.format' = 'raw', 'value.format' = 'json')
