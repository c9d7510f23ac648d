"""DuckDB reference queries for the jobs in ``housekeeping``."""

_WITH_RECORDS = """
WITH r AS (
  SELECT *, record_value IS NULL AS is_tombstone, max(log_ts) OVER () AS latest_ts,
    coalesce(octet_length(record_key), 0) + coalesce(octet_length(record_value), 0) AS record_bytes
  FROM (SELECT DISTINCT * FROM topic_records)
)"""

CLEAN_TOPICS = f"""{_WITH_RECORDS},
segmented AS (
  SELECT *, sum(record_bytes) OVER tail > 1024 AND row_number() OVER tail > 1 AS closed
  FROM r WINDOW tail AS (PARTITION BY topic, partition_no ORDER BY log_offset DESC)
),
marked AS (
  SELECT *, closed AND record_key IS NOT NULL AND log_offset
    < max(log_offset) OVER (PARTITION BY topic, partition_no, record_key, closed) AS superseded
  FROM segmented
)
SELECT topic, partition_no, log_offset, log_ts, is_tombstone, record_bytes FROM marked
WINDOW part AS (PARTITION BY topic, partition_no)
QUALIFY NOT closed OR 10 * count_if(superseded) OVER part < count_if(closed) OVER part
  OR NOT (superseded OR is_tombstone AND log_ts < latest_ts - INTERVAL 300000 MILLISECONDS)"""

EXPIRE_TOMBSTONES = """
SELECT topic, partition_no, log_offset, log_ts, try(decode(record_key)) AS key_text,
  record_value IS NULL AS is_tombstone
FROM (SELECT DISTINCT * FROM output_records)
QUALIFY record_key IS NULL
  OR log_offset = max(log_offset) OVER (PARTITION BY topic, partition_no, record_key)
    AND NOT (is_tombstone AND log_ts < max(log_ts) OVER () - INTERVAL 7 DAYS)"""

DIRTY_RATIO = f"""{_WITH_RECORDS},
marked AS (
  SELECT *, record_key IS NOT NULL
    AND log_offset < max(log_offset) OVER (PARTITION BY topic, partition_no, record_key) AS stale
  FROM r
)
SELECT topic, partition_no, count(*) AS records, count(*) FILTER (stale) AS superseded,
  sum(IF(stale, record_bytes, 0))::BIGINT AS superseded_bytes, superseded / records AS dirty_ratio,
  10 * superseded >= records AS eligible
FROM marked GROUP BY topic, partition_no"""

KEY_PARTITION_AUDIT = f"""{_WITH_RECORDS}
SELECT topic, hex(record_key) AS key_hex, any_value(try(decode(record_key))) AS key_text,
  list_sort(list(DISTINCT partition_no)) AS partition_nos, count(*) AS records,
  last(partition_no ORDER BY log_ts, partition_no, log_offset) AS latest_partition
FROM r WHERE record_key IS NOT NULL
GROUP BY topic, record_key HAVING count(DISTINCT partition_no) > 1"""

MISSED_DELETES = f"""{_WITH_RECORDS},
ruling AS (
  FROM r QUALIFY log_offset = max(log_offset) OVER (PARTITION BY topic, partition_no, record_key)
),
held AS (
  FROM r JOIN consumer_offsets USING (topic, partition_no) WHERE log_offset < next_offset
  QUALIFY log_offset
    = max(log_offset) OVER (PARTITION BY consumer_group, topic, partition_no, record_key)
)
SELECT consumer_group, topic, partition_no, ruling.log_offset AS tombstone_offset,
  held.log_offset AS held_offset, try(decode(record_key)) AS key_text
FROM held JOIN ruling USING (topic, partition_no, record_key)
WHERE NOT held.is_tombstone AND ruling.is_tombstone
  AND ruling.log_ts < ruling.latest_ts - INTERVAL 7 DAYS"""

CONSUMER_BACKLOG = f"""{_WITH_RECORDS}
SELECT consumer_group, c.topic, c.partition_no, count(log_offset) AS unread,
  count(*) FILTER (is_tombstone) AS unread_tombstones, count(DISTINCT record_key) AS unread_keys,
  min(log_ts) AS oldest_ts,
  coalesce(oldest_ts >= max(latest_ts) - INTERVAL 7 DAYS, true) AS within_retention
FROM consumer_offsets c
LEFT JOIN r ON r.topic = c.topic AND r.partition_no = c.partition_no AND log_offset >= next_offset
GROUP BY consumer_group, c.topic, c.partition_no"""
