"""DuckDB reference queries for the jobs in ``event_files``."""

from wakeline.jobs.common_sql import VIEW_COLUMNS, topic_logs, view_changes

_SPLIT_RECORDS = """
cut AS (
  SELECT *, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
  FROM (SELECT topic, file_no, sent_ts, string_split(file_text, '~') AS parts FROM event_files)
),
pieces AS (
  SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY file_no, place) - 1 AS log_offset,
    file_no, sent_ts AS log_ts,
    nullif(regexp_extract(piece, '^([^|]*)[|]', 1), '') AS record_key,
    nullif(regexp_replace(piece, '^[^|]*[|]', ''), '') AS record_value
  FROM cut WHERE piece != ''
)"""

PRODUCE_EVENT_FILES = f"WITH {_SPLIT_RECORDS} FROM pieces"

EVENT_FILES_TO_VIEW = f"""
WITH {_SPLIT_RECORDS},
produced AS (
  SELECT * REPLACE (encode(record_key) AS record_key, encode(record_value) AS record_value),
    0 AS partition_no
  FROM pieces
), {topic_logs("produced", "file_no, log_offset")}, {view_changes()}
SELECT {VIEW_COLUMNS} FROM messages WHERE kind != '-U'
QUALIFY seq = max(seq) OVER (PARTITION BY id) AND kind != '-D'"""

STREAM_EVENT_FILES = f"""
WITH {_SPLIT_RECORDS}
SELECT topic, record_key, record_value, file_no FROM pieces WHERE record_key IS NOT NULL
QUALIFY log_offset = max(log_offset) OVER (PARTITION BY topic, record_key)
  AND record_value IS NOT NULL"""
