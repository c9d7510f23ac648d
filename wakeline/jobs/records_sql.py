"""DuckDB SQL reference queries for the jobs in ``records``."""

from wakeline.jobs.common_sql import (
    FINAL_VIEW,
    OUTPUT_RECORDS,
    validated_inputs_cte,
    changelog_messages_ctes,
    topic_logs,
)

DECODE_MOVIES = f"WITH {topic_logs()} SELECT * EXCLUDE (seq, log_ts) FROM m"

STREAM_DECODE_DIRECTORS = f"WITH {topic_logs()} SELECT * EXCLUDE (seq, log_ts) FROM d"

QUARANTINE_BAD_RECORDS = f"""
WITH {validated_inputs_cte()}
SELECT topic, partition_no, log_offset, reason,
  IF(reason = 'missing_field', absent, []) AS missing_fields
FROM checked WHERE reason IS NOT NULL"""

QUARANTINE_TRIAGE = f"""
WITH {validated_inputs_cte()}
SELECT topic, key AS key_text, partition_no, log_offset, reason,
  lag(IF(reason IS NULL, record_value IS NOT NULL, NULL), 1, false IGNORE NULLS) OVER per_key
    AS shows_older_row
FROM checked WHERE key IS NOT NULL
WINDOW per_key AS (PARTITION BY topic, key ORDER BY log_ts, partition_no, log_offset)
QUALIFY reason IS NOT NULL AND lead(log_offset) OVER per_key IS NULL"""

BACKFILL_VIEW_TABLE = f"""
WITH {topic_logs()}, {FINAL_VIEW}
SELECT movie_id, id, director, movie, true AS nominated,
  struct_pack(event_ts, updated_by) AS metadata
FROM final_view"""

DECODE_OUTPUT_RECORDS = f"""
WITH {OUTPUT_RECORDS} SELECT * EXCLUDE (seq, new_row), unnest(new_row) FROM output"""

_KEYED_ROW = "IF(new_row IS NULL, NULL, struct_insert(new_row, id := id))"

OUTPUT_TOPIC_TO_RETRACT = f"""
WITH {OUTPUT_RECORDS}, {changelog_messages_ctes("output WHERE status != 'bad'", "id", _KEYED_ROW)}
SELECT topic, partition_no, log_offset, kind, messages.id, director, movie, nominated, event_ts,
  updated_by
FROM messages JOIN output USING (seq)"""

MATERIALIZE_OUTPUT_TOPIC = f"""
WITH {OUTPUT_RECORDS},
ruling AS (FROM output WHERE status != 'bad' QUALIFY seq = max(seq) OVER (PARTITION BY id))
SELECT id, unnest(new_row) FROM ruling WHERE status = 'upsert'"""

CONSUME_OUTPUT_TOPIC = """
SELECT DISTINCT topic, partition_no, log_offset,
  try(decode(record_key)) AS key_text, try(decode(record_value)) AS value_text,
  octet_length(record_key) AS key_bytes, octet_length(record_value) AS value_bytes
FROM output_records"""
