"""DuckDB reference queries for the jobs in ``publishing``."""

from wakeline.jobs.common_sql import (
    FINAL_VIEW,
    VIEW_COLUMNS,
    ONE_WEEK_TTL_PREDICATE,
    ordered_distinct_expr,
    parse_records_sql,
    topic_logs,
    view_changes,
)
from wakeline.plans.catalog import WATCHED_TITLE

_SOURCE_COLUMNS = "topic, partition_no, log_offset"
_MESSAGES_WITH_SOURCE = f"caused AS (SELECT {_SOURCE_COLUMNS}, messages.* FROM messages JOIN good USING (seq))"
_WITH_MESSAGES = f"WITH {topic_logs()}, {view_changes()}, {_MESSAGES_WITH_SOURCE}"

RUN_TABLE_MODE = f"""{_WITH_MESSAGES}
SELECT kind, {_SOURCE_COLUMNS}, id, director, movie, true AS nominated, event_ts, updated_by FROM caused"""

PUBLISH_JOIN_TOPIC = f"""{_WITH_MESSAGES}
SELECT {_SOURCE_COLUMNS}, id, false AS is_tombstone, director, movie, true AS nominated, event_ts, updated_by
FROM caused WHERE kind IN ('+I', '+U')
UNION ALL BY NAME
SELECT {_SOURCE_COLUMNS}, id, true AS is_tombstone FROM caused WHERE kind = '-D'"""

RESUME_AFTER_STOP = f"""{_WITH_MESSAGES}
SELECT id, count(*) FILTER (kind != '-D') AS upserts, count(*) FILTER (kind = '-D') AS tombstones,
  arg_max_null(IF(kind = '-D', NULL, director), seq) AS director,
  arg_max_null(IF(kind = '-D', NULL, movie), seq) AS movie
FROM caused WHERE kind != '-U' GROUP BY id"""


def _run_mode_sql(stream_name: str, predicate: str) -> str:
    message_columns = f"{_SOURCE_COLUMNS}, kind, id, director, movie"
    return f"""{_WITH_MESSAGES},
sent AS (FROM caused WHERE {predicate}),
watched AS (
  SELECT *, list(struct_pack(value := director)) OVER (ORDER BY seq, id) AS seen
  FROM sent WHERE kind IN ('+I', '+U') AND movie = '{WATCHED_TITLE}'
)
SELECT '{stream_name}' AS stream_name, {message_columns} FROM sent
UNION ALL BY NAME
SELECT 'numDeleteEventsStream' AS stream_name, {message_columns},
  row_number() OVER (ORDER BY seq, id) AS removals
FROM sent WHERE kind IN ('-U', '-D')
UNION ALL BY NAME
SELECT 'directorsHistory' AS stream_name, {message_columns}, {ordered_distinct_expr("seen")} AS directors
FROM watched"""


RUN_RETRACT_MODE = _run_mode_sql("queryRetractStream", "true")

RUN_UPSERT_MODE = _run_mode_sql("queryUpsertStream", "kind != '-U'")

_MINI_BATCHES = """
SELECT seq, struct_pack(
  window_start,
  batch_no := ((row_number() OVER (PARTITION BY window_start ORDER BY seq) - 1) // 5000)::INT
) AS step
FROM (SELECT seq, time_bucket(INTERVAL 5 SECONDS, log_ts) AS window_start FROM good)"""

STREAM_MINI_BATCH_JOIN = f"""
WITH {topic_logs()}, {view_changes(_MINI_BATCHES)}
SELECT unnest(step), kind, movie_id, {VIEW_COLUMNS}
FROM messages JOIN steps USING (seq) WHERE kind != '-U'"""

STREAM_JOIN_LOG_TIME_TTL = f"""
WITH {topic_logs()}, {view_changes(remembered=ONE_WEEK_TTL_PREDICATE)}, {_MESSAGES_WITH_SOURCE}
SELECT {_SOURCE_COLUMNS}, kind, {VIEW_COLUMNS} FROM caused WHERE kind != '-U'"""

_SELECT_WITH_EVENT_TS = """SELECT DISTINCT * EXCLUDE (metadata, event_ts), metadata.table_name,
  coalesce(date_trunc('millisecond', event_ts), TIMESTAMP '1970-01-01') AS event_ts"""

JOIN_TOPICS_BY_OFFSET = f"""
WITH m AS ({_SELECT_WITH_EVENT_TS} FROM movie_changes), d AS ({_SELECT_WITH_EVENT_TS} FROM director_changes), {FINAL_VIEW}
SELECT movie_id, {VIEW_COLUMNS} FROM final_view"""

# Records that match the schemas declared in plans/sql/credits, which do not require metadata.
_SOURCE_TABLES = f"""
good AS (
  SELECT *, row_number() OVER (ORDER BY log_ts, {_SOURCE_COLUMNS}) AS seq, doc ->> '$.name' AS name,
    doc ->> '$.directorId' AS ref, (doc ->> '$.nominatedToOscar') = 'true' AS nominated
  FROM {parse_records_sql("topic_records")}
  WHERE key IS NOT NULL AND (record_value IS NULL
    OR json_type(doc, '$.id') = 'VARCHAR' AND (doc ->> '$.id') = key
      AND json_type(doc, '$.name') IN ('NULL', 'VARCHAR')
      AND (topic = 'directors' OR json_type(doc, '$.directorId') IN ('NULL', 'VARCHAR')
        AND json_type(doc, '$.nominatedToOscar') IN ('NULL', 'BOOLEAN')))
),
m AS (FROM good WHERE topic = 'movies'),
d AS (FROM good WHERE topic = 'directors')"""


def _credit_row_expr(
    movie: str,
    director: str,
    predicate: str = "@.nominated",
    title_expr: str = "@.name",
) -> str:
    return f"""CASE WHEN {predicate} AND {director}.doc IS NOT NULL THEN struct_pack(
      director_id := {director}.key, movie := {title_expr}, director := {director}.name
    ) END""".replace("@", movie)


_CHANGE_COLUMNS = """CASE WHEN old IS NULL THEN '+I' WHEN new IS NULL THEN '-D' ELSE '+U' END AS kind,
  movie_id, new.director_id, new.movie, new.director
FROM compared WHERE old IS DISTINCT FROM new"""

SQL_PUBLISH_TOPIC = f"""WITH {_SOURCE_TABLES},
touched AS (
  SELECT seq, {_SOURCE_COLUMNS}, key AS movie_id FROM m
  UNION
  SELECT d.seq, d.topic, d.partition_no, d.log_offset, linked.key
  FROM d JOIN (SELECT DISTINCT key, ref FROM m) linked ON linked.ref = d.key
),
compared AS (
  SELECT t.*, {_credit_row_expr("m0", "d0")} AS old, {_credit_row_expr("m1", "d1")} AS new
  FROM touched t
  ASOF LEFT JOIN m m0 ON m0.key = t.movie_id AND t.seq > m0.seq
  ASOF LEFT JOIN d d0 ON d0.key = m0.ref AND t.seq > d0.seq
  ASOF LEFT JOIN m m1 ON m1.key = t.movie_id AND t.seq >= m1.seq
  ASOF LEFT JOIN d d1 ON d1.key = m1.ref AND t.seq >= d1.seq
)
SELECT {_SOURCE_COLUMNS}, {_CHANGE_COLUMNS}"""

REDEPLOY_EDITED_QUERY = f"""WITH {_SOURCE_TABLES},
compared AS (
  SELECT last_m.key AS movie_id, {_credit_row_expr("last_m", "last_d")} AS old,
    {_credit_row_expr("last_m", "last_d", "@.name IS NOT NULL", "split_part(@.name, ':', 1)")} AS new
  FROM (FROM m QUALIFY seq = max(seq) OVER (PARTITION BY key)) last_m
  JOIN (FROM d QUALIFY seq = max(seq) OVER (PARTITION BY key)) last_d ON last_d.key = last_m.ref
)
SELECT {_CHANGE_COLUMNS}"""
