"""DuckDB reference queries for the jobs in ``changelogs``."""

from wakeline.jobs.common_sql import (
    DIRECTOR_RECORDS,
    MOVIE_RECORDS,
    changelog_messages_ctes,
)

_MOVIE_COLUMNS = "movie_name, nominated, director_id, event_ts, table_name"
_MOVIE_ROW = f"IF(is_delete, NULL, struct_pack(movie_id, {_MOVIE_COLUMNS}))"
_DIRECTOR_ROW = (
    "IF(is_delete, NULL, struct_pack(director_id, director_name, event_ts, table_name))"
)
_TITLE_ROW = "IF(nominated AND NOT is_delete, struct_pack(movie_id, movie_name), NULL)"

NORMALIZE_CHANGELOG = f"""
WITH {MOVIE_RECORDS}, {changelog_messages_ctes("m", "movie_id", _MOVIE_ROW)} FROM messages"""

STREAM_NORMALIZE_CHANGELOG = f"""
WITH {DIRECTOR_RECORDS}, {changelog_messages_ctes("d", "director_id", _DIRECTOR_ROW)} FROM messages"""

FILTER_CHANGELOG = f"""
WITH {MOVIE_RECORDS}, {changelog_messages_ctes("m", "movie_id", _TITLE_ROW)} FROM messages"""

COMPOSITE_KEY_CHANGELOG = f"""
WITH counted AS (
  SELECT user_id, event_type, event_id AS seq, max(props) AS props FROM events
  WHERE user_id IS NOT NULL AND event_type IS NOT NULL GROUP BY ALL
), {changelog_messages_ctes("counted", "user_id, event_type", "struct_pack(user_id, event_type, props)")}
SELECT user_id, event_type, seq AS event_id, kind, props FROM messages"""

VERSION_INTERVALS = f"""
WITH {MOVIE_RECORDS}
SELECT movie_id, seq AS valid_from, lead(seq) OVER (PARTITION BY movie_id ORDER BY seq) AS valid_to,
  {_MOVIE_COLUMNS}
FROM m QUALIFY NOT is_delete"""

COMPACT_LOG = f"""
WITH {MOVIE_RECORDS}
SELECT movie_id, seq, {_MOVIE_COLUMNS}, is_delete FROM m
QUALIFY seq = max(seq) OVER (PARTITION BY movie_id)"""

FOLD_UPSERT = f"SELECT * EXCLUDE (is_delete) FROM ({COMPACT_LOG}) WHERE NOT is_delete"

COMPACT_KEEP_ACTIVE_TAIL = f"""
WITH {MOVIE_RECORDS}
FROM (SELECT seq, movie_id, {_MOVIE_COLUMNS}, is_delete,
  seq > ALL (SELECT seq FROM savepoints) AS in_tail FROM m)
QUALIFY in_tail OR seq = max(seq) OVER (PARTITION BY movie_id, in_tail)"""

ENCODE_APPEND_ONLY = f"""
WITH {DIRECTOR_RECORDS}
SELECT director_id, seq, director_name, event_ts,
  row_number() OVER (PARTITION BY director_id ORDER BY seq DESC) - 1 AS refused
FROM d QUALIFY seq = min(seq) FILTER (NOT is_delete) OVER (PARTITION BY director_id)"""

DROP_NOOP_UPDATES = f"""
WITH {MOVIE_RECORDS},
paired AS (SELECT *, lag(m) OVER (PARTITION BY movie_id ORDER BY seq) AS previous FROM m),
judged AS (
  SELECT seq, movie_id,
    CASE WHEN previous.is_delete IS FALSE THEN IF(is_delete, 'delete', 'update')
      WHEN NOT is_delete THEN 'insert' END AS change_type,
    list_filter([
      IF(director_id IS DISTINCT FROM previous.director_id, 'director_id', NULL),
      IF(movie_name IS DISTINCT FROM previous.movie_name, 'movie_name', NULL),
      IF(nominated IS DISTINCT FROM previous.nominated, 'nominated', NULL)
    ], lambda name: name IS NOT NULL AND change_type = 'update') AS changed_columns
  FROM paired
)
FROM judged WHERE change_type != 'update' OR len(changed_columns) > 0"""
