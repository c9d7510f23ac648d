"""DuckDB SQL reference queries for the jobs in ``views``."""

from wakeline.jobs.common_sql import (
    SAVEPOINT_SNAPSHOTS,
    FINAL_VIEW,
    TYPED_LOGS,
    VIEW_COLUMNS,
    view_changes,
)

JOIN_SNAPSHOT = f"WITH {TYPED_LOGS}, {FINAL_VIEW} FROM final_view"

SQL_SCRIPT_VIEW = f"""
WITH {TYPED_LOGS}, {FINAL_VIEW}
SELECT id, director, movie, true AS nominated, struct_pack(event_ts, updated_by) AS metadata
FROM final_view"""

JOIN_CHANGELOG_RETRACT = f"""
WITH {TYPED_LOGS}, {view_changes()}
SELECT seq, kind, movie_id, {VIEW_COLUMNS} FROM messages"""

JOIN_CHANGELOG_UPSERT = f"{JOIN_CHANGELOG_RETRACT} WHERE kind != '-U'"

VIEW_VERSIONS = f"""
WITH {TYPED_LOGS}, {view_changes()},
spans AS (
  SELECT seq AS valid_from, lead(seq) OVER (PARTITION BY movie_id ORDER BY seq) AS valid_to, v1
  FROM around WHERE v0 IS DISTINCT FROM v1
)
SELECT movie_id, valid_from, valid_to, {VIEW_COLUMNS}
FROM (SELECT valid_from, valid_to, unnest(v1) FROM spans WHERE v1 IS NOT NULL)"""

VIEW_AS_OF = f"""
WITH {TYPED_LOGS}, {SAVEPOINT_SNAPSHOTS}
SELECT savepoint_id, movie_id, {VIEW_COLUMNS} FROM saved_view"""

VIEW_DIFF_BETWEEN_SAVEPOINTS = f"""
WITH {TYPED_LOGS}, {SAVEPOINT_SNAPSHOTS},
chain AS (
  SELECT savepoint_id, lag(savepoint_id) OVER (ORDER BY seq, savepoint_id) AS earlier
  FROM savepoints
),
carried AS (
  SELECT chain.savepoint_id, director_id, movie_id, id, director, movie
  FROM chain JOIN saved_view ON saved_view.savepoint_id = earlier
)
SELECT savepoint_id, director_id, movie_id,
  CASE WHEN a.id IS NULL THEN 'added' WHEN b.id IS NULL THEN 'removed'
    ELSE 'renamed' END AS change_type,
  a.director AS old_director, a.movie AS old_movie, b.director AS new_director, b.movie AS new_movie
FROM carried a FULL JOIN saved_view b USING (savepoint_id, director_id, movie_id)
WHERE (a.id, a.director, a.movie) IS DISTINCT FROM (b.id, b.director, b.movie)"""

_BATCHES = (
    "SELECT seq, (row_number() OVER (ORDER BY seq) - 1) // 5000 AS step FROM positions"
)

NET_CHANGES_BY_COUNT = f"""
WITH {TYPED_LOGS}, {view_changes(_BATCHES)}
SELECT step AS batch_no, kind, movie_id, {VIEW_COLUMNS} FROM messages JOIN steps USING (seq)"""


def _compacted_log_sql(table: str, key: str) -> str:
    return f"""(
  SELECT DISTINCT * EXCLUDE (metadata), metadata.table_name FROM {table}
  QUALIFY coalesce(
    seq >= max(seq) FILTER (seq <= (SELECT max(seq) FROM savepoints))
      OVER (PARTITION BY {key}), true
  )
)"""


REPLAY_COMPACTED_LOGS = f"""
WITH m AS {_compacted_log_sql("movie_changes", "movie_id")},
d AS {_compacted_log_sql("director_changes", "director_id")}, {view_changes()}
SELECT seq, kind, movie_id, {VIEW_COLUMNS} FROM messages"""

VIEW_CONSISTENCY_CHECK = f"""
WITH {TYPED_LOGS}, {view_changes()}, {SAVEPOINT_SNAPSHOTS},
sizes AS (
  SELECT savepoint_id,
    (SELECT count(*) FROM messages WHERE seq <= s.seq) AS messages,
    (SELECT count(*) FROM saved_view WHERE savepoint_id = s.savepoint_id) AS static_rows
  FROM savepoints s
)
SELECT *, static_rows AS retract_rows, static_rows AS upsert_rows, 0::BIGINT AS mismatches
FROM sizes"""
