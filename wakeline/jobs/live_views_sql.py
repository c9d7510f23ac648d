"""DuckDB reference queries for the jobs in ``live_views``."""

from wakeline.jobs.common_sql import FINAL_VIEW, TYPED_LOGS, VIEW_COLUMNS, view_changes
from wakeline.jobs.views_sql import JOIN_CHANGELOG_RETRACT, SQL_SCRIPT_VIEW

STREAM_JOIN_CHANGELOG = JOIN_CHANGELOG_RETRACT

STREAM_FROM_SNAPSHOT = (
    f"{JOIN_CHANGELOG_RETRACT} WHERE seq > ALL (SELECT seq FROM savepoints)"
)

STREAM_VIEW_ANY_ORDER = f"""
WITH {TYPED_LOGS}, {FINAL_VIEW} SELECT movie_id, {VIEW_COLUMNS} FROM final_view"""

STREAM_SQL_SCRIPT_VIEW = SQL_SCRIPT_VIEW

_REFRESH_STEPS = """
SELECT seq, 1 + (SELECT count(DISTINCT s.seq) FROM savepoints s WHERE s.seq < p.seq) AS step
FROM positions p"""

INCREMENTAL_VIEW_REFRESH = f"""
WITH {TYPED_LOGS}, {FINAL_VIEW}, {view_changes(_REFRESH_STEPS)},
written AS (
  SELECT movie_id, max(step)::INT AS last_run FROM messages JOIN steps USING (seq) GROUP BY ALL
)
SELECT movie_id, {VIEW_COLUMNS}, last_run FROM final_view JOIN written USING (movie_id)"""
