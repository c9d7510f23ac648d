"""DuckDB SQL reference queries for the exact (non-approximate) jobs in ``sizing``."""

from wakeline.jobs.common_sql import (
    SAVEPOINT_SNAPSHOTS,
    FINAL_VIEW,
    TYPED_LOGS,
    ONE_WEEK_TTL_PREDICATE,
    topic_logs,
    view_changes,
)

JOIN_STATE_GROWTH = f"""
WITH {TYPED_LOGS}, {SAVEPOINT_SNAPSHOTS},
movies AS (
  SELECT savepoint_id, count(*) FILTER (NOT is_delete) AS live,
    count(*) FILTER (is_delete) AS deleted,
    count(*) FILTER (NOT is_delete AND nominated AND id IS NULL) AS waiting
  FROM saved_m LEFT JOIN saved_view USING (savepoint_id, movie_id) GROUP BY ALL
),
directors AS (
  SELECT savepoint_id, count(*) FILTER (NOT is_delete) AS live,
    count(*) FILTER (is_delete) AS deleted
  FROM saved_d GROUP BY ALL
),
fanouts AS (
  SELECT savepoint_id, sum(pairs)::BIGINT AS total, max(pairs) AS largest
  FROM (SELECT savepoint_id, director_id, count(*) AS pairs FROM saved_view GROUP BY ALL)
  GROUP BY ALL
)
SELECT savepoint_id, coalesce(movies.live, 0) AS live_movies,
  coalesce(directors.live, 0) AS live_directors,
  coalesce(movies.deleted, 0) + coalesce(directors.deleted, 0) AS deleted_keys,
  coalesce(total, 0) AS view_rows, coalesce(waiting, 0) AS waiting_movies,
  coalesce(largest, 0) AS largest_fanout
FROM savepoints LEFT JOIN movies USING (savepoint_id) LEFT JOIN directors USING (savepoint_id)
LEFT JOIN fanouts USING (savepoint_id)"""

IDLE_STATE_TRADEOFF = """
WITH visits AS (
  SELECT topic, log_ts, record_value IS NOT NULL AS live,
    lead(log_ts) OVER (PARTITION BY topic, record_key
      ORDER BY log_ts, partition_no, log_offset) AS next_ts
  FROM (SELECT DISTINCT * FROM topic_records)
  WHERE topic IN ('movies', 'directors') AND record_key IS NOT NULL
),
judged AS (
  SELECT *, ttl_hours > 0 AND log_ts + to_hours(ttl_hours)
    < coalesce(next_ts, (SELECT max(log_ts) FROM topic_records)) AS expires
  FROM (SELECT *, unnest([0, 1, 24, 168, 720]) AS ttl_hours FROM visits)
)
SELECT topic, ttl_hours, count(*) FILTER (live AND expires AND next_ts IS NOT NULL) AS lost_state,
  count(*) FILTER (live AND expires AND next_ts IS NULL) AS expired_keys,
  count(*) FILTER (live AND NOT expires AND next_ts IS NULL) AS kept_keys
FROM judged GROUP BY ALL"""

EXPIRY_DAMAGE = f"""
WITH {topic_logs()}, {view_changes(remembered=ONE_WEEK_TTL_PREDICATE)}, {FINAL_VIEW},
received AS (
  FROM messages WHERE kind != '-U'
  QUALIFY kind != '-D' AND seq = max(seq) OVER (PARTITION BY movie_id, director_id)
)
SELECT movie_id, director_id,
  CASE WHEN r.id IS NULL THEN 'missing' WHEN v.id IS NULL THEN 'extra' ELSE 'different' END
    AS finding,
  r.director AS stored_director, r.movie AS stored_movie,
  v.director AS expected_director, v.movie AS expected_movie
FROM received r FULL JOIN final_view v USING (movie_id, director_id)
WHERE (r.id, r.director, r.movie) IS DISTINCT FROM (v.id, v.director, v.movie)"""
