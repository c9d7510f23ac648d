"""DuckDB reference queries for the jobs in ``causes``."""

from wakeline.jobs.common_sql import FINAL_VIEW, TYPED_LOGS, view_changes

_WITH_CHANGES = f"WITH {TYPED_LOGS}, {view_changes()}"

LATE_PARENT_MATCHES = f"""{_WITH_CHANGES}
SELECT seq, movie_id, v1.director_id, m1.seq AS movie_seq, v1.director, v1.movie,
  epoch_us(d1.event_ts) // 1000 - epoch_us(m1.event_ts) // 1000 AS wait_ms
FROM around WHERE v0 IS NULL AND v1 IS NOT NULL AND m1.seq < seq"""

DIRECTOR_FANOUT = f"""{_WITH_CHANGES},
passive AS (FROM messages ANTI JOIN m USING (seq, movie_id))
SELECT seq, director_id, is_delete, count(*) FILTER (kind = '+I') AS added,
  count(*) FILTER (kind = '+U') AS updated, count(*) FILTER (kind = '-D') AS removed
FROM d LEFT JOIN passive USING (seq, director_id) GROUP BY ALL"""

MOVIE_FIELD_UPDATES = f"""{_WITH_CHANGES}
SELECT seq, movie_id, v1.id, v1.director, v0.movie AS old_movie, v1.movie AS new_movie
FROM around WHERE v0.director_id = v1.director_id AND v0.movie IS DISTINCT FROM v1.movie"""

FILTER_FLIP_CHANGES = f"""{_WITH_CHANGES},
flips AS (
  SELECT *, coalesce(v0, v1) AS shown FROM around
  WHERE m0 IS NOT NULL AND m1 IS NOT NULL AND (m0.nominated IS TRUE) != (m1.nominated IS TRUE)
)
SELECT seq, movie_id, IF(v0 IS NULL, '+I', '-D') AS kind, shown.id, shown.director, shown.movie,
  m1.nominated
FROM flips WHERE shown IS NOT NULL"""

FOREIGN_KEY_MOVES = f"""{_WITH_CHANGES}
SELECT seq, movie_id, m0.director_id AS old_director_id, m1.director_id AS new_director_id,
  v0.id AS removed_id, v1.id AS added_id
FROM around
WHERE m0 IS NOT NULL AND m1 IS NOT NULL AND m0.director_id IS DISTINCT FROM m1.director_id"""

DELETE_RETRACTIONS = f"""{_WITH_CHANGES}
SELECT a.seq, movie_id,
  CASE WHEN d.seq IS NULL THEN 'movie' WHEN m1 IS NULL THEN 'both'
    ELSE 'director' END AS deleted_side,
  v0.id, v0.director, v0.movie
FROM around a LEFT JOIN d ON d.seq = a.seq AND d.director_id = v0.director_id AND d.is_delete
WHERE v0 IS NOT NULL AND (m1 IS NULL OR d.seq IS NOT NULL)"""

SILENT_RECORDS = f"""{_WITH_CHANGES},
occupied AS (SELECT DISTINCT seq, v1.director_id, true AS has_rows FROM around)
SELECT 'movies' AS side, seq, movie_id AS record_id,
  CASE WHEN v1 IS NOT NULL THEN 'unchanged' WHEN is_delete THEN 'deleted'
    WHEN nominated IS NOT TRUE THEN 'filtered' ELSE 'no_director' END AS reason
FROM m JOIN around USING (seq, movie_id) WHERE v0 IS NOT DISTINCT FROM v1
UNION ALL
SELECT 'directors', seq, director_id,
  CASE WHEN has_rows THEN 'unchanged' WHEN is_delete THEN 'deleted' ELSE 'no_movies' END
FROM d ANTI JOIN messages USING (seq, director_id) LEFT JOIN occupied USING (seq, director_id)"""

PROVENANCE_AUDIT = f"""{_WITH_CHANGES}
SELECT seq, movie_id, IF(m1.seq = seq, 'movie', 'director') AS caused_by,
  m1.event_ts AS movie_ts, d1.event_ts AS director_ts, v1.updated_by
FROM around
WHERE v1 IS NOT NULL AND v0 IS DISTINCT FROM v1 AND m1.seq != d1.seq
  AND caused_by != IF(m1.event_ts > d1.event_ts, 'movie', 'director')"""

ORPHAN_MOVIES = f"""
WITH {TYPED_LOGS}, {FINAL_VIEW}
SELECT movie_id, last_m.seq, movie_name, director_id,
  CASE WHEN director_id IS NULL THEN 'null_key' WHEN last_d.is_delete THEN 'deleted'
    ELSE 'unknown' END AS reason,
  last_d.seq AS deleted_seq
FROM last_m LEFT JOIN last_d USING (director_id)
WHERE nominated AND NOT last_m.is_delete AND last_d.is_delete IS NOT FALSE"""
