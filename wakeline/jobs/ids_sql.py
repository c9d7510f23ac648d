"""DuckDB reference queries for the jobs in ``ids``."""

COMPOSITE_ID_FUNCTION = """
SELECT DISTINCT seq, coalesce(director_id, 'null') || ':' || movie_id AS function_id,
  director_id || ':' || movie_id AS plain_id
FROM movie_changes WHERE NOT is_delete"""

COMPOSITE_ID_COLLISIONS = """
SELECT *, count(*) OVER (PARTITION BY id) AS pairs
FROM (
  SELECT DISTINCT director_id, movie_id, director_id || ':' || movie_id AS id
  FROM movie_changes WHERE NOT is_delete AND director_id IS NOT NULL
)
QUALIFY pairs > 1"""
