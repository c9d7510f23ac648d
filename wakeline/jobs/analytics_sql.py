"""DuckDB reference queries for the jobs in ``analytics``."""

from wakeline.jobs.common_sql import TYPED_LOGS, ordered_distinct_expr, view_changes
from wakeline.plans.catalog import WATCHED_TITLE

_WITH_CHANGES = f"WITH {TYPED_LOGS}, {view_changes()}"

RUNNING_REMOVALS = f"""{_WITH_CHANGES}
SELECT seq, movie_id, kind, row_number() OVER (ORDER BY seq, movie_id) AS removals
FROM messages WHERE kind IN ('-U', '-D')"""

ENCODING_TOTALS = f"""{_WITH_CHANGES}
SELECT count(*) FILTER (kind = '+I') AS inserts, count(*) FILTER (kind = '+U') AS updates,
  count(*) FILTER (kind = '-D') AS deletes, count(*) FILTER (kind IN ('-U', '-D')) AS removals,
  count(*) AS retract_messages, count(*) FILTER (kind != '-U') AS upsert_messages,
  inserts - deletes AS view_rows
FROM messages"""

DIRECTOR_HISTORY_RUNNING = f"""{_WITH_CHANGES},
watched AS (
  SELECT *, list(struct_pack(value := director)) OVER (ORDER BY seq, movie_id) AS seen
  FROM messages WHERE kind IN ('+I', '+U') AND movie = '{WATCHED_TITLE}'
)
SELECT seq, movie_id, director, {ordered_distinct_expr("seen")} AS directors FROM watched"""

DIRECTOR_HISTORY_FINAL = f"""{_WITH_CHANGES},
titles AS (
  SELECT movie, count(*) AS additions,
    list(struct_pack(value := director) ORDER BY seq, movie_id) AS seen
  FROM messages WHERE kind IN ('+I', '+U') AND movie IS NOT NULL GROUP BY movie
)
SELECT movie, additions, {ordered_distinct_expr("seen")} AS directors FROM titles"""

MOVIES_PER_DIRECTOR_CHANGELOG = f"""{_WITH_CHANGES},
counts AS (
  SELECT seq, director_id, sum(IF(kind IN ('+I', '+U'), 1, -1)) AS gained,
    (sum(gained) OVER (PARTITION BY director_id ORDER BY seq))::BIGINT AS movies
  FROM messages GROUP BY seq, director_id
)
SELECT seq, director_id,
  CASE movies WHEN 0 THEN '-D' WHEN gained THEN '+I' ELSE '+U' END AS kind, movies
FROM counts WHERE gained != 0"""
