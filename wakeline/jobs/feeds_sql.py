"""DuckDB reference queries for the jobs in ``feeds``."""

from wakeline.jobs.common_sql import FEED_MESSAGES

_PAYLOAD_COLUMNS = "director, movie, nominated, event_ts, updated_by"

_WITH_STORED = f"""
WITH {FEED_MESSAGES},
stored AS (SELECT * EXCLUDE (metadata), metadata.event_ts, metadata.updated_by FROM stored_view),
upserts AS (FROM feed WHERE id IS NOT NULL AND kind IN ('+I', '+U', '-D'))"""

FOLD_RETRACT = f"""
WITH {FEED_MESSAGES}
SELECT id, {_PAYLOAD_COLUMNS}, sum(weight)::BIGINT AS copies FROM feed GROUP BY ALL HAVING copies > 0"""

PRIMARY_KEY_AUDIT = f"""
SELECT id, count(*) AS live_values, sum(copies)::BIGINT AS live_copies FROM ({FOLD_RETRACT})
WHERE id IS NOT NULL GROUP BY id HAVING live_copies > 1"""

RETRACT_TO_UPSERT = f"""
WITH {FEED_MESSAGES}
SELECT change_no, id, msg_no,
  CASE WHEN weight < 0 THEN '-D'
    WHEN bool_and(feed.kind = '+I') OVER cause THEN '+I' ELSE '+U' END AS kind,
  {_PAYLOAD_COLUMNS}
FROM feed WHERE id IS NOT NULL AND weight IS NOT NULL
WINDOW cause AS (PARTITION BY change_no, id)
QUALIFY msg_no = max(msg_no) OVER cause"""

RETRACT_FEED_AUDIT = f"""
WITH {FEED_MESSAGES},
valued AS (SELECT *, struct_pack({_PAYLOAD_COLUMNS}) AS value FROM feed),
paired AS (
  SELECT *, CASE WHEN weight IS NOT NULL AND id IS NOT NULL
    THEN lag(valued) OVER (PARTITION BY id, weight IS NULL ORDER BY msg_no) END AS previous
  FROM valued
)
SELECT msg_no, id, kind,
  CASE
    WHEN weight IS NULL THEN 'unknown_kind'
    WHEN id IS NULL THEN 'null_id'
    WHEN weight = 1 AND previous.weight = 1 THEN 'double_add'
    WHEN kind = '+U' AND previous.kind IS DISTINCT FROM '-U' THEN 'unpaired_update'
    WHEN weight = -1 AND previous.weight IS DISTINCT FROM 1 THEN 'stray_removal'
    WHEN weight = -1 AND value IS DISTINCT FROM previous.value THEN 'wrong_row'
  END AS fault,
  previous.msg_no AS previous_no
FROM paired WHERE fault IS NOT NULL"""

ENFORCE_NOT_NULL = """
SELECT DISTINCT msg_no, kind, id, director, movie, nominated FROM retract_feed
WHERE id IS NOT NULL AND director IS NOT NULL AND movie IS NOT NULL"""

MERGE_FEED_INTO_TABLE = f"""{_WITH_STORED},
newest AS (FROM upserts QUALIFY msg_no = max(msg_no) OVER (PARTITION BY id)),
applied AS (FROM newest ANTI JOIN stored ON stored.id = newest.id AND applied_no >= msg_no)
SELECT id, {_PAYLOAD_COLUMNS}, applied_no, 'kept' AS outcome FROM stored ANTI JOIN applied USING (id)
UNION ALL
SELECT id, {_PAYLOAD_COLUMNS}, msg_no, IF(id IN (SELECT id FROM stored), 'updated', 'inserted')
FROM applied WHERE kind != '-D'"""

RECONCILE_STORED_VIEW = f"""{_WITH_STORED},
e AS (
  SELECT id, struct_pack({_PAYLOAD_COLUMNS}) AS due FROM upserts
  WHERE msg_no <= (SELECT max(applied_no) FROM stored)
  QUALIFY msg_no = max(msg_no) OVER (PARTITION BY id) AND kind != '-D'
),
s AS (SELECT id, struct_pack({_PAYLOAD_COLUMNS}) AS held FROM stored)
SELECT id,
  CASE WHEN held IS NULL THEN 'missing' WHEN due IS NULL THEN 'extra'
    ELSE 'different' END AS finding,
  held.director AS stored_director, held.movie AS stored_movie,
  due.director AS expected_director, due.movie AS expected_movie
FROM s FULL JOIN e USING (id) WHERE held IS DISTINCT FROM due"""

STREAM_REMOVAL_COUNT = f"""
WITH {FEED_MESSAGES}
SELECT count(*) FILTER (kind = '-D') AS deletes,
  count(*) FILTER (kind = '-U') AS update_retractions,
  deletes + update_retractions AS removals
FROM feed"""

STREAM_MOVIES_PER_DIRECTOR = f"""
WITH {FEED_MESSAGES}
SELECT director, sum(weight)::BIGINT AS movies FROM feed
WHERE director IS NOT NULL GROUP BY director HAVING movies != 0"""

STREAM_DIRECTOR_HISTORY = """
SELECT movie, list(director ORDER BY first_no) AS directors, max(last_no) AS last_no
FROM (
  SELECT movie, director, min(msg_no) AS first_no, max(msg_no) AS last_no FROM retract_feed
  WHERE kind IN ('+I', '+U') AND movie IS NOT NULL GROUP BY ALL
)
GROUP BY movie"""
