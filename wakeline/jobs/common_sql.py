"""DuckDB SQL fragments shared by the jobs' reference queries.

They follow the definitions literally and ignore cost: the view is evaluated before and after
every log position that could affect it. This keeps them independent of the Spark plans they verify.
"""

MOVIE_RECORDS = """
m AS (SELECT DISTINCT * EXCLUDE (metadata), metadata.table_name FROM movie_changes)"""

DIRECTOR_RECORDS = """
d AS (SELECT DISTINCT * EXCLUDE (metadata), metadata.table_name FROM director_changes)"""

TYPED_LOGS = f"{MOVIE_RECORDS}, {DIRECTOR_RECORDS}"

FEED_MESSAGES = """
feed AS (
  SELECT DISTINCT * EXCLUDE (metadata), metadata.event_ts, metadata.updated_by,
    CASE WHEN kind IN ('+I', '+U') THEN 1 WHEN kind IN ('-U', '-D') THEN -1 END AS weight
  FROM retract_feed
)"""

VIEW_COLUMNS = "id, director, movie, event_ts, updated_by"


def parse_records_sql(source_table: str) -> str:
    return f"""(
  SELECT *, try(decode(record_key)) AS key,
    CASE WHEN json_valid(try(decode(record_value))) THEN try(decode(record_value)) END AS doc
  FROM (SELECT DISTINCT * FROM {source_table})
)"""


def _type_mismatch_predicate(**paths_by_type: tuple[str, ...]) -> str:
    return " OR ".join(
        f"json_type(doc, '$.{path}') NOT IN ('NULL', '{json_type}')"
        for json_type, paths in paths_by_type.items()
        for path in paths
    )


def validated_inputs_cte(source_table: str = "topic_records") -> str:
    """Build the ``checked`` CTE: both input topics' records, with a ``reason`` on invalid ones."""
    return f"""
checked AS (
  SELECT *,
    list_filter(
      ['directorId', 'id', 'metadata', 'metadata.tableName', 'name', 'nominatedToOscar'],
      lambda path: json_type(doc, '$.' || path) IS NULL
        AND (topic = 'movies' OR path NOT IN ('directorId', 'nominatedToOscar'))
        AND (path != 'metadata.tableName' OR json_type(doc, '$.metadata') = 'OBJECT')
    ) AS absent,
    CASE
      WHEN key IS NULL THEN 'bad_key'
      WHEN record_value IS NULL THEN NULL
      WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
      WHEN len(absent) > 0 THEN 'missing_field'
      WHEN {_type_mismatch_predicate(VARCHAR=("id", "name", "metadata.tableName"), OBJECT=("metadata",))}
        OR topic = 'movies'
          AND ({_type_mismatch_predicate(VARCHAR=("directorId",), BOOLEAN=("nominatedToOscar",))})
        THEN 'wrong_type'
      WHEN (doc ->> '$.id') IS DISTINCT FROM key THEN 'id_mismatch'
    END AS reason
  FROM {parse_records_sql(source_table)}
  WHERE topic IN ('movies', 'directors')
)"""


def topic_logs(
    source_table: str = "topic_records",
    order_by: str = "log_ts, topic, partition_no, log_offset",
) -> str:
    """Build the CTEs ``good`` (valid records numbered by ``seq``), ``m`` and ``d`` (changelogs)."""
    return f"""{validated_inputs_cte(source_table)},
good AS (
  SELECT *, row_number() OVER (ORDER BY {order_by}) AS seq, record_value IS NULL AS is_delete,
    date_trunc('millisecond', log_ts) AS event_ts, doc ->> '$.metadata.tableName' AS table_name
  FROM checked WHERE reason IS NULL
),
m AS (
  SELECT seq, log_ts, partition_no, log_offset, key AS movie_id, doc ->> '$.name' AS movie_name,
    (doc ->> '$.nominatedToOscar') = 'true' AS nominated, doc ->> '$.directorId' AS director_id,
    table_name, event_ts, is_delete
  FROM good WHERE topic = 'movies'
),
d AS (
  SELECT seq, log_ts, partition_no, log_offset, key AS director_id,
    doc ->> '$.name' AS director_name, table_name, event_ts, is_delete
  FROM good WHERE topic = 'directors'
)"""


_OUTPUT_STRING_PATHS = (
    "id",
    "director",
    "movie",
    "metadata.eventTimestamp",
    "metadata.updatedBy",
)

OUTPUT_RECORDS = rf"""
output_checked AS (
  SELECT *, doc ->> '$.metadata.eventTimestamp' AS time_text,
    CASE WHEN regexp_full_match(time_text,
      '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{{1,9}})?Z?')
      THEN try_cast(left(rtrim(time_text, 'Z'), 23) AS TIMESTAMP) END AS time,
    CASE
      WHEN key IS NULL THEN 'bad'
      WHEN record_value IS NULL THEN 'delete'
      WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' OR time_text IS NOT NULL AND time IS NULL
        OR {_type_mismatch_predicate(VARCHAR=_OUTPUT_STRING_PATHS, BOOLEAN=("nominatedToOscar",), OBJECT=("metadata",))}
        THEN 'bad'
      ELSE 'upsert'
    END AS status
  FROM {parse_records_sql("output_records")}
),
output AS (
  SELECT topic, partition_no, log_offset, status, IF(status = 'bad', NULL, key) AS id,
    row_number() OVER (ORDER BY log_ts, topic, partition_no, log_offset) AS seq,
    CASE WHEN status = 'upsert' THEN struct_pack(
      director := doc ->> '$.director', movie := doc ->> '$.movie',
      nominated := (doc ->> '$.nominatedToOscar') = 'true', event_ts := time,
      updated_by := doc ->> '$.metadata.updatedBy'
    ) END AS new_row
  FROM output_checked
)"""

# Convert the old_row/new_row pairs in ``compared`` to retract stream messages.
MESSAGES = """
packed AS (
  SELECT *, IF(new_row IS NULL, '-D', '-U') AS kind, old_row AS shown FROM compared
  WHERE old_row IS NOT NULL AND old_row IS DISTINCT FROM new_row
  UNION ALL
  SELECT *, IF(old_row IS NULL, '+I', '+U'), new_row FROM compared
  WHERE new_row IS NOT NULL AND old_row IS DISTINCT FROM new_row
),
messages AS (SELECT seq, kind, unnest(shown) FROM packed)"""


def changelog_messages_ctes(changelog: str, key: str, row_expr: str) -> str:
    """Build ``messages``, the retract stream of a changelog with payload struct ``row_expr``."""
    return f"""
compared AS (
  SELECT seq, {row_expr} AS new_row, lag({row_expr}) OVER (PARTITION BY {key} ORDER BY seq) AS old_row
  FROM {changelog}
), {MESSAGES}"""


def view_row_expr(movie: str, director: str) -> str:
    movie_is_newer = f"{movie}.event_ts > {director}.event_ts"
    return f"""CASE WHEN {movie}.nominated AND NOT {movie}.is_delete AND NOT {director}.is_delete
    THEN struct_pack(
      movie_id := {movie}.movie_id, director_id := {movie}.director_id,
      id := {movie}.director_id || ':' || {movie}.movie_id,
      director := {director}.director_name, movie := {movie}.movie_name,
      event_ts := IF({movie_is_newer}, {movie}.event_ts, {director}.event_ts),
      updated_by := IF({movie_is_newer}, {movie}.table_name, {director}.table_name)
    ) END"""


FINAL_VIEW = f"""
last_m AS (FROM m QUALIFY seq = max(seq) OVER (PARTITION BY movie_id)),
last_d AS (FROM d QUALIFY seq = max(seq) OVER (PARTITION BY director_id)),
final_view AS (
  SELECT unnest(shown)
  FROM (SELECT {view_row_expr("last_m", "last_d")} AS shown FROM last_m JOIN last_d USING (director_id))
  WHERE shown IS NOT NULL
)"""

POSITIONS = "positions AS (SELECT seq FROM m UNION SELECT seq FROM d)"
_STEP_PER_POSITION = "SELECT seq, seq AS step FROM positions"
ONE_WEEK_TTL_PREDICATE = """
@.log_ts + INTERVAL 7 DAYS >= (SELECT log_ts FROM good WHERE good.seq = t.last_seq)"""


def view_changes(steps_sql: str = _STEP_PER_POSITION, remembered: str = "true") -> str:
    """Build the ``around``, ``compared`` and ``messages`` CTEs from changelogs ``m`` and ``d``.

    ``steps_sql`` maps each log position to a step; a step is identified by its last position.
    For each step and movie, ``around`` holds the live movie and director records before (m0, d0)
    and after (m1, d1) the step, plus the view rows v0 and v1. A record is used only if it
    satisfies the ``remembered`` predicate, where @ is a placeholder for the record's alias.
    """
    side_columns = ", ".join(
        f"IF(NOT {side}.is_delete AND {remembered.replace('@', side)}, {side}, NULL) AS {side}"
        for side in ("m0", "d0", "m1", "d1")
    )
    return f"""{POSITIONS},
steps AS (
  SELECT *, min(seq) OVER (PARTITION BY step) AS first_seq,
    max(seq) OVER (PARTITION BY step) AS last_seq
  FROM ({steps_sql})
),
touched AS (
  SELECT DISTINCT first_seq, last_seq, movie_id
  FROM (
    SELECT seq, movie_id FROM m
    UNION ALL
    SELECT seq, movie_id
    FROM d JOIN (SELECT DISTINCT movie_id, director_id FROM m) USING (director_id)
  ) JOIN steps USING (seq)
),
sides AS (
  SELECT t.last_seq AS seq, t.movie_id, {side_columns}
  FROM touched t
  ASOF LEFT JOIN m m0 ON m0.movie_id = t.movie_id AND t.first_seq > m0.seq
  ASOF LEFT JOIN d d0 ON d0.director_id = m0.director_id AND t.first_seq > d0.seq
  ASOF LEFT JOIN m m1 ON m1.movie_id = t.movie_id AND t.last_seq >= m1.seq
  ASOF LEFT JOIN d d1 ON d1.director_id = m1.director_id AND t.last_seq >= d1.seq
),
around AS (SELECT *, {view_row_expr("m0", "d0")} AS v0, {view_row_expr("m1", "d1")} AS v1 FROM sides),
compared AS (
  SELECT seq, v0 AS old_row, IF(v0.director_id = v1.director_id, v1, NULL) AS new_row FROM around
  UNION ALL
  SELECT seq, NULL, v1 FROM around WHERE v0.director_id IS DISTINCT FROM v1.director_id
), {MESSAGES}"""


def ordered_distinct_expr(values: str) -> str:
    """Deduplicate a list in order. Values are wrapped in structs so null counts as a value."""
    return (
        f"list_transform(list_filter({values}, lambda x, i: list_position({values}, x) = i),"
        " lambda x: x.value)"
    )


# The latest record per key and the resulting view as of each savepoint.
SAVEPOINT_SNAPSHOTS = f"""
saved_m AS (
  SELECT savepoint_id, m.* FROM savepoints s JOIN m ON m.seq <= s.seq
  QUALIFY m.seq = max(m.seq) OVER (PARTITION BY savepoint_id, movie_id)
),
saved_d AS (
  SELECT savepoint_id, d.* FROM savepoints s JOIN d ON d.seq <= s.seq
  QUALIFY d.seq = max(d.seq) OVER (PARTITION BY savepoint_id, director_id)
),
saved_view AS (
  SELECT savepoint_id, unnest(shown)
  FROM (
    SELECT savepoint_id, {view_row_expr("saved_m", "saved_d")} AS shown
    FROM saved_m JOIN saved_d USING (savepoint_id, director_id)
  )
  WHERE shown IS NOT NULL
)"""
