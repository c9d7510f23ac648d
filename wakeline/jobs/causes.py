"""Change attribution: trace view changes and no-ops back to their source records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.ids import composite_id
from wakeline.functions.times import epoch_millis
from wakeline.operators.join import compute_join_steps
from wakeline.operators.skew import BusyKeys, salted_join
from wakeline.operators.temporal import with_parent
from wakeline.plans.catalog import (
    DIRECTOR_COLUMNS,
    MOVIE_COLUMNS,
    NOMINATED_MOVIES,
    read_directors,
    read_logs,
    read_movies,
    read_logs_without_provenance,
)
from wakeline.sources.tables import read_table

_FOREIGN_KEY = NOMINATED_MOVIES.foreign_key


def _steps_at_every_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view's join steps, including those for no-op director updates.

    Adding ``seq`` to the payload makes every record differ from the previous one.
    """
    directors = read_directors(spark, data_dir, [*DIRECTOR_COLUMNS, "seq"])
    return NOMINATED_MOVIES.steps(read_movies(spark, data_dir), directors)


def late_parent_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movies that entered the view when their director arrived late or was reinserted."""
    movies = read_movies(spark, data_dir, [*MOVIE_COLUMNS, "seq"]).where("nominated")
    wait_ms = epoch_millis("parent_after.event_ts") - epoch_millis(
        "child_after.event_ts"
    )
    return (
        compute_join_steps(movies, read_directors(spark, data_dir), _FOREIGN_KEY)
        .where("NOT by_child AND parent_before IS NULL AND parent_after IS NOT NULL")
        .withColumn("wait_ms", wait_ms)
        .selectExpr(
            "position AS seq",
            "child_after.movie_id",
            "child_after.director_id",
            "child_after.seq AS movie_seq",
            "parent_after.director_name AS director",
            "child_after.movie_name AS movie",
            "wait_ms",
        )
    )


def director_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the view rows inserted, updated or deleted solely by each director record."""
    movies, directors = read_logs(spark, data_dir)
    fanout_df = (
        NOMINATED_MOVIES.steps(movies, directors)
        .where("NOT by_child AND before IS DISTINCT FROM after")
        .groupBy(F.expr("position AS seq"))
        .agg(
            F.expr("count_if(before IS NULL) AS added"),
            F.expr("count_if(before IS NOT NULL AND after IS NOT NULL) AS updated"),
            F.expr("count_if(after IS NULL) AS removed"),
        )
    )
    records_df = read_table(spark, data_dir, "director_changes").select(
        "seq", "director_id", "is_delete"
    )
    return records_df.distinct().join(fanout_df, "seq", "left").fillna(0)


def movie_field_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return view updates caused by a movie title change, with the old and new titles."""
    movies, directors = read_logs_without_provenance(spark, data_dir)
    title_changes_df = (
        movies.where("nominated")
        .transitions()
        .where("before.director_id = after.director_id")
        .where("before.movie_name IS DISTINCT FROM after.movie_name")
    )
    return (
        with_parent(title_changes_df, directors, ["after.director_id"])
        .where("parent_before IS NOT NULL AND parent_after IS NOT NULL")
        .withColumn("id", composite_id("after.director_id", "movie_id"))
        .selectExpr(
            "position AS seq",
            "movie_id",
            "id",
            "parent_after.director_name AS director",
            "before.movie_name AS old_movie",
            "after.movie_name AS new_movie",
        )
    )


def filter_flip_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return view inserts and deletes caused by a change to a movie's nominated flag."""
    movies, directors = read_logs_without_provenance(spark, data_dir)
    nomination_changes_df = (
        movies.transitions()
        .where("before IS NOT NULL AND after IS NOT NULL")
        .where("(before.nominated IS TRUE) != (after.nominated IS TRUE)")
        .selectExpr(
            "position", "after.nominated", "IF(after.nominated, after, before) AS shown"
        )
    )
    return (
        with_parent(nomination_changes_df, directors, ["shown.director_id"])
        .withColumn("partner", F.expr("IF(nominated, parent_after, parent_before)"))
        .where("partner IS NOT NULL")
        .withColumn("id", composite_id("shown.director_id", "shown.movie_id"))
        .selectExpr(
            "position AS seq",
            "shown.movie_id",
            "IF(nominated, '+I', '-D') AS kind",
            "id",
            "partner.director_name AS director",
            "shown.movie_name AS movie",
            "nominated",
        )
    )


def foreign_key_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change of a movie's director, with the composite IDs it retracts and adds."""
    group_cols = ["position", "movie_id", "old_director_id", "new_director_id"]
    row_images_df = (
        read_movies(spark, data_dir, ["nominated", "director_id"])
        .transitions()
        .where("before IS NOT NULL AND after IS NOT NULL")
        .where("before.director_id IS DISTINCT FROM after.director_id")
        .selectExpr(
            "position",
            "movie_id",
            "before.director_id AS old_director_id",
            "after.director_id AS new_director_id",
            "stack(2, true, before, false, after) AS (leaves, movie)",
        )
    )
    is_in_view = F.expr(
        "movie.nominated AND IF(leaves, parent_before, parent_after) IS NOT NULL"
    )
    return (
        with_parent(
            row_images_df, read_directors(spark, data_dir, []), ["movie.director_id"]
        )
        .withColumn(
            "id", F.when(is_in_view, composite_id("movie.director_id", "movie_id"))
        )
        .groupBy(group_cols)
        .agg(
            F.expr("max(id) FILTER (WHERE leaves) AS removed_id"),
            F.expr("max(id) FILTER (WHERE NOT leaves) AS added_id"),
        )
        .withColumnRenamed("position", "seq")
    )


def delete_retractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the view rows retracted by deletes, which carry only a key."""
    return (
        compute_join_steps(*read_logs_without_provenance(spark, data_dir), _FOREIGN_KEY)
        .where("child_before.nominated AND parent_before IS NOT NULL")
        .where("child_deleted OR parent_after IS NULL")
        .withColumn(
            "id", composite_id("child_before.director_id", "child_before.movie_id")
        )
        .selectExpr(
            "position AS seq",
            "child_before.movie_id",
            "CASE WHEN NOT child_deleted THEN 'director' WHEN parent_after IS NULL THEN 'both'"
            " ELSE 'movie' END AS deleted_side",
            "id",
            "parent_before.director_name AS director",
            "child_before.movie_name AS movie",
        )
    )


def silent_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every input record that did not change the view, with the reason."""
    side_expr = "stack(2, IF(by_child, 'movies', NULL), IF(by_parent, 'directors', NULL)) AS side"
    in_view_df = (
        _steps_at_every_record(spark, data_dir)
        .where("before IS NOT NULL OR after IS NOT NULL")
        .selectExpr(
            "position AS seq", "before IS DISTINCT FROM after AS changed", side_expr
        )
        .where("side IS NOT NULL")
        .groupBy("side", "seq")
        .agg(F.expr("bool_or(changed) AS changed"))
    )
    movies_df = read_movies(spark, data_dir, ["nominated"]).records.selectExpr(
        "'movies' AS side",
        "position AS seq",
        "movie_id AS record_id",
        "CASE WHEN row IS NULL THEN 'deleted' WHEN row.nominated THEN 'no_director'"
        " ELSE 'filtered' END AS absence",
    )
    directors_df = read_directors(spark, data_dir, []).records.selectExpr(
        "'directors'",
        "position",
        "director_id",
        "IF(row IS NULL, 'deleted', 'no_movies')",
    )
    return (
        movies_df.union(directors_df)
        .distinct()
        .join(in_view_df, ["side", "seq"], "left")
        .where("changed IS NOT TRUE")
        .withColumn("reason", F.expr("IF(changed IS NULL, absence, 'unchanged')"))
        .select("side", "seq", "record_id", "reason")
    )


def provenance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inserted or updated rows whose provenance names the wrong side of the join.

    This happens when producer timestamps are late, tied or missing.
    """
    attributed_to_movie = (
        "coalesce(child_after.event_ts > parent_after.event_ts, false)"
    )
    return (
        _steps_at_every_record(spark, data_dir)
        .where("after IS NOT NULL AND before IS DISTINCT FROM after")
        .where(f"by_child != by_parent AND by_child != {attributed_to_movie}")
        .selectExpr(
            "position AS seq",
            "after.movie_id",
            "IF(by_child, 'movie', 'director') AS caused_by",
            "child_after.event_ts AS movie_ts",
            "parent_after.event_ts AS director_ts",
            "after.updated_by",
        )
    )


def orphan_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nominated movies missing from the view because no current director matches."""
    movies, directors = read_logs_without_provenance(spark, data_dir)
    latest_df = directors.select().compacted().records
    director_status_df = latest_df.selectExpr(
        "director_id", "row IS NOT NULL AS live", "position AS deleted_seq"
    )
    nominated_df = movies.where("nominated").current()
    hot_keys = BusyKeys.find(movies.records.select("row.director_id"), _FOREIGN_KEY)
    return (
        salted_join(
            nominated_df,
            director_status_df,
            _FOREIGN_KEY,
            spread_by=["movie_id"],
            how="left",
            busy=hot_keys,
        )
        .where("live IS NOT TRUE")
        .selectExpr(
            "movie_id",
            "position AS seq",
            "movie_name",
            "director_id",
            "CASE WHEN director_id IS NULL THEN 'null_key' WHEN live IS NULL THEN 'unknown'"
            " ELSE 'deleted' END AS reason",
            "deleted_seq",
        )
    )
