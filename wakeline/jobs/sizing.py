"""Capacity planning jobs for the join: state size, hot keys and state TTL."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.times import epoch_micros
from wakeline.operators import idleness, return_model
from wakeline.operators.components import find_connected_components
from wakeline.operators.constraints import OnViolation
from wakeline.operators.expiry import CLOCK_COLUMN, compute_changes_with_ttl
from wakeline.operators.feeds import differences
from wakeline.operators.frequent import find_frequent_values
from wakeline.operators.skew import BusyKeys, salted_join
from wakeline.plans.catalog import (
    DIRECTORS,
    INPUT_TOPICS,
    MOVIE_PUBLICATION,
    MOVIES,
    NAME_COMPARISON_COLUMNS,
    NOMINATED_MOVIES,
    PAIR_KEY_COLUMNS,
    read_directors,
    read_movies,
    read_savepoints,
)
from wakeline.sinks.tables import next_version_location
from wakeline.sources.records import decode, validate_records
from wakeline.sources.tables import read_table
from wakeline.sources.topics import filter_by_topics
from wakeline.storage import (
    materialize,
    materialize_if_large,
    staged,
    resolve_work_folder,
)


def join_state_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the join state at each savepoint, assuming no TTL."""
    epochs, savepoints = read_savepoints(spark, data_dir)
    movies = epochs.snapshots(
        read_movies(spark, data_dir, ["nominated", "director_id"])
    )
    directors = epochs.snapshots(read_directors(spark, data_dir, []))
    director_state = directors.records.selectExpr(
        "epoch",
        "director_id",
        "row IS NOT NULL AS live",
        "false AS is_movie",
        "false AS nominated",
    )
    movie_state = movies.records.selectExpr(
        "epoch",
        "IF(row.nominated, row.director_id, NULL) AS director_id",
        "row IS NOT NULL AS live",
        "true AS is_movie",
        "row.nominated",
    )
    state_sizes = (
        movie_state.union(director_state)
        .groupBy("epoch", "director_id")
        .agg(
            F.expr("count_if(live AND is_movie) AS movies"),
            F.expr("count_if(live AND NOT is_movie) AS director"),
            F.expr("count_if(NOT live) AS deleted"),
            F.expr("count_if(nominated) AS nominated"),
        )
        .groupBy("epoch")
        .agg(
            F.expr("sum(movies) AS live_movies"),
            F.expr("sum(director) AS live_directors"),
            F.expr("sum(deleted) AS deleted_keys"),
            F.expr("sum(nominated * director) AS view_rows"),
            F.expr("sum(nominated * (1 - director)) AS waiting_movies"),
            F.expr("max(nominated * director) AS largest_fanout"),
        )
    )
    return savepoints.join(state_sizes, "epoch", "left").drop("epoch").fillna(0)


def idle_state_tradeoff(
    spark: SparkSession, data_dir: str, ttl_hours: Sequence[int] = (0, 1, 24, 168, 720)
) -> DataFrame:
    """For each TTL, count the evicted keys and the records arriving after their state expired."""
    records = read_table(spark, data_dir, "topic_records")
    max_log_ts = records.select(F.max("log_ts"))
    return idleness.evaluate_retention_tradeoff(
        filter_by_topics(records, INPUT_TOPICS), max_log_ts, ttl_hours
    )


def expiry_damage(
    spark: SparkSession, data_dir: str, retention: timedelta = timedelta(days=7)
) -> DataFrame:
    """Return the rows that would be missing, extra or incorrect downstream with the given TTL."""
    decoded = decode(read_table(spark, data_dir, "topic_records"), MOVIES, DIRECTORS)
    valid = validate_records(decoded, OnViolation.DROP).drop(
        "record_key", "record_value"
    )
    timestamped = materialize(valid.withColumn(CLOCK_COLUMN, epoch_micros("log_ts")))
    logs = MOVIE_PUBLICATION.logs(timestamped, carry=[CLOCK_COLUMN])
    actual = (
        compute_changes_with_ttl(NOMINATED_MOVIES, *logs, retention)
        .as_log(PAIR_KEY_COLUMNS)
        .current()
    )
    mismatches = differences(
        actual,
        NOMINATED_MOVIES.snapshot(*logs),
        PAIR_KEY_COLUMNS,
        ["director", "movie"],
    )
    return mismatches.selectExpr(*PAIR_KEY_COLUMNS, "finding", *NAME_COMPARISON_COLUMNS)


def approx_idle_gap_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate quantiles of the idle time between consecutive records with the same key."""
    records = filter_by_topics(
        read_table(spark, data_dir, "topic_records"), INPUT_TOPICS
    )
    return idleness.estimate_gap_quantiles(records, percents)


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find the primary and foreign keys that are frequent enough to skew the join."""
    log = read_table(spark, data_dir, "movie_changes")
    return find_frequent_values(log, ["movie_id", "director_id"], min_share)


def replay_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group directors linked by movie reassignments so each group can be replayed independently."""
    movie_directors = (
        read_table(spark, data_dir, "movie_changes")
        .where("NOT is_delete AND director_id IS NOT NULL")
        .select("movie_id", "director_id")
    )
    # Connect a movie's directors through its minimum director ID to avoid generating all pairs.
    anchors = movie_directors.groupBy("movie_id").agg(
        F.expr("min(director_id) AS anchor")
    )
    hot_keys = BusyKeys.find(movie_directors, ["movie_id"])
    edges = materialize(
        salted_join(
            movie_directors.distinct(),
            anchors,
            ["movie_id"],
            ["director_id"],
            busy=hot_keys,
        )
        .groupBy("director_id", "anchor")
        .agg(F.expr("count_if(director_id = anchor) AS movies"))
    )
    components = find_connected_components(edges, "director_id", "anchor").toDF(
        "director_id", "root"
    )
    members = materialize_if_large(
        edges.groupBy("director_id")
        .agg(F.expr("sum(movies) AS movies"))
        .join(components, "director_id", "left")
        .selectExpr("director_id", "coalesce(root, director_id) AS group_id", "movies")
    )
    group_sizes = members.groupBy("group_id").agg(
        F.expr("count(*) AS group_directors"), F.expr("sum(movies) AS group_movies")
    )
    return salted_join(
        members.drop("movies"), group_sizes, ["group_id"], spread_by=["director_id"]
    )


def key_return_model(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    horizon: timedelta = timedelta(days=7),
) -> DataFrame:
    """Fit, save and apply a model predicting whether each movie changes again within the horizon."""
    log = read_table(spark, data_dir, "movie_changes")
    activity = return_model.KeyActivity.of(log, "movie_id", "seq", "event_ts", horizon)
    model = return_model.fit(activity.examples())
    if model is not None:
        with staged(
            next_version_location(resolve_work_folder(spark, "return-model", work_dir))
        ) as staging:
            model.save(staging.path)
    return return_model.score(model, activity.at_end())
