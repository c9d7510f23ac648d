"""Counts and histories aggregated from the joined view's changelog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators.changelog import IS_ADDITION, ChangeLog
from wakeline.operators.counts import (
    count_messages,
    number_removals,
    count_pairs_per_parent,
)
from wakeline.operators.history import gather, sightings, with_history_so_far
from wakeline.plans.catalog import (
    NOMINATED_MOVIES,
    WATCHED_TITLE,
    read_directors,
    read_logs,
    read_movies,
)
from wakeline.storage import materialize


def _view_additions(movies: ChangeLog, directors: ChangeLog) -> DataFrame:
    messages_df = (
        NOMINATED_MOVIES.changes(movies, directors).upsert().where(IS_ADDITION)
    )
    return messages_df.selectExpr(
        "movie", "director", "struct(position AS seq, movie_id) AS place"
    )


def _aggregate_director_histories(additions_df: DataFrame) -> DataFrame:
    return gather(sightings(additions_df, "movie", "director", "place"), "movie")


def running_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each removal in the retract stream with a running count."""
    messages_df = NOMINATED_MOVIES.changes(*read_logs(spark, data_dir)).retract()
    projected_df = messages_df.selectExpr("position AS seq", "movie_id", "kind")
    return number_removals(projected_df, order=["seq", "movie_id"])


def encoding_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the view's changes by kind, and its messages under retract and upsert encoding."""
    return count_messages(NOMINATED_MOVIES.changes(*read_logs(spark, data_dir)))


def director_history_running(
    spark: SparkSession, data_dir: str, title: str = WATCHED_TITLE
) -> DataFrame:
    """Return the cumulative list of distinct directors at each insert or update of a title."""
    movies, directors = read_logs(spark, data_dir)
    # Filtering before the join is safe: a rename to this title counts as an addition either way.
    additions_df = materialize(
        _view_additions(movies.where(F.col("movie_name") == title), directors)
    )
    history_df = with_history_so_far(
        additions_df,
        _aggregate_director_histories(additions_df),
        "movie",
        "place",
        "directors",
    )
    return history_df.select("place.*", "director", "directors")


def director_history_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all distinct directors each title has had in the view, in first-seen order."""
    additions_df = _view_additions(*read_logs(spark, data_dir)).where(
        "movie IS NOT NULL"
    )
    return _aggregate_director_histories(additions_df).selectExpr(
        "movie", "additions", "seen.value AS directors"
    )


def movies_per_director_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an upsert changelog of each director's movie count in the view."""
    movies = read_movies(spark, data_dir, ["nominated", "director_id"]).where(
        "nominated"
    )
    counts = count_pairs_per_parent(
        movies, read_directors(spark, data_dir, []), ["director_id"]
    )
    return counts.upsert().selectExpr(
        "position AS seq", "director_id", "kind", "IF(kind = '-D', 0, pairs) AS movies"
    )
