"""Jobs that consume a change feed."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators.changelog import IS_ADDITION, IS_REMOVAL
from wakeline.operators.constraints import OnViolation, not_null
from wakeline.operators.feeds import IS_CHANGE, WEIGHT, differences
from wakeline.plans.catalog import NAME_COMPARISON_COLUMNS, OUTPUT_COLUMNS, read_feed
from wakeline.sinks.keyed_table import KeyedTable
from wakeline.sinks.tables import BatchLog, replace_table
from wakeline.sources.tables import read_table, stream_table
from wakeline.storage import resolve_work_folder
from wakeline.streaming.runner import run_batches
from wakeline.streaming.state import track_distinct_values


def _read_stored_view(spark: SparkSession, data_dir: str) -> DataFrame:
    stored_df = read_table(spark, data_dir, "stored_view")
    return stored_df.selectExpr("*", "metadata.*").select(*OUTPUT_COLUMNS, "applied_no")


def fold_retract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the feed without a key by netting additions and retractions of identical rows."""
    return read_feed(spark, data_dir).folded()


def primary_key_audit(
    spark: SparkSession, data_dir: str, key: Sequence[str] = ("id",)
) -> DataFrame:
    """Return the primary key values that have more than one row after the feed is applied."""
    return read_feed(spark, data_dir, key).key_violations()


def retract_to_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the feed to one upsert per update, including updates sent as delete/insert pairs."""
    return read_feed(spark, data_dir).upserts_per_change("change_no")


def retract_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retract protocol violations, which indicate lost or duplicated messages upstream."""
    return read_feed(spark, data_dir).protocol_faults()


def enforce_not_null(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    columns: Sequence[str] = ("id", "director", "movie"),
    mode: OnViolation = OnViolation.DROP,
) -> DataFrame:
    """Write the feed to a sink with a NOT NULL constraint on ``columns``."""
    messages_df = not_null(
        read_table(spark, data_dir, "retract_feed"), columns, mode
    ).distinct()
    stored_df = replace_table(
        messages_df, resolve_work_folder(spark, "not-null-sink", work_dir)
    )
    return stored_df.select("msg_no", "kind", "id", "director", "movie", "nominated")


def merge_feed_into_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge unapplied feed messages into a copy of the stale stored table."""
    table = KeyedTable(resolve_work_folder(spark, "merged-table", work_dir), ["id"])
    if table.last_version() is None:
        table.commit(
            0, _read_stored_view(spark, data_dir).withColumn("outcome", F.lit("kept"))
        )
    feed = read_feed(spark, data_dir)
    existing_df = table.read().selectExpr("id", "applied_no AS held_no", "true AS held")
    changes_df = (
        feed.as_log()
        .compacted()
        .records.join(existing_df, "id", "left")
        .where("(held_no IS NULL OR held_no < position) AND (held OR row IS NOT NULL)")
        .selectExpr(
            "IF(row IS NULL, '-D', '+U') AS kind",
            "id",
            *[f"row.{name}" for name in feed.payload],
            "position AS applied_no",
            "IF(held, 'updated', 'inserted') AS outcome",
        )
    )
    table.merge(table.last_version() + 1, changes_df)
    return table.read()


def reconcile_stored_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the consumer's table against the feed's state as of the last applied message."""
    stored_df = _read_stored_view(spark, data_dir)
    feed = read_feed(spark, data_dir)
    applied_log = feed.as_log().part(
        F.col("position") <= stored_df.select(F.max("applied_no")).scalar()
    )
    mismatches_df = differences(
        stored_df, applied_log.current(), feed.key, feed.payload
    )
    return mismatches_df.selectExpr("id", "finding", *NAME_COMPARISON_COLUMNS)


def stream_removal_count(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish running totals of the feed's removals after each batch and return the latest."""
    job_dir = resolve_work_folder(spark, "removal-count", work_dir)
    totals_log = BatchLog(job_dir / "totals")
    removals_df = stream_table(spark, data_dir, "retract_feed").where(IS_REMOVAL)
    totals_df = (
        removals_df.select("msg_no", "kind")
        .dropDuplicates(["msg_no"])
        .selectExpr(
            "count_if(kind = '-D') AS deletes",
            "count_if(kind = '-U') AS update_retractions",
            "count(*) AS removals",
        )
    )
    run_batches(totals_df, totals_log.append, job_dir, output_mode="complete")
    return totals_log.batch(totals_log.last_batch_id())


def stream_movies_per_director(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain a table of movie counts per director, decrementing on retractions."""
    job_dir = resolve_work_folder(spark, "movies-per-director", work_dir)
    table = KeyedTable(job_dir / "counts", ["director"])
    weighted_df = (
        stream_table(spark, data_dir, "retract_feed")
        .where(f"director IS NOT NULL AND {IS_CHANGE}")
        .selectExpr("msg_no", "director", f"{WEIGHT} AS weight")
    )
    by_director = weighted_df.dropDuplicates(["msg_no"]).groupBy("director")
    counts_df = by_director.agg(F.expr("sum(weight) AS movies"))
    run_batches(
        counts_df,
        partial(table.commit, is_delete="movies = 0"),
        job_dir,
        output_mode="update",
    )
    return table.read()


def stream_director_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Track the distinct directors of each title in the streaming feed, in first-seen order."""
    job_dir = resolve_work_folder(spark, "director-history", work_dir)
    table = KeyedTable(job_dir / "lists", ["movie"])
    feed_df = stream_table(spark, data_dir, "retract_feed")
    additions_df = feed_df.where(f"{IS_ADDITION} AND movie IS NOT NULL")
    updates_df = track_distinct_values(
        additions_df, key="movie", value="director", number="msg_no"
    )
    run_batches(updates_df.toDF("movie", "directors", "last_no"), table.commit, job_dir)
    return table.read()
