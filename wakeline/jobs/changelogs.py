"""Jobs on a single changelog: normalization, versioning, materialization and compaction."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.fields import TextFormat
from wakeline.operators.changelog import ChangeLog, Changes, compact_through
from wakeline.operators.constraints import OnViolation, append_only, mark_appendable
from wakeline.operators.ordering import get_latest_per_key
from wakeline.plans.catalog import (
    MOVIE_COLUMNS,
    director_log,
    get_latest_savepoint,
    read_directors,
    read_movies,
)
from wakeline.sinks.tables import BatchLog, replace_table
from wakeline.sources.tables import read_table, stream_table
from wakeline.storage import materialize, get_or_create_json, resolve_work_folder
from wakeline.streaming.intake import InputBatcher, replay_batch_limit
from wakeline.streaming.runner import StopCondition, has_checkpoint
from wakeline.streaming.state import transitions

# Movie columns that the view depends on, excluding provenance.
_JOINED_COLUMNS = ("director_id", "movie_name", "nominated")


def normalize_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the movie changelog so that updates and deletes include the before image."""
    return (
        read_movies(spark, data_dir)
        .changes()
        .retract()
        .withColumnRenamed("position", "seq")
    )


def stream_normalize_changelog(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    until: StopCondition = StopCondition.DRAINED,
) -> DataFrame:
    """Stream the director changelog, reconstructing before images in each micro-batch."""
    work_path = resolve_work_folder(spark, "normalize", work_dir)
    batcher = InputBatcher(
        work_path,
        ["seq"],
        replay_batch_limit(read_table(spark, data_dir, "director_changes")),
    )
    source_df = stream_table(spark, data_dir, "director_changes", bounded=False)
    # A query that has a checkpoint but no saved format was started with JSON encoding.
    text_format = TextFormat(
        **get_or_create_json(
            work_path / "text.json", {"delimited": not has_checkpoint(work_path)}
        )
    )
    transitions_df = transitions(
        director_log(batcher.records(source_df.schema)), text=text_format
    )
    messages_df = Changes(transitions_df).retract()
    sink = BatchLog(work_path / "changelog")
    batcher.follow(
        source_df, batcher.offer, messages_df, sink.append, until, store=False
    )
    return sink.read().drop("batch").withColumnRenamed("position", "seq")


def filter_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changelog of nominated movie titles, retracting movies no longer nominated."""
    titles = read_movies(spark, data_dir, ["movie_name", "nominated"]).where(
        "nominated"
    )
    return (
        titles.select("movie_name")
        .changes()
        .retract()
        .withColumnRenamed("position", "seq")
    )


def composite_key_changelog(
    spark: SparkSession,
    data_dir: str,
    key: Sequence[str] = ("user_id", "event_type"),
    order: str = "event_id",
    payload: Sequence[str] = ("props",),
) -> DataFrame:
    """Return a retract stream of the latest properties per user and event type.

    Distinct events may share a key and position; ties are resolved by keeping the greatest payload.
    """
    events_df = read_table(spark, data_dir, "events").dropna(subset=list(key))
    packed_df = events_df.select(*key, order, F.struct(*payload).alias("payload"))
    deduplicated_df = get_latest_per_key(packed_df, [order, *key], "payload").select(
        *key, order, "payload.*"
    )
    messages_df = (
        ChangeLog.of(deduplicated_df, key, [order], payload)
        .settled()
        .changes()
        .retract()
    )
    return messages_df.selectExpr(*key, f"position AS {order}", "kind", *payload)


def version_intervals(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write every movie version with its validity interval in log positions (SCD Type 2)."""
    versions_df = (
        read_movies(spark, data_dir)
        .versions()
        .selectExpr("movie_id", "* EXCEPT (movie_id)")
    )
    return replace_table(
        versions_df, resolve_work_folder(spark, "movie-versions", work_dir)
    )


def fold_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the current movie snapshot: the latest record per ID, excluding deleted movies."""
    current_df = read_movies(spark, data_dir).current()
    snapshot_df = current_df.selectExpr(
        "movie_id", "position AS seq", "* EXCEPT (movie_id, position)"
    )
    return replace_table(snapshot_df, resolve_work_folder(spark, "movies", work_dir))


def encode_append_only(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    on_refusal: OnViolation = OnViolation.QUARANTINE,
) -> DataFrame:
    """Write each director's first row to an append-only sink and count rejected later records."""
    work_path = resolve_work_folder(spark, "append-only", work_dir)
    sink = BatchLog(work_path / "appended")
    quarantine_path = work_path / "refused"
    flagged_df = materialize(mark_appendable(read_directors(spark, data_dir)))
    inserts_df = append_only(
        flagged_df, on_refusal, partial(replace_table, table=quarantine_path)
    )
    sink.append_missing(inserts_df, key=["director_id"])
    rejected_counts_df = flagged_df.groupBy("director_id").agg(
        F.expr("count_if(refused) AS refused")
    )
    return (
        sink.read()
        .join(rejected_counts_df, "director_id")
        .selectExpr(
            "director_id", "position AS seq", "director_name", "event_ts", "refused"
        )
    )


def drop_noop_updates(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    compared: Sequence[str] = _JOINED_COLUMNS,
) -> DataFrame:
    """Write the movie changelog, dropping records that change none of the compared columns."""
    source_df = read_table(spark, data_dir, "movie_changes")
    packed_df = source_df.withColumn("record", F.struct("*"))
    changelog = ChangeLog.of(
        packed_df, ["movie_id"], ["seq"], compared, "is_delete", carry=["record"]
    )
    changed_df = changelog.effective_records().select(
        "record.*", "change_type", "changed_columns"
    )
    output_df = replace_table(
        changed_df, resolve_work_folder(spark, "thinned-log", work_dir)
    )
    return output_df.select("seq", "movie_id", "change_type", "changed_columns")


def compact_log(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the latest changelog record per movie, retaining tombstones for lagging consumers."""
    compacted_df = get_latest_per_key(
        read_table(spark, data_dir, "movie_changes"), ["movie_id"], "seq"
    )
    output_df = replace_table(
        compacted_df, resolve_work_folder(spark, "compacted-log", work_dir)
    )
    return output_df.select("movie_id", "seq", *MOVIE_COLUMNS, "is_delete")


def compact_keep_active_tail(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compact the movie changelog through the latest savepoint, keeping all later records."""
    cutoff_seq = get_latest_savepoint(spark, data_dir)
    source_df = read_table(spark, data_dir, "movie_changes")
    compacted_df = compact_through(source_df, ["movie_id"], "seq", cutoff_seq)
    output_df = replace_table(
        compacted_df, resolve_work_folder(spark, "shortened-log", work_dir)
    )
    in_tail = "true" if cutoff_seq is None else f"seq > {cutoff_seq}"
    return output_df.selectExpr(
        "seq", "movie_id", *MOVIE_COLUMNS, "is_delete", f"{in_tail} AS in_tail"
    )
