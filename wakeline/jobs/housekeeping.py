"""Topic maintenance jobs: compaction, tombstone retention and their impact on consumers."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.text import try_decode_utf8
from wakeline.operators import compaction, consumers
from wakeline.operators.compaction import (
    PRODUCTION_TOMBSTONE_RETENTION,
    CleanerSettings,
)
from wakeline.sinks.tables import replace_table
from wakeline.sources.tables import read_table
from wakeline.sources.topics import RECORD_ID_COLUMNS
from wakeline.storage import resolve_work_folder

_IS_TOMBSTONE = "record_value IS NULL AS is_tombstone"


def clean_topics(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: CleanerSettings = CleanerSettings(),
) -> DataFrame:
    """Compact and write the input topics, leaving active segments and clean partitions as is."""
    compacted_df = compaction.clean_dirty_partitions(
        read_table(spark, data_dir, "topic_records"), settings
    )
    return replace_table(
        compacted_df, resolve_work_folder(spark, "cleaned-topics", work_dir)
    ).selectExpr(
        *RECORD_ID_COLUMNS,
        "log_ts",
        _IS_TOMBSTONE,
        f"{compaction.RECORD_BYTES} AS record_bytes",
    )


def expire_tombstones(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    retention: timedelta = PRODUCTION_TOMBSTONE_RETENTION,
) -> DataFrame:
    """Fully compact and write the output topic, dropping tombstones older than ``retention``."""
    compacted_df = compaction.compact_fully(
        read_table(spark, data_dir, "output_records"), retention
    )
    return replace_table(
        compacted_df, resolve_work_folder(spark, "compacted-topic", work_dir)
    ).select(
        *RECORD_ID_COLUMNS,
        "log_ts",
        try_decode_utf8("record_key").alias("key_text"),
        F.expr(_IS_TOMBSTONE),
    )


def dirty_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partition's ratio of superseded records and its eligibility for compaction."""
    return compaction.compute_dirty_stats(read_table(spark, data_dir, "topic_records"))


def approx_dirty_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each partition's dirty ratio in one pass and fixed memory, to plan compaction."""
    return compaction.estimate_dirty_ratio(read_table(spark, data_dir, "topic_records"))


def key_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that span multiple partitions, for which compaction leaves stale rows."""
    return compaction.find_cross_partition_keys(
        read_table(spark, data_dir, "topic_records")
    ).select(
        "topic",
        F.hex("record_key").alias("key_hex"),
        try_decode_utf8("record_key").alias("key_text"),
        "partition_nos",
        "records",
        "latest_partition",
    )


def missed_deletes(
    spark: SparkSession,
    data_dir: str,
    retention: timedelta = PRODUCTION_TOMBSTONE_RETENTION,
) -> DataFrame:
    """Find rows that a restarting consumer would never delete once their tombstones expire."""
    records_df = read_table(spark, data_dir, "topic_records")
    offsets_df = read_table(spark, data_dir, "consumer_offsets")
    missed_df = consumers.find_missed_deletes(records_df, offsets_df, retention)
    return missed_df.withColumn("key_text", try_decode_utf8("record_key")).drop(
        "record_key"
    )


def consumer_backlog(
    spark: SparkSession,
    data_dir: str,
    retention: timedelta = PRODUCTION_TOMBSTONE_RETENTION,
) -> DataFrame:
    """Return each consumer's lag and whether its unread records are still within ``retention``."""
    records_df = read_table(spark, data_dir, "topic_records")
    return consumers.compute_consumer_lag(
        records_df, read_table(spark, data_dir, "consumer_offsets"), retention
    )
