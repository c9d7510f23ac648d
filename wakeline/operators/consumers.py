"""Lag and missed-delete detection for consumer groups restarting from committed offsets."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.operators.compaction import retention_cutoff, join_partitions
from wakeline.operators.skew import salted_join
from wakeline.sources.topics import PARTITION_COLUMNS, RECORD_ID_COLUMNS

_CONSUMER_KEY_COLUMNS = ["consumer_group", *PARTITION_COLUMNS]


def _select_record_metadata(records: DataFrame) -> DataFrame:
    return records.selectExpr(
        *RECORD_ID_COLUMNS, "log_ts", "record_key", "record_value IS NULL AS deletes"
    )


def compute_consumer_lag(
    records: DataFrame, offsets: DataFrame, retention: timedelta
) -> DataFrame:
    """Compute the lag for each committed offset and whether it is within tombstone retention."""
    min_offsets = offsets.groupBy(*PARTITION_COLUMNS).agg(
        F.expr("min(next_offset) AS unread_from")
    )
    backlog = join_partitions(_select_record_metadata(records), min_offsets).where(
        "log_offset >= unread_from"
    )
    lag_stats = (
        join_partitions(backlog.distinct(), offsets)
        .where("log_offset >= next_offset")
        .groupBy(_CONSUMER_KEY_COLUMNS)
        .agg(
            F.expr("count(*) AS unread"),
            F.expr("count_if(deletes) AS unread_tombstones"),
            F.expr("count(DISTINCT record_key) AS unread_keys"),
            F.expr("min(log_ts) AS oldest_ts"),
        )
    )
    within_retention = F.coalesce(
        F.col("oldest_ts") >= retention_cutoff(records, retention), F.lit(True)
    )
    return (
        offsets.select(_CONSUMER_KEY_COLUMNS)
        .join(lag_stats, _CONSUMER_KEY_COLUMNS, "left")
        .fillna(0, ["unread", "unread_tombstones", "unread_keys"])
        .withColumn("within_retention", within_retention)
    )


def find_missed_deletes(
    records: DataFrame, offsets: DataFrame, retention: timedelta
) -> DataFrame:
    """Find rows still in a consumer's state whose key's latest record is an expired tombstone."""
    key_cols = [*PARTITION_COLUMNS, "record_key"]
    keyed_records = _select_record_metadata(records).where("record_key IS NOT NULL")
    expired_tombstones = (
        keyed_records.groupBy(key_cols)
        .agg(
            F.expr("max(log_offset) AS tombstone_offset"),
            F.expr("max_by(IF(deletes, log_ts, NULL), log_offset) AS deleted_ts"),
        )
        .where(F.col("deleted_ts") < retention_cutoff(records, retention))
    )
    return (
        join_partitions(
            salted_join(
                keyed_records, expired_tombstones, key_cols, spread_by=["log_offset"]
            ),
            offsets,
        )
        .where("log_offset < next_offset AND next_offset <= tombstone_offset")
        .groupBy(*_CONSUMER_KEY_COLUMNS, "tombstone_offset", "record_key")
        .agg(
            F.expr("max(log_offset) AS held_offset"),
            F.expr("max_by(deletes, log_offset) AS gone"),
        )
        .where("NOT gone")
        .drop("gone")
    )
