"""Log compaction for keyed topics, and statistics for deciding when to run it."""

from dataclasses import dataclass
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.operators.ordering import KeyOrder, get_latest_per_key
from wakeline.operators.skew import SAMPLE_SEED, lookup_join
from wakeline.sources.topics import PARTITION_COLUMNS, RECORD_ID_COLUMNS
from wakeline.storage import is_small, materialize, materialize_if_large

RECORD_BYTES = "CAST(coalesce(length(record_key), 0) + coalesce(length(record_value), 0) AS BIGINT)"

# Topic defaults: a partition is eligible for compaction once 10% of it is superseded. Production
# keeps tombstones for a week, long enough for a consumer to restart from an old savepoint.
MIN_DIRTY_RATIO = 0.1
PRODUCTION_TOMBSTONE_RETENTION = timedelta(days=7)

# 2^14 HyperLogLog registers per partition give a standard error of about 0.8%.
_SKETCH_PRECISION = 14

_SAMPLE_FRACTION = 1 / 128


@dataclass(frozen=True)
class CleanerSettings:
    """Log cleaner settings. The defaults suit demos, triggering compaction after a few records."""

    segment_bytes: int = 1024
    min_dirty_ratio: float = MIN_DIRTY_RATIO
    tombstone_retention: timedelta = timedelta(milliseconds=300_000)


def retention_cutoff(records: DataFrame, retention: timedelta) -> Column:
    """Return the latest record timestamp minus ``retention``. Older records have expired."""
    return records.select(F.max("log_ts") - F.lit(retention)).scalar()


def join_partitions(
    records: DataFrame, partition_lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    return lookup_join(
        records, partition_lookup, PARTITION_COLUMNS, ["log_offset"], how
    )


def _meets_ratio(numerator: str, denominator: str, min_ratio: float) -> Column:
    threshold = Fraction(str(min_ratio)).limit_denominator(1_000_000)
    return F.expr(
        f"({numerator}) * {threshold.denominator} >= ({denominator}) * {threshold.numerator}"
    )


def _drop_superseded(records: DataFrame, is_eligible: str) -> DataFrame:
    """Keep the latest eligible record per key and partition, and deduplicate the rest by offset."""
    dedup_offset = F.expr(
        f"IF(({is_eligible}) AND record_key IS NOT NULL, NULL, log_offset)"
    )
    tagged = records.withColumn("_alone", dedup_offset)
    return get_latest_per_key(
        tagged, ["record_key", *PARTITION_COLUMNS, "_alone"], "log_offset"
    ).drop("_alone")


def _is_expired_tombstone(records: DataFrame, retention: timedelta) -> Column:
    return F.expr("record_value IS NULL") & (
        F.col("log_ts") < retention_cutoff(records, retention)
    )


def compact_fully(records: DataFrame, tombstone_retention: timedelta) -> DataFrame:
    """Return the latest record per key and partition, excluding expired tombstones.

    Records with a null key are retained.
    """
    is_expired = _is_expired_tombstone(records, tombstone_retention)
    return _drop_superseded(records, "true").where(
        F.expr("record_key IS NULL") | ~is_expired
    )


def _get_last_closed_offsets(record_sizes: DataFrame, segment_bytes: int) -> DataFrame:
    """Return each partition's last offset before the active segment, if there is one."""
    tail_totals = KeyOrder.measure(
        record_sizes, PARTITION_COLUMNS, "_from_end"
    ).with_running_sums(
        record_sizes.distinct(),
        {"tail_bytes": F.col("bytes"), "tail_records": F.lit(1)},
    )
    closed_records = tail_totals.where(
        f"tail_bytes > {segment_bytes} AND tail_records > 1"
    )
    return materialize(
        closed_records.groupBy(*PARTITION_COLUMNS).agg(
            F.max("log_offset").alias("closed_through")
        )
    )


def _select_record_sizes(records: DataFrame) -> DataFrame:
    return records.selectExpr(
        *RECORD_ID_COLUMNS, "record_key", f"{RECORD_BYTES} AS bytes"
    )


def _get_cleanable_ranges(records: DataFrame, segment_bytes: int) -> DataFrame:
    record_sizes = records.selectExpr(
        *RECORD_ID_COLUMNS, "bytes", "~log_offset AS _from_end"
    )
    if not is_small(records):
        # A record outside the active segment in a sample is also outside it in the full data. The
        # sample thus gives a guaranteed lower bound, and only the short tail above it needs sorting.
        bounds = _get_last_closed_offsets(
            materialize(record_sizes.sample(_SAMPLE_FRACTION, SAMPLE_SEED)),
            segment_bytes,
        )
        tail_records = join_partitions(record_sizes, bounds, "left").where(
            "closed_through IS NULL OR log_offset >= closed_through"
        )
        record_sizes = materialize(tail_records.drop("closed_through"))
    return _get_last_closed_offsets(record_sizes, segment_bytes)


def build_cleaning_plan(records: DataFrame, settings: CleanerSettings) -> DataFrame:
    """Return partitions eligible for compaction, with the last offset before their active segment."""
    # Planning takes several passes, which need only the record sizes and not the values.
    record_sizes = materialize_if_large(_select_record_sizes(records))
    cleanable_ranges = _get_cleanable_ranges(record_sizes, settings.segment_bytes)
    closed_records = join_partitions(record_sizes, cleanable_ranges).where(
        "log_offset <= closed_through"
    )
    dirty_partitions = _aggregate_dirty_stats(
        closed_records, settings.min_dirty_ratio
    ).where("eligible")
    return cleanable_ranges.join(dirty_partitions, list(PARTITION_COLUMNS), "semi")


def clean_dirty_partitions(
    records: DataFrame, settings: CleanerSettings = CleanerSettings()
) -> DataFrame:
    """Drop superseded records and expired tombstones from the closed segments of dirty partitions."""
    records_with_plan = join_partitions(
        records, materialize(build_cleaning_plan(records, settings)), "left"
    )
    is_cleanable = "coalesce(log_offset <= closed_through, false)"
    is_expired = F.expr(is_cleanable) & _is_expired_tombstone(
        records, settings.tombstone_retention
    )
    return (
        _drop_superseded(records_with_plan, is_cleanable)
        .where(~is_expired)
        .select(records.columns)
    )


def compute_dirty_stats(
    records: DataFrame, min_ratio: float = MIN_DIRTY_RATIO
) -> DataFrame:
    """Count the records and bytes in each partition superseded by a later record of the same key."""
    return _aggregate_dirty_stats(_select_record_sizes(records), min_ratio)


def _aggregate_dirty_stats(record_sizes: DataFrame, min_ratio: float) -> DataFrame:
    return (
        record_sizes.distinct()
        .groupBy(*PARTITION_COLUMNS, "record_key")
        .agg(
            F.expr("count(*) AS held"),
            F.expr("sum(bytes) - max_by(bytes, log_offset) AS stale"),
        )
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.expr("sum(held) AS records"),
            F.expr("sum(IF(record_key IS NULL, 0, held - 1)) AS superseded"),
            F.expr("sum(IF(record_key IS NULL, 0, stale)) AS superseded_bytes"),
        )
        .withColumn("dirty_ratio", F.expr("superseded / records"))
        .withColumn("eligible", _meets_ratio("superseded", "records", min_ratio))
    )


def estimate_dirty_ratio(
    records: DataFrame, min_ratio: float = MIN_DIRTY_RATIO
) -> DataFrame:
    """Estimate each partition's dirty ratio with HyperLogLog, shuffling only fixed-size sketches."""
    approx_key_count = f"hll_sketch_estimate(hll_sketch_agg(xxhash64(record_key), {_SKETCH_PRECISION}))"
    return (
        records.where("record_key IS NOT NULL")
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.expr("count(*) AS stored_rows"),
            F.expr(f"least({approx_key_count}, count(*)) AS est_keys"),
        )
        .withColumn("est_dirty_ratio", F.expr("1 - est_keys / stored_rows"))
        .withColumn("eligible", F.col("est_dirty_ratio") >= min_ratio)
    )


def find_cross_partition_keys(records: DataFrame) -> DataFrame:
    """Find keys that span multiple partitions, where neither offsets nor compaction can order them."""
    return (
        records.where("record_key IS NOT NULL")
        .select(*RECORD_ID_COLUMNS, "log_ts", "record_key")
        .distinct()
        .groupBy(*PARTITION_COLUMNS, "record_key")
        .agg(F.expr("count(*) AS held"), F.expr("max(log_ts) AS last_ts"))
        .groupBy("topic", "record_key")
        .agg(
            F.expr("sort_array(collect_list(partition_no)) AS partition_nos"),
            F.expr("sum(held) AS records"),
            F.expr(
                "max(struct(last_ts, partition_no)).partition_no AS latest_partition"
            ),
        )
        .where("size(partition_nos) > 1")
    )
