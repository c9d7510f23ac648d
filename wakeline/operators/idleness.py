"""Key idle-time statistics for choosing a state TTL."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.times import epoch_millis
from wakeline.operators.changelog import ChangeLog

# The rank error of an approximate quantile is at most the number of gaps divided by this value.
_QUANTILE_ACCURACY = 10_000


def _with_previous_record(records: DataFrame) -> DataFrame:
    """Deduplicate keyed records and pair each with the previous record for its topic and key."""
    log = ChangeLog.of(
        records.where("record_key IS NOT NULL"),
        key=["record_key", "topic"],
        order=["log_ts", "partition_no", "log_offset"],
        payload=["log_ts", "record_value IS NOT NULL AS live"],
    )
    return log.transitions(until=True)


def evaluate_retention_tradeoff(
    records: DataFrame, latest_ts: DataFrame, ttl_hours: Sequence[int]
) -> DataFrame:
    """Count expired keys and records that arrived after their state expired, per topic and TTL.

    Expired keys are counted as of the single timestamp in ``latest_ts``. A TTL of 0 disables expiry.
    """

    def exceeds_ttl(idle_time: str, hours: int) -> str:
        return f"{idle_time} > INTERVAL {hours} HOURS" if hours else "false"

    gap = "after.log_ts - before.log_ts"
    is_current_row = "until IS NULL AND after.live"
    ttl_stats = [f"""struct(
            {hours} AS ttl_hours,
            count_if(before.live AND {exceeds_ttl(gap, hours)}) AS lost_state,
            count_if({is_current_row} AND {exceeds_ttl("now - after.log_ts", hours)}) AS expired_keys
        )""" for hours in ttl_hours]
    return (
        _with_previous_record(records)
        .withColumn("now", latest_ts.scalar())
        .groupBy("topic")
        .agg(
            F.expr(f"array({', '.join(ttl_stats)}) AS outcomes"),
            F.expr(f"count_if({is_current_row}) AS live_keys"),
        )
        .selectExpr("topic", "inline(outcomes)", "live_keys")
        .selectExpr("* EXCEPT (live_keys)", "live_keys - expired_keys AS kept_keys")
    )


def estimate_gap_quantiles(records: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Estimate per-topic quantiles of the time between consecutive records with the same key."""
    gap_ms = epoch_millis("after.log_ts") - epoch_millis("before.log_ts")
    quantiles = F.percentile_approx(
        gap_ms, [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    return (
        _with_previous_record(records)
        .where("before IS NOT NULL")
        .groupBy("topic")
        .agg(F.expr("count(*) AS gaps"), quantiles.alias("gap_ms"))
        .withColumn("pct", F.lit(list(percentiles)))
        .selectExpr("topic", "gaps", "inline(arrays_zip(pct, gap_ms))")
        .select("topic", "pct", "gaps", "gap_ms")
    )
