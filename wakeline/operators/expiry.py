"""State TTL for joins: expire rows that have been idle for longer than the retention period.

Nothing is emitted when a row expires. Later records no longer see it, so updates and deletes
can be missing from the output.
"""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.times import to_micros
from wakeline.operators.changelog import ChangeLog, Changes
from wakeline.operators.join import JoinView, compute_join_steps

# Optional column holding each record's write timestamp, in microseconds.
CLOCK_COLUMN = "clock"


def current_processing_time() -> Column:
    """Return the processing time in microseconds.

    In a stream, this is the micro-batch planning time, which stays the same if the batch is retried.
    """
    return F.expr("unix_micros(current_timestamp())")


def row_with_clock() -> Column:
    return F.col("row").withField(CLOCK_COLUMN, F.col(CLOCK_COLUMN)).alias("row")


def mask_expired_rows(steps: DataFrame, retention: timedelta) -> DataFrame:
    """Null out rows that have expired as of each step. Positions and rows need a ``clock`` field."""
    if not retention:
        return steps
    row_cols = ("child_before", "child_after", "parent_before", "parent_after")
    cutoff = f"position.{CLOCK_COLUMN} - {to_micros(retention)}"
    return steps.withColumns(
        {
            name: F.expr(f"IF({name}.{CLOCK_COLUMN} >= {cutoff}, {name}, NULL)")
            for name in row_cols
        }
    )


def compute_changes_with_ttl(
    view: JoinView, child: ChangeLog, parent: ChangeLog, retention: timedelta
) -> Changes:
    """Compute in one batch the changes a streaming join would emit with the given state TTL.

    Both logs must have a ``clock`` column.
    """
    timestamped_cols = {
        "position": F.expr(f"struct(position AS at, {CLOCK_COLUMN})"),
        "row": row_with_clock(),
    }
    logs = [
        replace(log, records=log.records.withColumns(timestamped_cols))
        for log in view.filtered(child, parent)
    ]
    steps = view.render(
        mask_expired_rows(compute_join_steps(*logs, view.foreign_key), retention)
    )
    return Changes.of(steps.withColumn("position", F.col("position.at")), view.key)
