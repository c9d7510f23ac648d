"""Keep a stored table in sync with a streaming change log."""

from functools import partial

from pyspark.sql import functions as F

from wakeline.operators.changelog import ChangeLog
from wakeline.sinks.keyed_table import KeyedTable
from wakeline.storage import Location
from wakeline.streaming.runner import run_batches


def mirror(log: ChangeLog, table: KeyedTable, work_folder: Location) -> None:
    """Merge all available records into ``table``, regardless of arrival order.

    A streaming aggregation keeps the latest record per key, including tombstones, so a late record
    cannot restore stale data. Partial aggregation reduces hot keys before the shuffle, and only
    updated keys are written.
    """
    value_columns = [
        name for name in log.records.schema["row"].dataType.names if name not in log.key
    ]
    latest_df = log.records.groupBy(*log.key).agg(
        F.max_by("row", "position").alias("row")
    )
    updates_df = latest_df.selectExpr(
        *log.key, *[f"row.`{n}`" for n in value_columns], "row IS NULL AS _deleted"
    )
    run_batches(
        updates_df,
        partial(table.commit, is_delete="_deleted"),
        work_folder,
        output_mode="update",
    )
