"""Checks that replaying a view's retract and upsert streams reproduces the static query result."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.operators.changelog import ChangeLog, Changes
from wakeline.operators.epochs import Epochs
from wakeline.operators.feeds import WEIGHT
from wakeline.operators.join import JoinView


def view_at_cuts(
    view: JoinView, child: ChangeLog, parent: ChangeLog, epochs: Epochs
) -> DataFrame:
    """Evaluate the static query at every epoch boundary, identified by the ``epoch`` column."""
    child, parent = view.filtered(child, parent)
    return view.pair_rows(
        epochs.snapshots(child), epochs.snapshots(parent), ["epoch"], like=child
    )


def compute_net_changes(
    view: JoinView, child: ChangeLog, parent: ChangeLog, epochs: Epochs
) -> Changes:
    """Compute the view's net changes per epoch, using the epoch as the position.

    The inputs are compacted per epoch before the join, so intermediate steps are never computed.
    """
    child, parent = view.filtered(child, parent)
    unfiltered_view = replace(view, child_filter=None, parent_filter=None)
    return unfiltered_view.changes(
        epochs.coarsen(child).settled(), epochs.coarsen(parent).settled()
    )


def _retract_fold_at_cuts(
    messages: DataFrame, columns: list[str], epochs: Epochs
) -> DataFrame:
    # After aggregation each distinct row has at most one entry per epoch, which bounds the window.
    epoch_window = Window.partitionBy(columns).orderBy("epoch")
    return (
        epochs.label(messages)
        .groupBy("epoch", *columns)
        .agg(F.expr(f"sum({WEIGHT}) AS _net"))
        .where(f"_net != 0 AND epoch < {epochs.count}")
        .withColumn("copies", F.sum("_net").over(epoch_window))
        .withColumn("_end", F.lead("epoch", 1, epochs.count).over(epoch_window))
        .where("copies != 0")
        .selectExpr("explode(sequence(epoch, _end - 1)) AS epoch", *columns, "copies")
    )


def compare_encodings(
    static_df: DataFrame, changes: Changes, key: Sequence[str], epochs: Epochs
) -> DataFrame:
    """Compare each row's count in the static, retract and upsert results at every epoch boundary."""
    columns = [name for name in static_df.columns if name != "epoch"]
    payload = [name for name in columns if name not in key]
    retract_df = _retract_fold_at_cuts(changes.retract(), columns, epochs)
    upsert_log = ChangeLog.of(
        changes.upsert(), key, ["position"], payload, "kind = '-D'"
    )
    upsert_df = (
        epochs.snapshots(upsert_log)
        .records.where("row IS NOT NULL")
        .select("epoch", "row.*")
    )
    count_cols = ["static_rows", "retract_rows", "upsert_rows"]

    def select_counts(
        df: DataFrame, count_col: str, count_expr: str = "1L"
    ) -> DataFrame:
        counts = [
            f"{count_expr if name == count_col else '0L'} AS {name}"
            for name in count_cols
        ]
        return df.selectExpr("epoch", *columns, *counts)

    return (
        select_counts(static_df, "static_rows")
        .union(select_counts(retract_df, "retract_rows", "copies"))
        .union(select_counts(upsert_df, "upsert_rows"))
        .groupBy("epoch", *columns)
        .agg(*[F.sum(name).alias(name) for name in count_cols])
        .withColumn(
            "agrees", F.expr("static_rows = retract_rows AND static_rows = upsert_rows")
        )
    )
