"""Count aggregations over an updating join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.operators.changelog import IS_REMOVAL, ChangeLog, Changes
from wakeline.operators.ordering import KeyOrder, with_row_numbers
from wakeline.storage import materialize, materialize_if_large


def number_removals(messages: DataFrame, order: Sequence[str]) -> DataFrame:
    """Return the -U and -D messages with an inclusive running count in ``removals``."""
    return with_row_numbers(materialize(messages.where(IS_REMOVAL)), "removals", order)


def count_messages(changes: Changes) -> DataFrame:
    """Return a single row with change counts by type and the message count for each encoding."""
    return changes.frame.selectExpr(
        "count_if(before IS NULL) AS inserts",
        "count_if(before IS NOT NULL AND after IS NOT NULL) AS updates",
        "count_if(after IS NULL) AS deletes",
    ).selectExpr(
        "*",
        "updates + deletes AS removals",
        "inserts + 2 * updates + deletes AS retract_messages",
        "inserts + updates + deletes AS upsert_messages",
        "inserts - deletes AS view_rows",
    )


def count_pairs_per_parent(
    child: ChangeLog, parent: ChangeLog, foreign_key: Sequence[str]
) -> Changes:
    """Compute changes to ``SELECT parent key, count(*) AS pairs FROM the join GROUP BY parent key``.

    A parent's count is its number of children times a 0/1 flag for whether it exists. Both factors
    are running sums, so a parent insert or delete produces one row rather than one per child.
    """
    fk_exprs = [
        f"row.`{fk_col}` AS `{pk_col}`"
        for fk_col, pk_col in zip(foreign_key, parent.key, strict=True)
    ]
    fk_changed = " OR ".join(
        f"before.`{fk_col}` IS DISTINCT FROM after.`{fk_col}`" for fk_col in foreign_key
    )
    child_deltas = (
        child.transitions()
        .where(fk_changed)
        .selectExpr("position", "stack(2, before, -1, after, 1) AS (row, linked)")
        .selectExpr(*fk_exprs, "position", "linked", "0 AS arrived")
        .dropna(subset=list(parent.key))
    )
    parent_deltas = (
        parent.transitions()
        .where("(before IS NULL) != (after IS NULL)")
        .selectExpr(
            *parent.key,
            "position",
            "0 AS linked",
            "IF(before IS NULL, 1, -1) AS arrived",
        )
    )
    deltas = materialize_if_large(
        child_deltas.union(parent_deltas)
        .groupBy(*parent.key, "position")
        .agg(F.expr("sum(linked) AS linked"), F.expr("sum(arrived) AS arrived"))
    )
    running_totals = KeyOrder.measure(deltas, parent.key, "position").with_running_sums(
        deltas, {"children": deltas["linked"], "live": deltas["arrived"]}
    )

    def build_row_sql(count_expr: str) -> str:
        return f"IF({count_expr} > 0, struct({', '.join(parent.key)}, {count_expr} AS pairs), NULL)"

    counts = running_totals.selectExpr(
        "position",
        f"{build_row_sql('(children - linked) * (live - arrived)')} AS before",
        f"{build_row_sql('children * live')} AS after",
    )
    return Changes.of(counts, parent.key)
