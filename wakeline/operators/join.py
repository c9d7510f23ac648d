"""Updating foreign-key join: computes a view over two changing tables, and its changelog."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.evaluation import with_pushdown_barrier
from wakeline.operators.changelog import ChangeLog, Changes, reject_reserved_columns
from wakeline.operators.skew import BusyKeys, salted_join
from wakeline.operators.temporal import join_parent_versions, join_key_names

# Internal columns in scope alongside the child and parent rows when view columns are evaluated.
STEP_COLUMNS = frozenset(
    {"position", "before", "after", "by_child", "by_parent", "child_deleted"}
    | {"child_before", "child_after", "parent_before", "parent_after"}
)


def _with_parent_moves(
    child_transitions: DataFrame, foreign_key: Sequence[str]
) -> DataFrame:
    """Emit a row for each child transition's old (``_move`` -1), unchanged (0) or new (1) parent."""
    fk_unchanged = " AND ".join(
        f"before.`{name}` = after.`{name}`" for name in foreign_key
    )
    return (
        child_transitions.selectExpr(
            "*", f"explode(IF({fk_unchanged}, array(0), array(-1, 1))) AS _move"
        )
        .selectExpr("*", "IF(_move < 0, before, after) AS _linked")
        .where(" AND ".join(f"_linked.`{name}` IS NOT NULL" for name in foreign_key))
    )


def compute_join_steps(
    child: ChangeLog, parent: ChangeLog, foreign_key: Sequence[str]
) -> DataFrame:
    """Return one row per parent-child pair and position with a child record or a parent change.

    The output columns are ``position``; the structs ``child_before``, ``child_after``,
    ``parent_before`` and ``parent_after``, null where that side is absent from the pair; and the
    flags ``by_child`` (the child has a record at this position), ``child_deleted`` (that record is
    a delete) and ``by_parent`` (the parent changes at this position). A foreign key update removes
    the child from one pair and adds it to another. Records from both logs at the same position
    are applied atomically.
    """
    fk_exprs = [f"_linked.`{name}`" for name in foreign_key]
    child_ranges = _with_parent_moves(
        child.transitions(until=True), foreign_key
    ).selectExpr(
        "position",
        "IF(_move < 0, position, until) AS until",
        "_linked",
        "IF(_move = 0, before, NULL) AS _replaced",
        "_move",
        "after IS NULL AS _deleted",
    )
    child_records = child.records.where("row IS NOT NULL").selectExpr(
        "position", "position AS until", "row AS _linked"
    )
    salt_cols = ["position", *[f"_linked.`{name}`" for name in child.key]]
    return join_parent_versions(
        child_ranges, parent, fk_exprs, salt_cols, like=child_records
    ).selectExpr(
        "position",
        "IF(at_start AND _move >= 0, _replaced, _linked) AS child_before",
        "IF(_move < 0, NULL, _linked) AS child_after",
        "parent_before",
        "parent_after",
        "at_start AS by_child",
        "_deleted AS child_deleted",
        "by_parent",
    )


def _to_column(given: str | Column) -> Column:
    return F.expr(given) if isinstance(given, str) else given


@dataclass(frozen=True)
class JoinView:
    """``SELECT columns FROM child JOIN parent ON child.foreign_key = parent's key WHERE filters``.

    ``child`` and ``parent`` are the table aliases used by the SQL in ``columns`` and
    ``pair_filter``. Columns listed in ``unqualified`` can be referenced without an alias.
    ``child_filter`` and ``parent_filter`` use one side's unqualified column names and are applied
    before any shuffle. ``key`` declares the result's primary key; as with the inputs, it is not
    enforced.

    A child that changes parent but keeps its view key produces a single update, which requires a
    shuffle by key. Set ``key_names_pair`` to skip that shuffle if each pair is guaranteed to have
    a unique, immutable key.
    """

    child: str
    parent: str
    foreign_key: tuple[str, ...]
    columns: tuple[str | Column, ...]
    key: tuple[str, ...] = ()
    child_filter: str | None = None
    parent_filter: str | None = None
    pair_filter: str | Column = "true"
    key_names_pair: bool = False
    unqualified: tuple[str, ...] = ()

    def filtered(
        self, child: ChangeLog, parent: ChangeLog
    ) -> tuple[ChangeLog, ChangeLog]:
        return (
            child.where(self.child_filter) if self.child_filter else child,
            parent.where(self.parent_filter) if self.parent_filter else parent,
        )

    def steps(self, child: ChangeLog, parent: ChangeLog) -> DataFrame:
        """Run ``compute_join_steps`` on the filtered logs and add ``before``/``after`` view rows."""
        return self.render(
            compute_join_steps(*self.filtered(child, parent), self.foreign_key)
        )

    def render(self, steps: DataFrame) -> DataFrame:
        """Add the ``before`` and ``after`` view rows to each step, null where no row exists."""
        is_matched = F.col(self.child).isNotNull() & F.col(self.parent).isNotNull()
        view_row = F.when(
            is_matched & _to_column(self.pair_filter),
            F.struct(*map(_to_column, self.columns)),
        )
        for image in ("before", "after"):
            aliases = {
                self.child: F.expr(f"child_{image}"),
                self.parent: F.expr(f"parent_{image}"),
            }
            expanded = (
                steps.withColumns(aliases)
                .select("*", *self.unqualified)
                .withColumn(image, view_row)
            )
            steps = expanded.select(
                *steps.columns, with_pushdown_barrier(F.col(image)).alias(image)
            )
        reject_reserved_columns(steps.schema["after"].dataType.names)
        return steps

    def changes(self, child: ChangeLog, parent: ChangeLog) -> Changes:
        """Return every change to the view, at the position of the record that caused it."""
        return self.changes_from(self.steps(child, parent))

    def changes_from(self, rendered_steps: DataFrame) -> Changes:
        """Build the view's changes from each pair's ``position``, ``before`` and ``after``."""
        changes = Changes.of(rendered_steps, self.key)
        return changes.per_key() if self.key and not self.key_names_pair else changes

    def snapshot(self, child: ChangeLog, parent: ChangeLog) -> DataFrame:
        """Compute the view's final state as a batch query."""
        child, parent = self.filtered(child, parent)
        return self.pair_rows(child.compacted(), parent.compacted(), like=child)

    def pair_rows(
        self,
        child: ChangeLog,
        parent: ChangeLog,
        group_cols: Sequence[str] = (),
        like: ChangeLog | None = None,
    ) -> DataFrame:
        """Compute the static join of two filtered logs with one record per key and ``group_cols``.

        ``like`` is a cheaper log with roughly the same children, used to detect hot parent keys.
        """
        join_keys = join_key_names(parent.key)

        def select_live_rows(
            log: ChangeLog, alias: str, key: Sequence[str], *extra_cols: str
        ) -> DataFrame:
            # Use the parent's top-level key columns so the join can reuse its existing partitioning.
            prefix = "" if alias == self.parent else "row."
            key_exprs = [
                f"{prefix}`{name}` AS {join_key}"
                for name, join_key in zip(key, join_keys, strict=True)
            ]
            return log.records.where("row IS NOT NULL").selectExpr(
                *key_exprs, *extra_cols, f"row AS {alias}"
            )

        pairs = salted_join(
            select_live_rows(child, self.child, self.foreign_key, *group_cols),
            select_live_rows(parent, self.parent, parent.key, *group_cols),
            on=[*join_keys, *group_cols],
            spread_by=[f"{self.child}.`{name}`" for name in child.key],
            busy=BusyKeys.find(
                select_live_rows(like or child, self.child, self.foreign_key), join_keys
            ),
        )
        filtered_pairs = pairs.select("*", *self.unqualified).where(self.pair_filter)
        return filtered_pairs.select(*group_cols, *map(_to_column, self.columns))
