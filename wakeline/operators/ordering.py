"""Skew-tolerant window functions that stay parallel when one key has a large share of the rows.

A regular window sends all rows of a key to one task. Here, hot keys are range-partitioned into
slices of consecutive rows and the window runs within each slice. The values a slice needs from
its neighbours (their last row, their totals) are aggregated separately and joined back. That
aggregate has one row per slice and the number of slices is bounded, so it is safe to broadcast.
All other keys go through the same single shuffle without being split.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wakeline.functions.encoding import JSON_TIMESTAMP_OPTIONS
from wakeline.functions.search import with_count_below
from wakeline.operators.skew import (
    SAMPLE_SEED,
    SAMPLES_PER_SPLIT,
    BusyKeys,
    key_hash_sql,
)


@dataclass(frozen=True)
class KeyOrder:
    """A window partitioned by ``keys`` (possibly empty) and ordered by one non-null column."""

    keys: tuple[str, ...]
    order: str
    busy: BusyKeys | None = None
    cuts: tuple[str, ...] = ()

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str], order: str) -> "KeyOrder":
        """Choose slice boundaries from a sample. ``df`` is read more than once if it has hot keys."""
        unsliced = cls(tuple(keys), order)
        hot_keys = BusyKeys.find(df, keys)
        if not hot_keys:
            return unsliced
        stride = min(SAMPLES_PER_SPLIT, hot_keys.rows_per_piece)
        boundaries = (
            df.where(hot_keys.holds_row())
            .select(unsliced._place().alias("place"))
            .sample(stride / hot_keys.rows_per_piece, SAMPLE_SEED)
            .selectExpr(
                "place",
                "row_number() OVER (PARTITION BY place.hash ORDER BY place) AS n",
            )
            .where(f"n % {stride} = 0")
            .select("place.hash", "n", F.to_json("place", JSON_TIMESTAMP_OPTIONS))
        )
        return cls(
            tuple(keys),
            order,
            hot_keys,
            tuple(boundary for *_, boundary in sorted(boundaries.collect())),
        )

    def with_neighbours(
        self,
        df: DataFrame,
        previous: dict[str, str] | None = None,
        next_at: str | None = None,
    ) -> DataFrame:
        """Deduplicate rows and add lag and lead columns within each key.

        ``previous`` maps output column names to the source columns to lag. ``next_at`` names the
        output column for the next row's order value. Rows with the same key and order value are
        treated as duplicates.
        """
        previous = previous or {}
        if len(set(self.cuts)) < len(self.cuts):
            # One row has enough duplicates to fill a slice, so drop them before the shuffle.
            df = df.dropDuplicates([*self.keys, self.order])
        sliced, window = self._sliced(df)
        lag_cols = {"_previous_at": self.order, **previous}
        result = sliced.withColumns(
            {name: F.lag(column).over(window) for name, column in lag_cols.items()}
        ).where(f"_previous_at IS DISTINCT FROM `{self.order}`")
        if next_at:
            result = result.withColumn(next_at, F.lead(self.order).over(window))
        if self.cuts:
            cross_slice_window = self._across_slices()
            carry_exprs = {
                name: F.lag(F.max_by(column, self.order)).over(cross_slice_window)
                for name, column in previous.items()
            }
            merge_exprs = {
                name: F.expr(f"IF(_previous_at IS NULL, _carried.`{name}`, `{name}`)")
                for name in previous
            }
            if next_at:
                carry_exprs[next_at] = F.lead(F.min(self.order)).over(
                    cross_slice_window
                )
                merge_exprs[next_at] = F.expr(
                    f"coalesce(`{next_at}`, _carried.`{next_at}`)"
                )
            result = self._mend(result, sliced, carry_exprs, merge_exprs)
        return result.drop("_previous_at")

    def with_running_sums(self, df: DataFrame, sums: dict[str, Column]) -> DataFrame:
        """Add a per-key running sum, including the current row, for each entry in ``sums``."""
        sliced, window = self._sliced(df)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        result = sliced.withColumns(
            {name: F.sum(expr).over(running_window) for name, expr in sums.items()}
        )
        if not self.cuts:
            return result
        preceding_slices = self._across_slices().rowsBetween(
            Window.unboundedPreceding, -1
        )
        carry_exprs = {
            name: F.sum(F.sum(expr)).over(preceding_slices)
            for name, expr in sums.items()
        }
        merge_exprs = {
            name: F.expr(f"`{name}` + coalesce(_carried.`{name}`, 0)") for name in sums
        }
        return self._mend(result, sliced, carry_exprs, merge_exprs)

    def _place(self) -> Column:
        return F.expr(
            f"struct({key_hash_sql(self.keys)} AS hash, `{self.order}` AS at)"
        )

    def _sliced(self, df: DataFrame) -> tuple[DataFrame, WindowSpec]:
        if not self.cuts:
            return df, Window.partitionBy(*self.keys).orderBy(self.order)
        with_sort_key = df.withColumn(
            "_busy_place", F.when(self.busy.holds_row(), self._place())
        )
        sort_key_type = with_sort_key.schema["_busy_place"].dataType
        sliced = with_count_below(
            with_sort_key, "_slice", "_busy_place", self.cuts, sort_key_type
        )
        window = Window.partitionBy(*self.keys, "_slice").orderBy(self.order)
        return sliced.drop("_busy_place"), window

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy("_slice")

    def _mend(
        self,
        result: DataFrame,
        sliced: DataFrame,
        carry_exprs: dict[str, Column],
        merge_exprs: dict[str, Column],
    ) -> DataFrame:
        # Joining on a struct lets null keys match, as they do in a window.
        join_key = F.struct(*self.keys, "_slice")
        slice_aggregates = (
            sliced.where(self.busy.holds_row())
            .groupBy(*self.keys, "_slice")
            .agg(*[expr.alias(name) for name, expr in carry_exprs.items()])
            .select(join_key.alias("_group"), F.struct(*carry_exprs).alias("_carried"))
        )
        return (
            result.withColumn("_group", F.when(self.busy.holds_row(), join_key))
            .join(F.broadcast(slice_aggregates), "_group", "left")
            .withColumns(merge_exprs)
            .drop("_group", "_carried", "_slice")
        )


def with_row_numbers(
    df: DataFrame,
    output_col: str,
    order: Sequence[str],
    keys: Sequence[str] = (),
    distinct: bool = False,
) -> DataFrame:
    """Add consecutive row numbers starting at 1, per key or globally if ``keys`` is empty.

    ``distinct`` drops duplicates; rows with the same key and order values must then be identical.
    """
    with_sort_key = df.withColumn(
        "_order", F.struct(*order) if len(order) > 1 else df[order[0]]
    )
    key_order = KeyOrder.measure(with_sort_key, keys, "_order")
    if distinct:
        # Without hot keys, deduplication can reuse the sort needed for row numbering.
        with_sort_key = (
            with_sort_key.distinct()
            if key_order.cuts
            else key_order.with_neighbours(with_sort_key)
        )
    return key_order.with_running_sums(with_sort_key, {output_col: F.lit(1)}).drop(
        "_order"
    )


def get_latest_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return the row with the highest ``order`` value for each key.

    Spark runs this filter as a window group limit on both sides of the shuffle, so each map task
    emits at most one row per key and hot keys need no slicing.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(order)))
    return df.withColumn("_age", row_number).where("_age = 1").drop("_age")
