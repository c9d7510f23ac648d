"""Temporal joins between position ranges and the parent row versions that overlap them.

Joining on the parent key alone would compare each range with the parent's whole history. A
range is instead compared with one block of consecutive versions at a time. Most histories fit a
single block. For longer ones, the overlapping blocks are found through a tree index of block
boundaries, with one small equi-join per level, so the cost scales with the output size.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.evaluation import with_pushdown_barrier
from wakeline.operators.changelog import ChangeLog
from wakeline.operators.skew import BusyKeys, salted_join
from wakeline.settings import MAX_BROADCAST_ROWS, VERSIONS_PER_BLOCK
from wakeline.storage import materialize, materialize_if_large

_OVERLAP_CONDITION = "(_to IS NULL OR _to > position) AND (until IS NULL OR _from < until OR _from = position)"


def join_key_names(parent_key: Sequence[str]) -> list[str]:
    """Return the aliases used for the parent key columns on both sides of a join."""
    return [f"_ref{index}" for index in range(len(parent_key))]


def _measure_long_histories(parent: ChangeLog, block_size: int) -> tuple[int, int]:
    """Return the maximum and total record counts of parents with over ``block_size`` records."""
    if parent.most_per_key <= block_size:
        return 0, 0
    return tuple(
        parent.records.groupBy(*parent.key)
        .agg(F.expr("count(*) AS _records"))
        .where(f"_records > {block_size}")
        .selectExpr("coalesce(max(_records), 0)", "coalesce(sum(_records), 0)")
        .first()
    )


@dataclass(frozen=True)
class _Histories:
    """All parent versions and the levels of their block index, ordered from root to leaf."""

    refs: list[str]
    versions: DataFrame
    levels: list[DataFrame]

    @classmethod
    def of(cls, parent: ChangeLog) -> "_Histories":
        spark = parent.records.sparkSession
        block_size = VERSIONS_PER_BLOCK.of(spark)
        if block_size < 2:
            raise ValueError(f"{VERSIONS_PER_BLOCK.name} must be at least 2")
        max_history_length, long_history_rows = _measure_long_histories(
            parent, block_size
        )
        key_order = replace(
            parent, most_per_key=max(max_history_length, block_size)
        ).key_order()

        def materialize_if_split(df: DataFrame) -> DataFrame:
            return materialize(df) if key_order.cuts else df

        changes_df = parent.transitions(order=key_order).where(
            "before IS DISTINCT FROM after"
        )
        versions_df = key_order.with_neighbours(
            materialize_if_split(changes_df), next_at="_to"
        )
        key_aliases = join_key_names(parent.key)
        columns = [
            f"`{name}` AS {alias}" for name, alias in zip(parent.key, key_aliases)
        ]
        columns += [
            "position AS _from",
            "_to",
            "before AS _old",
            "after AS parent_after",
        ]
        if not max_history_length:
            return cls(key_aliases, versions_df.selectExpr(*columns), [])

        numbered_df = key_order.with_running_sums(
            materialize_if_split(versions_df), {"_number": F.lit(1)}
        )
        columns.append(f"(_number - 1) DIV {block_size} AS _block")
        versions_df = materialize(numbered_df.selectExpr(*columns))
        levels = []
        nodes_df = versions_df
        versions_per_node = block_size
        while versions_per_node < max_history_length:
            nodes_df = materialize(
                _build_next_index_level(nodes_df, key_aliases, block_size)
            )
            can_broadcast = (
                2 * long_history_rows // versions_per_node
                <= MAX_BROADCAST_ROWS.of(spark)
            )
            levels.insert(0, F.broadcast(nodes_df) if can_broadcast else nodes_df)
            versions_per_node *= block_size
        return cls(key_aliases, versions_df, levels)

    @property
    def join_keys(self) -> list[str]:
        return [*self.refs, "_block"] if self.levels else self.refs

    def locate(self, ranges_df: DataFrame, foreign_key: Sequence[str]) -> DataFrame:
        """Return one row per range and overlapping version block."""
        key_exprs = {
            alias: F.expr(column)
            for alias, column in zip(self.refs, foreign_key, strict=True)
        }
        range_blocks_df = ranges_df.withColumns(
            key_exprs | ({"_block": F.expr("0L")} if self.levels else {})
        )
        no_hot_keys = BusyKeys(tuple(self.join_keys))
        for level_df in self.levels:
            joined_df = salted_join(
                range_blocks_df,
                level_df,
                self.join_keys,
                [],
                "left",
                _OVERLAP_CONDITION,
                no_hot_keys,
            )
            range_blocks_df = joined_df.withColumn(
                "_block", F.expr("coalesce(_node, 0L)")
            )
            range_blocks_df = range_blocks_df.drop("_node", "_from", "_to")
        return range_blocks_df


def _build_next_index_level(
    nodes_df: DataFrame, key_aliases: list[str], block_size: int
) -> DataFrame:
    """Compute the position range of each block, for parents that have multiple blocks."""
    return (
        nodes_df.groupBy(*key_aliases, F.expr("_block AS _node"))
        .agg(F.expr("min(_from) AS _from"), F.expr("max_by(_to, _from) AS _to"))
        .where("_node > 0 OR _to IS NOT NULL")
        .withColumn("_block", F.expr(f"_node DIV {block_size}"))
    )


def join_parent_versions(
    ranges_df: DataFrame,
    parent: ChangeLog,
    foreign_key: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join each half-open range ``[position, until)`` to the parent versions that overlap it.

    Returns one row for the start of the range and one for each later parent change. ``position``
    is set to that point, and ``parent_before`` and ``parent_after`` hold the parent's before and
    after images. ``at_start`` flags the start row, and ``by_parent`` indicates whether the parent
    changed at that position. A null ``until`` means the range is open-ended. ``like`` is an
    optional, cheaper approximation of ``ranges_df`` used to detect hot parent keys.
    """
    histories = _Histories.of(parent)
    range_blocks_df = histories.locate(ranges_df, foreign_key)
    skew_probe_df = (
        range_blocks_df if like is None else histories.locate(like, foreign_key)
    )
    hot_keys = BusyKeys.find(skew_probe_df, histories.join_keys)
    joined_df = salted_join(
        range_blocks_df,
        histories.versions,
        histories.join_keys,
        spread_by,
        how,
        _OVERLAP_CONDITION,
        hot_keys,
    )
    timing = F.expr(
        "CASE WHEN _from > position THEN 1 WHEN _from = position THEN 0 ELSE -1 END"
    )
    return joined_df.withColumn("_timing", with_pushdown_barrier(timing)).selectExpr(
        *[
            f"`{name}`"
            for name in ranges_df.columns
            if name not in ("position", "until")
        ],
        "IF(_timing > 0, _from, position) AS position",
        "_timing <= 0 AS at_start",
        "_timing >= 0 AS by_parent",
        "IF(_timing >= 0, _old, parent_after) AS parent_before",
        "parent_after",
    )


def with_parent(
    df: DataFrame, parent: ChangeLog, foreign_key: Sequence[str]
) -> DataFrame:
    """Add the parent's before and after images as of each row's ``position``; null if absent."""
    point_ranges_df = materialize_if_large(df).withColumn("until", F.col("position"))
    joined_df = join_parent_versions(
        point_ranges_df, parent, foreign_key, spread_by=["position"], how="left"
    )
    return joined_df.drop("at_start", "by_parent")
