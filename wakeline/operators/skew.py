"""Hot key detection and salted joins for skewed data."""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.settings import MIN_ROWS_PER_SPLIT
from wakeline.storage import is_small

SAMPLES_PER_SPLIT = 32
SAMPLE_SEED = 17
MAX_SPLITS = 65_536

# Splits are hash-partitioned, so they must be much smaller than a partition to balance the load.
SPLITS_PER_TASK = 4


def key_hash_sql(keys: Sequence[str]) -> str:
    """Return SQL for a 64-bit hash of the key columns, or a constant if there are none."""
    return f"xxhash64({', '.join(f'`{key}`' for key in keys)})" if keys else "0L"


def _get_shuffle_partitions(spark: SparkSession) -> int:
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class BusyKeys:
    """Hot keys: those with more than half as many rows as an average shuffle partition.

    ``pieces`` maps each hot key's hash to its number of splits. The target split size is at
    least ``1 / MAX_SPLITS`` of all rows, which bounds the map regardless of data volume. The
    map is estimated from a sample and only affects partitioning, so a missed key or a hash
    collision can hurt performance but not correctness.
    """

    keys: tuple[str, ...]
    rows_per_piece: int = 0
    pieces: dict[int, int] = field(default_factory=dict)

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> "BusyKeys":
        if keys and is_small(df):
            return cls(tuple(keys))
        num_partitions = _get_shuffle_partitions(df.sparkSession)
        min_split_rows = MIN_ROWS_PER_SPLIT.of(df.sparkSession)
        if keys:
            fraction = min(1.0, SAMPLES_PER_SPLIT / min_split_rows)
            sample_df = df.selectExpr(f"{key_hash_sql(keys)} AS hash").sample(
                fraction, SAMPLE_SEED
            )
            counts_df = (
                sample_df.rollup("hash")
                .count()
                .where(f"count > {min_split_rows * fraction}")
            )
            top_counts = counts_df.orderBy(F.desc("count")).take(
                min(2 * num_partitions, MAX_SPLITS) + 1
            )
            row_counts = {key_hash: count / fraction for key_hash, count in top_counts}
            total_rows = row_counts.pop(None, 0)
        else:
            total_rows = df.count()
            row_counts = {0: total_rows}
        split_size = max(
            min_split_rows,
            math.ceil(total_rows / min(SPLITS_PER_TASK * num_partitions, MAX_SPLITS)),
        )
        skew_threshold = max(split_size, total_rows / (2 * num_partitions))
        split_counts = {
            key_hash: math.ceil(count / split_size)
            for key_hash, count in row_counts.items()
            if count > skew_threshold
        }
        return cls(tuple(keys), split_size, split_counts)

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def holds_row(self) -> Column:
        return F.expr(self._among(self.pieces))

    def pieces_of_row(self) -> Column:
        """Return the split count for each row's key.

        Counts are rounded up to a power of two so that a few set lookups cover all keys.
        """
        hashes_by_split_count = defaultdict(list)
        for key_hash, count in self.pieces.items():
            hashes_by_split_count[1 << (count - 1).bit_length()].append(key_hash)
        cases = [
            f"WHEN {self._among(hashes)} THEN {count}"
            for count, hashes in hashes_by_split_count.items()
        ]
        return F.when(
            self.holds_row(), F.expr(f"CASE {' '.join(cases)} END")
        ).otherwise(1)

    def _among(self, hashes: Iterable[int]) -> str:
        return f"{key_hash_sql(self.keys)} IN ({', '.join(f'{key_hash}L' for key_hash in hashes)})"


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    condition: str = "true",
    busy: BusyKeys | None = None,
) -> DataFrame:
    """Equi-join a possibly skewed left side to a right side with a bounded row count per key.

    Left rows with a hot key are salted with a hash of ``spread_by``. Only right rows with a hot
    key are replicated, once per salt value. ``how`` must be inner, left, semi or anti.
    """
    on = list(on)
    busy = BusyKeys.find(left_df, on) if busy is None else busy
    if busy:
        num_salts = busy.pieces_of_row()
        left_df = left_df.withColumn("_salt", F.pmod(F.hash(*spread_by), num_salts))
        right_df = right_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        on.append("_salt")
    right_aliases = {name: f"_partner_{name}" for name in on}
    key_conditions = [f"`{name}` = `{alias}`" for name, alias in right_aliases.items()]
    joined_df = left_df.join(
        right_df.withColumnsRenamed(right_aliases),
        F.expr(" AND ".join([*key_conditions, f"({condition})"])),
        how,
    )
    return joined_df.drop("_salt", *right_aliases.values())


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join on a low-cardinality key, where a plain shuffle would leave most tasks idle.

    ``lookup_df`` must be no larger than its source tables. It is broadcast if those are small;
    otherwise the join is salted.
    """
    if is_small(lookup_df):
        return df.join(F.broadcast(lookup_df), list(on), how)
    return salted_join(df, lookup_df, on, spread_by, how)
