"""Distributed lookup of corpus-wide counts for each document's features, such as n-grams.

The counts table is about as large as the corpus, too large to broadcast or to join per occurrence.
Instead, documents are hash-partitioned into blocks of a few megabytes. Each block pre-aggregates
its feature counts and shuffles each distinct feature to a hash bucket. Each bucket sums the partial
counts and emits the totals for every contributing block, which are then cogrouped with that block.

This limits skew: a feature present in every document reaches its bucket only once per block, and a
bucket is about the size of a block. Each (block, bucket) pair is shuffled as one compressed row.
"""

import hashlib
import math
from collections.abc import Callable
from functools import cached_property, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.arrays import (
    lengths_to_bounds,
    bounds_to_segment_ids,
    texts_to_bytes,
    run_bounds,
)
from wakeline.settings import MEGABYTE, Setting

# Bytes of text that a task holds at a time. Its working arrays use about 40x as much memory.
BLOCK_BYTES = Setting("spark.wakeline.llm.blockBytes", 3 * MEGABYTE)

_ROW_BYTES = 32
_MAX_BLOCK_SPLIT = 16
_PARCEL_SCHEMA = pa.schema(
    [("block", pa.int32()), ("bucket", pa.int32()), ("parcel", pa.binary())]
)
_PARCEL_DDL = "block INT, bucket INT, parcel BINARY"


def _stable_sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort indices and the sorted hashes.

    Sorting values is several times faster than argsort, so each hash's index is packed into its
    low bits. A second sort corrects the rare hashes that differ only in those bits.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
    order = (packed & index_mask).view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        order = order[np.argsort(sorted_hashes, kind="stable")]
        sorted_hashes = hashes[order]
    return order, sorted_hashes


class Features:
    """Occurrences of hashed features in a block's documents. Input must be in document order."""

    def __init__(self, hashes: np.ndarray, docs: np.ndarray):
        self.docs = docs
        self._order, sorted_hashes = _stable_sort_hashes(hashes)
        bounds = run_bounds(sorted_hashes)
        self.keys = sorted_hashes[bounds[:-1]]
        self._ranks = bounds_to_segment_ids(bounds)
        self.index = np.empty(len(hashes), np.int64)
        self.index[self._order] = self._ranks

    @cached_property
    def _runs(self) -> tuple[np.ndarray, np.ndarray]:
        return self._order, run_bounds(self._ranks, self.docs[self._order])

    def first_in_doc(self) -> np.ndarray:
        """Return a mask of the first occurrence of each feature in each document."""
        order, bounds = self._runs
        is_first = np.zeros(len(order), bool)
        is_first[order[bounds[:-1]]] = True
        return is_first

    def count_in_doc(self) -> np.ndarray:
        """Return the within-document feature count for each occurrence."""
        order, bounds = self._runs
        counts = np.empty(len(order), np.int32)
        counts[order] = np.repeat(np.diff(bounds), np.diff(bounds))
        return counts

    def count(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Count the selected occurrences of each key."""
        return np.bincount(self.index[selection], minlength=len(self.keys))


class Blocks:
    """Documents hash-partitioned into blocks by ``doc_id``.

    A block function receives the block's rows, sorted by ID and text, then one Arrow table per side
    input. A side input needs a ``block`` column, as returned by ``totals``, or a ``doc_id`` column.
    """

    def __init__(self, texts: DataFrame):
        spark = texts.sparkSession
        self.rows, text_bytes = texts.selectExpr(
            "count(*)", "sum(octet_length(text))"
        ).first()
        min_blocks = ((text_bytes or 0) + self.rows * _ROW_BYTES) / BLOCK_BYTES.of(
            spark
        )
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.count = max(
            1,
            math.ceil(min_blocks),
            min(shuffle_partitions, int(min_blocks * _MAX_BLOCK_SPLIT)),
        )
        self._texts = texts

    def apply(
        self, block_fn: Callable[..., pa.Table], schema: str, *side_inputs: DataFrame
    ) -> DataFrame:
        """Apply ``block_fn`` to each block and return the combined output rows."""
        side_columns = [df.columns for df in side_inputs]

        def process_block(block: pa.Table, side_rows: pa.Table | None) -> pa.Table:
            side_tables = [
                side_rows.filter(pc.equal(side_rows["side"], i)).select(columns)
                for i, columns in enumerate(side_columns)
            ]
            sorted_block = block.sort_by(
                [("doc_id", "ascending"), ("text", "ascending")]
            )
            return block_fn(sorted_block, *side_tables)

        blocks = self._routed(self._texts).groupBy("block")
        if not side_inputs:
            return blocks.applyInArrow(lambda block: process_block(block, None), schema)
        side_rows = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            [
                self._routed(df).withColumn("side", F.lit(i))
                for i, df in enumerate(side_inputs)
            ],
        )
        return blocks.cogroup(side_rows.groupBy("block")).applyInArrow(
            process_block, schema
        )

    def totals(
        self, count_fn: Callable[..., list[np.ndarray]], *side_inputs: DataFrame
    ) -> DataFrame:
        """Sum counts across all blocks and return a side input for ``read_totals``.

        ``count_fn`` returns a block's distinct hashed keys in ascending order, followed by any
        number of count arrays aligned with those keys.
        """
        num_buckets = self.count

        def emit_partial_counts(block: pa.Table, *side_tables: pa.Table) -> pa.Table:
            keys, *counts = count_fn(block, *side_tables)
            bucket_ids = assign_buckets(keys, num_buckets)
            bounds = run_bounds(bucket_ids)
            key_deltas = np.diff(keys, prepend=np.uint64(0))
            key_deltas[bounds[:-1]] = keys[bounds[:-1]]
            payloads = pack_columns([key_deltas, *counts], bounds)
            block_ids = pa.repeat(block["block"][0], len(payloads))
            return pa.table(
                [block_ids, bucket_ids[bounds[:-1]], payloads], schema=_PARCEL_SCHEMA
            )

        partial_counts = self.apply(emit_partial_counts, _PARCEL_DDL, *side_inputs)
        return partial_counts.groupBy("bucket").applyInArrow(
            _aggregate_bucket_totals, _PARCEL_DDL
        )

    def _routed(self, df: DataFrame) -> DataFrame:
        if "block" in df.columns:
            return df
        return df.withColumn(
            "block", F.pmod(F.xxhash64("doc_id"), self.count).cast("int")
        )


def _aggregate_bucket_totals(questions: pa.Table) -> pa.Table:
    (key_deltas, *counts), bounds = unpack_columns(questions["parcel"])
    prefix_sums = key_deltas.cumsum()
    keys = prefix_sums - np.repeat(
        (prefix_sums - key_deltas)[bounds[:-1]], np.diff(bounds)
    )
    key_index = np.unique(keys, return_inverse=True)[1]
    totals = [
        np.bincount(key_index, column).astype(np.int64)[key_index] for column in counts
    ]
    return pa.table(
        [questions["block"], questions["bucket"], pack_columns(totals, bounds)],
        schema=_PARCEL_SCHEMA,
    )


def read_totals(packed_totals: pa.Table, num_columns: int) -> np.ndarray:
    """Unpack the corpus-wide totals for a block's keys, one array per count column, in key order."""
    if not len(packed_totals):
        return np.empty((num_columns, 0), np.int64)
    return unpack_columns(packed_totals.sort_by("bucket")["parcel"])[0]


def is_duplicate(block: pa.Table, duplicates: pa.Table) -> np.ndarray:
    """Return a mask of the rows listed in the block's partition of ``corpus.find_exact_duplicates``."""
    duplicate_keys = set(
        zip(
            duplicates["doc_id"].to_pylist(),
            duplicates["digest"].to_pylist(),
            strict=True,
        )
    )
    duplicate_ids = {doc_id for doc_id, _ in duplicate_keys}
    rows = zip(block["doc_id"].to_pylist(), texts_to_bytes(block["text"]), strict=True)
    mask = [
        doc_id in duplicate_ids
        and (doc_id, hashlib.sha256(text).digest()) in duplicate_keys
        for doc_id, text in rows
    ]
    return np.array(mask, bool)


def assign_buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Range-partition the hash space into equal buckets, so sorted hashes give sorted bucket IDs."""
    return ((hashes >> 32) * np.uint64(num_buckets) >> 32).astype(np.int32)


def pack_columns(columns: list[np.ndarray], bounds: np.ndarray) -> pa.Array:
    """Serialize each segment of the integer columns into one compressed payload.

    Bytes are grouped by significance (byte shuffling), so small values compress to a few bits.
    """
    compressor = zstandard.ZstdCompressor(level=1)
    byte_planes = np.empty((len(columns), 8, bounds[-1]), np.uint8)
    for plane, column in zip(byte_planes, columns, strict=True):
        plane[:] = column.astype("<i8").view(np.uint8).reshape(-1, 8).T
    header = bytes([len(columns)])
    segments = (
        byte_planes[:, :, start:stop].copy().data for start, stop in pairwise(bounds)
    )
    return pa.array(
        [header + compressor.compress(segment) for segment in segments], pa.binary()
    )


def unpack_columns(payloads: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize one or more payloads into concatenated columns and the bounds of each payload."""
    decompressor = zstandard.ZstdDecompressor()
    byte_planes = [
        np.frombuffer(decompressor.decompress(payload[1:]), np.uint8).reshape(
            payload[0], 8, -1
        )
        for payload in payloads.to_pylist()
    ]
    bounds = lengths_to_bounds([plane.shape[2] for plane in byte_planes])
    merged_planes = np.concatenate(byte_planes, axis=2)
    value_bytes = np.zeros((len(merged_planes), bounds[-1], 8), np.uint8)
    for column, byte_index in np.argwhere(merged_planes.any(axis=2)):
        value_bytes[column, :, byte_index] = merged_planes[column, byte_index]
    return value_bytes.view("<i8")[:, :, 0], bounds
