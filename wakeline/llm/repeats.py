"""Exact substring deduplication across documents using sharded suffix arrays.

A window is a substring of the minimum match length. Identical windows are adjacent in a suffix
array, and remain adjacent in any subset that contains all of them. Suffixes are therefore
partitioned to co-locate identical windows, and each shard is sorted with the difference-cover
algorithm.

1. A window's anchor (minimizer) is the minimum hash of its substrings of about half its length, so
   identical windows share an anchor. Consecutive windows with the same anchor form one fragment.
2. Anchors are counted across the corpus. Fragments whose anchor occurs in only one document cannot
   match and are dropped before the shuffle. Fragments of hot anchors are salted across shards.
3. Each shard builds suffix arrays over its fragments and compares adjacent prefixes. In each run of
   identical windows, those outside the earliest document are duplicates.
4. For salted anchors, a second pass compares the first occurrences from each shard.

Hashes are used only for partitioning; window equality is checked byte for byte.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.llm.arrays import (
    CHUNK_BYTES,
    to_binary_array,
    lengths_to_bounds,
    mix64,
    concat_ranges,
    texts_to_bytes,
    run_bounds,
    window_hashes,
    window_starts,
)
from wakeline.llm.blocks import (
    Blocks,
    Features,
    assign_buckets,
    is_duplicate,
    pack_columns,
    read_totals,
    unpack_columns,
)
from wakeline.llm.corpus import find_exact_duplicates, stored, select_texts
from wakeline.llm.difference_cover import suffix_array
from wakeline.settings import Setting

# Anchors with more fragments than this are salted across shards to reduce skew.
FRAGMENTS_PER_SALT = Setting("spark.wakeline.llm.fragmentsPerSalt", 512)

_MAX_FRAGMENT_WINDOWS = 1024
_WINDOW_BATCH_SIZE = 32 * 1024
_SUFFIX_ARRAY_BYTES = 40 * 1024
_NO_ID = np.iinfo(np.int64).max
_FRAGMENTS_SCHEMA = "shard INT, numbers BINARY, bytes BINARY"
_MATCHES_SCHEMA = "block INT, start BIGINT, stop BIGINT, doc BIGINT, window BINARY"
_RESULT_SCHEMA = "doc_id BIGINT, n_bytes BIGINT, removed ARRAY<STRUCT<start: BIGINT, stop: BIGINT>>, kept BINARY"


def deduplicate_substrings(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` bytes that occur in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, the ``removed`` byte ranges and the ``kept`` bytes for each row.
    Ranges are maximal and ``stop`` is exclusive. A range may split a character, so ``kept`` may not
    be valid UTF-8. Null text is treated as empty. Rows with the same id are not deduplicated
    against each other, and null ids sort last.
    """
    texts = select_texts(docs)
    blocks = Blocks(texts)
    copies = find_exact_duplicates(texts)
    per_salt = FRAGMENTS_PER_SALT.of(docs.sparkSession)

    totals = blocks.totals(partial(_count_anchors, min_bytes), copies)
    shard_fn = partial(_shard_fragments, min_bytes, per_salt, blocks.count)
    shards = blocks.apply(shard_fn, _FRAGMENTS_SCHEMA, copies, totals).groupBy("shard")
    matches = stored(
        shards.applyInArrow(
            lambda shard: _search_shard(shard, min_bytes), _MATCHES_SCHEMA
        )
    )

    first_doc = F.min("doc").over(Window.partitionBy("window"))
    salted_repeats = (
        matches.where("window IS NOT NULL")
        .withColumn("first", first_doc)
        .where("doc > first")
    )
    columns = ["block", "start", "stop"]
    repeats = (
        matches.where("window IS NULL")
        .select(columns)
        .union(salted_repeats.select(columns))
    )
    return blocks.apply(
        partial(_remove_repeated_ranges, min_bytes), _RESULT_SCHEMA, copies, repeats
    )


def _concat_text_bytes(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    texts = texts_to_bytes(rows["text"])
    return np.frombuffer(b"".join(texts), np.uint8), lengths_to_bounds(
        [len(text) for text in texts]
    )


def _compute_anchors(data: np.ndarray, width: int) -> np.ndarray:
    """Return the anchor hash of the window starting at each position."""
    ngram_size = max(1, width * 9 // 16)
    min_hashes = window_hashes(data, ngram_size)
    covered = 1
    while step := min(covered, width - ngram_size + 1 - covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered += step
    return min_hashes


class _Fragments:
    """The byte offset, window count and anchor of each fragment in a block.

    Exact duplicates of earlier documents produce no fragments, because they cannot contain the
    first occurrence of a window.
    """

    def __init__(self, block: pa.Table, copies: pa.Table, width: int):
        self.data, bounds = _concat_text_bytes(block)
        windows_per_doc = np.maximum(np.diff(bounds) - width + 1, 0) * ~is_duplicate(
            block, copies
        )
        ends = bounds[:-1] + windows_per_doc
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[bounds] = is_boundary[::_MAX_FRAGMENT_WINDOWS] = True

        starts = [np.empty(0, np.int64)]
        anchors = [np.empty(0, np.uint64)]
        for offset in range(0, len(self.data) - width + 1, _WINDOW_BATCH_SIZE):
            batch_anchors = _compute_anchors(
                self.data[offset : offset + _WINDOW_BATCH_SIZE + width - 1], width
            )
            anchor_changed = np.concatenate(
                [[True], batch_anchors[1:] != batch_anchors[:-1]]
            )
            batch_starts = np.flatnonzero(
                anchor_changed | is_boundary[offset : offset + len(batch_anchors)]
            )
            starts.append(offset + batch_starts)
            anchors.append(batch_anchors[batch_starts])
        starts = np.concatenate(starts)
        anchors = np.concatenate(anchors)

        rows = np.searchsorted(bounds, starts, "right") - 1
        window_counts = (
            np.minimum(np.append(starts, len(self.data))[1:], ends[rows]) - starts
        )
        has_windows = window_counts > 0
        self.starts = starts[has_windows]
        self.windows = window_counts[has_windows]
        self.anchors = Features(mix64(anchors[has_windows]), rows[has_windows])


def _count_anchors(width: int, block: pa.Table, copies: pa.Table) -> list[np.ndarray]:
    anchors = _Fragments(block, copies, width).anchors
    return [anchors.keys, anchors.count(anchors.first_in_doc()), anchors.count()]


def _shard_fragments(
    width: int,
    per_salt: int,
    shards: int,
    block: pa.Table,
    copies: pa.Table,
    totals: pa.Table,
) -> pa.Table:
    fragments = _Fragments(block, copies, width)
    anchors = fragments.anchors
    doc_counts, fragment_counts = read_totals(totals, 2)[:, anchors.index]
    doc_ids = block["doc_id"].fill_null(_NO_ID).to_numpy()[anchors.docs]

    # Cap the salt count at sqrt(fragment count) to balance per-shard work against the second pass.
    num_salts = np.ceil(
        np.minimum(fragment_counts / per_salt, np.sqrt(fragment_counts))
    ).astype(np.uint64)
    salt = (
        mix64(mix64(doc_ids.view(np.uint64)) + fragments.starts.view(np.uint64))
        % num_salts
    )
    salted_keys = mix64(anchors.keys[anchors.index] + salt)
    candidates = np.flatnonzero(doc_counts > 1)
    candidates = candidates[np.argsort(salted_keys[candidates])]

    shard_ids = assign_buckets(salted_keys[candidates], shards)
    bounds = run_bounds(shard_ids)
    starts = fragments.starts[candidates]
    sizes = fragments.windows[candidates] + width - 1
    block_ids = np.full(len(candidates), block["block"][0].as_py())
    metadata = [
        salted_keys[candidates] & 0xFFFFFFFF,
        sizes,
        block_ids,
        starts,
        doc_ids[candidates],
        num_salts[candidates] > 1,
    ]
    return pa.table(
        {
            "shard": shard_ids[bounds[:-1]],
            "numbers": pack_columns(metadata, bounds),
            "bytes": to_binary_array(
                _gather_byte_ranges(fragments.data, starts, sizes),
                lengths_to_bounds(sizes)[bounds],
            ),
        }
    )


def _gather_byte_ranges(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Concatenate the given byte ranges, working in chunks to keep the index array small."""
    chunk_bounds = run_bounds(lengths_to_bounds(sizes)[:-1] // CHUNK_BYTES)
    chunks = [
        data[concat_ranges(starts[chunk], sizes[chunk])]
        for chunk in map(slice, chunk_bounds, chunk_bounds[1:])
    ]
    return np.concatenate([data[:0], *chunks])


def _search_shard(shard: pa.Table, width: int) -> pa.Table:
    """Find duplicates in a shard with CPU-cache-sized suffix arrays, keeping key groups intact."""
    metadata = unpack_columns(shard["numbers"])[0]
    data = np.frombuffer(b"".join(shard["bytes"].to_pylist()), np.uint8)
    order = np.argsort(metadata[0])
    offsets = lengths_to_bounds(metadata[1])[order]
    salted_keys, sizes, *source_columns = metadata[:, order]

    group_bounds = run_bounds(salted_keys)
    batch_bounds = group_bounds[
        run_bounds(lengths_to_bounds(sizes)[group_bounds[:-1]] // _SUFFIX_ARRAY_BYTES)
    ]
    matches = []
    for batch in map(slice, batch_bounds, batch_bounds[1:]):
        text = _gather_byte_ranges(data, offsets[batch], sizes[batch])
        matches.extend(
            _find_repeated_ranges(
                text, width, sizes[batch], *(column[batch] for column in source_columns)
            )
        )
    return pa.concat_tables(matches).combine_chunks()


def _find_repeated_ranges(
    text: np.ndarray,
    width: int,
    sizes: np.ndarray,
    block_ids: np.ndarray,
    starts: np.ndarray,
    doc_ids: np.ndarray,
    is_salted: np.ndarray,
) -> Iterator[pa.Table]:
    """Yield duplicate ranges, then first occurrences in salted fragments for the second pass."""
    bounds = lengths_to_bounds(sizes)
    window_offsets, fragment_ids = window_starts(bounds, width)
    is_repeated = _occurs_in_earlier_document(
        text, width, window_offsets, doc_ids[fragment_ids]
    )
    block_offsets = window_offsets + (starts - bounds[:-1])[fragment_ids]

    def build_matches(
        first: np.ndarray, last: np.ndarray, window_bytes: pa.Array
    ) -> pa.Table:
        return pa.table(
            {
                "block": block_ids[fragment_ids[first]].astype(np.int32),
                "start": block_offsets[first],
                "stop": block_offsets[last] + width,
                "doc": doc_ids[fragment_ids[first]],
                "window": window_bytes,
            }
        )

    runs = run_bounds(fragment_ids, is_repeated)
    is_repeated_run = is_repeated[runs[:-1]]
    yield build_matches(
        runs[:-1][is_repeated_run],
        runs[1:][is_repeated_run] - 1,
        pa.nulls(is_repeated_run.sum(), pa.binary()),
    )

    candidates = np.flatnonzero(~is_repeated & (is_salted[fragment_ids] > 0))
    if len(candidates):
        window_bytes = sliding_window_view(text, width)[
            window_offsets[candidates]
        ].ravel()
        window_bounds = width * np.arange(len(candidates) + 1)
        yield build_matches(
            candidates, candidates, to_binary_array(window_bytes, window_bounds)
        )


def _occurs_in_earlier_document(
    text: np.ndarray, width: int, window_offsets: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    """Flag windows that also occur under a smaller doc id by comparing prefixes in suffix order."""
    window_index = np.full(len(text), -1)
    window_index[window_offsets] = np.arange(len(window_offsets))
    order = window_index[suffix_array(text.astype(np.int64) + 1)]
    order = order.compress(order >= 0)

    prefixes = (
        sliding_window_view(text, width)[window_offsets[order]]
        .view(f"S{width}")
        .ravel()
    )
    runs = run_bounds(prefixes)
    min_doc_ids = np.repeat(
        np.minimum.reduceat(doc_ids[order], runs[:-1]), np.diff(runs)
    )
    is_repeated = np.empty(len(window_offsets), bool)
    is_repeated[order] = doc_ids[order] > min_doc_ids
    return is_repeated


def _remove_repeated_ranges(
    width: int, block: pa.Table, copies: pa.Table, repeats: pa.Table
) -> pa.Table:
    data, bounds = _concat_text_bytes(block)
    duplicate_rows = np.flatnonzero(
        is_duplicate(block, copies) & (np.diff(bounds) >= width)
    )
    starts = np.sort(
        np.concatenate([repeats["start"].to_numpy(), bounds[duplicate_rows]])
    )
    stops = np.sort(
        np.concatenate([repeats["stop"].to_numpy(), bounds[duplicate_rows + 1]])
    )

    rows = np.searchsorted(bounds, starts, "right") - 1
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > stops[:-1]) | (rows[1:] != rows[:-1])
    starts = starts[is_boundary[:-1]]
    rows = rows[is_boundary[:-1]]
    stops = stops[is_boundary[1:]]

    segment_bounds = np.concatenate(
        [[0], np.column_stack([starts, stops]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(
        np.arange(len(segment_bounds) - 1) % 2 == 0, np.diff(segment_bounds)
    )
    span_offsets = np.searchsorted(rows, np.arange(len(bounds)))
    output_bounds = bounds - lengths_to_bounds(stops - starts)[span_offsets]
    spans = pa.record_batch(
        {"start": starts - bounds[rows], "stop": stops - bounds[rows]}
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_bytes": np.diff(bounds),
            "removed": pa.ListArray.from_arrays(span_offsets, spans.to_struct_array()),
            "kept": to_binary_array(data[keep_mask], output_bounds),
        }
    )
