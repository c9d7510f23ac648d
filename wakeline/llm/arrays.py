"""Vectorized NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike

# Text is scanned in chunks of about this size so that the working arrays fit in the CPU cache.
CHUNK_BYTES = 128 * 1024

# SplitMix64 generator constants.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + np.uint64(GOLDEN_RATIO_64)
    for shift, multiplier in _MIX_STEPS:
        values ^= values >> shift
        values *= np.uint64(multiplier)
    values ^= values >> 31
    return values


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``width`` values in ``log(width)`` passes."""
    if len(values) < width:
        return np.empty(0, np.uint64)
    values = values.astype(np.uint64, copy=False)
    hashes, current_width = values, 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-current_width]
            * np.uint64(pow(GOLDEN_RATIO_64, current_width, 1 << 64))
            + hashes[current_width:]
        )
        current_width *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(GOLDEN_RATIO_64) + values[current_width:]
            current_width += 1
    return mix64(hashes)


def segment_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each segment delimited by ``starts``, ignoring trailing zeros."""
    powers = np.full(len(values), GOLDEN_RATIO_64, np.uint64).cumprod()
    sums = np.add.reduceat(values * powers, starts)
    # Make each sum position-independent: shift it to the last position, then back to the first.
    return mix64(
        sums
        * powers[::-1][starts]
        * np.uint64(pow(GOLDEN_RATIO_64, -len(values), 1 << 64))
    )


def lengths_to_bounds(lengths: ArrayLike) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment ID of each position."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive equal rows."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges given by ``starts`` and ``lengths``."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def window_starts(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and segment ID of each window that fits within a single segment."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    return concat_ranges(bounds[:-1], counts), np.repeat(np.arange(len(counts)), counts)


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per segment of ``data``."""
    offsets = pa.array(bounds * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)]
    )


def texts_to_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.binary()).fill_null(b"").to_pylist()


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode texts, using replacement characters for invalid UTF-8, which Spark strings allow."""
    return [text.decode(errors="replace") for text in texts_to_bytes(texts)]


def iter_text_chunks(
    batch: pa.Table | pa.RecordBatch, max_bytes: int = CHUNK_BYTES, max_rows: int = 4096
) -> Iterator[pa.Table | pa.RecordBatch]:
    """Yield consecutive slices with about ``max_bytes`` of ``text`` each, never splitting a text."""
    sizes = np.maximum(
        pc.binary_length(batch["text"]).fill_null(0), max_bytes // max_rows
    )
    for start, stop in pairwise(run_bounds(lengths_to_bounds(sizes)[:-1] // max_bytes)):
        yield batch.slice(start, stop - start)
