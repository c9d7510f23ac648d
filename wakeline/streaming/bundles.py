"""Exchange records with a stateful processor as text lines, bundled many per row.

Spark passes input to a Python processor row by row and value by value, which costs several times
more than processing a record. Each task therefore concatenates its lines per bucket before the
shuffle. Fields must not contain tabs or newlines, which ``TextFormat`` guarantees.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from operator import attrgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUNDLE_SCHEMA = "bucket BIGINT, lines STRING"

_BYTES_PER_SORT = 16 << 20
_BYTES_PER_FRAME = 8 << 20


def chunk_by_size[T](
    items: Iterable[T], limit: int, size_fn: Callable = len
) -> Iterator[list[T]]:
    """Yield chunks of consecutive items, closing each once its total size reaches ``limit``."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_fn(item)
        if chunk_size >= limit:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def bundle(
    batches: Iterable[pa.RecordBatch], latest: str = ""
) -> Iterator[pa.RecordBatch]:
    """Concatenate ``lines``, grouping by all other columns within chunks of bounded size.

    ``latest`` names a timestamp column to exclude from the grouping; each bundle gets its maximum.
    """
    for chunk in chunk_by_size(batches, _BYTES_PER_SORT, attrgetter("nbytes")):
        group_columns = [
            name for name in chunk[0].schema.names if name not in ("lines", latest)
        ]
        rows = pa.concat_batches(chunk).sort_by(
            [(name, "ascending") for name in group_columns]
        )
        run_ends = [pc.run_end_encode(rows[name]).run_ends for name in group_columns]
        offsets = np.unique(np.concatenate([[0], *run_ends])).astype(np.int32)
        grouped_lines = pa.ListArray.from_arrays(offsets, rows["lines"])
        lines = pc.binary_join(grouped_lines, pa.scalar("\n", rows["lines"].type))
        bundles = (
            rows.select(group_columns).take(offsets[:-1]).append_column("lines", lines)
        )
        if latest:
            max_times = np.maximum.reduceat(
                rows[latest].cast(pa.int64()).to_numpy(), offsets[:-1]
            )
            bundles = bundles.append_column(
                latest, pa.array(max_times).cast(rows[latest].type)
            )
        yield bundles


def to_string_array(values: Sequence[str | None]) -> pa.Array:
    return pa.array(values, pa.large_string())


def concat_columns(separator: str, *columns: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(
        *columns, pa.scalar(separator, pa.large_string())
    )


def fields(
    lines: pa.Array, num_fields: int, indices: np.ndarray | None = None
) -> list[pa.Array]:
    """Split tab-delimited lines into columns, optionally taking only the lines at ``indices``."""
    flat_values = pc.split_pattern(lines, "\t").flatten()
    if len(flat_values) != num_fields * len(lines):
        raise ValueError(
            f"every line must have {num_fields} fields, and none of them may be null"
        )
    row_offsets = num_fields * (np.arange(len(lines)) if indices is None else indices)
    return [
        flat_values.take(row_offsets + field_index) for field_index in range(num_fields)
    ]


def parse_sorted_columns(
    bundles: Iterable[pd.DataFrame], num_fields: int
) -> list[pa.Array]:
    """Parse bundled lines into columns, sorted so rows with equal leading fields are adjacent."""
    payloads = to_string_array(
        [text for pdf in bundles for text in pdf["lines"].tolist()]
    )
    lines = pc.split_pattern(payloads, "\n").flatten()
    return fields(lines, num_fields, pc.sort_indices(lines).to_numpy())


def rows_per_frame(*columns: pa.Array) -> int:
    """Return how many rows fit in one pandas DataFrame, based on each column's longest value."""
    max_row_bytes = sum(
        pc.max(pc.binary_length(column)).as_py() or 1 for column in columns
    )
    return max(1, _BYTES_PER_FRAME // max_row_bytes)


def iter_pandas_frames(
    names: Sequence[str], *columns: pa.Array
) -> Iterator[pd.DataFrame]:
    """Yield the columns as size-bounded DataFrames without converting values to Python objects."""
    max_rows = rows_per_frame(*columns)
    for start in range(0, len(columns[0]), max_rows):
        # Copy each slice; otherwise it would keep the 64-bit offsets of the whole column.
        slices = (
            pa.concat_arrays([column.slice(start, max_rows)]).cast(pa.string())
            for column in columns
        )
        arrays = map(pd.arrays.ArrowExtensionArray, slices)
        yield pd.DataFrame(dict(zip(names, arrays, strict=True)), copy=False)
