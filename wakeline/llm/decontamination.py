"""Detect benchmark items in documents, including variants with different numbers, names or units.

Items and documents are converted to templates, and their token windows are joined by hash. A
size-capped bitmap of the benchmark's hashes filters out nearly all non-matching windows before the
shuffle. Matching windows with the same offset between document and item form an alignment. An
alignment is a match if it is long enough and its name and unit slots map one-to-one.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.arrays import iter_text_chunks
from wakeline.llm.corpus import spread, stored, select_texts
from wakeline.llm.templates import NAME, UNIT, Lexicon, Template

# 16 MB. A larger benchmark only increases the false positives that reach the join.
_MAX_BITMAP_BITS = 1 << 27
_BITS_PER_WINDOW = 4096

_CHUNK_BYTES = 256 * 1024
_ROW_KEY = "xxhash64(CAST(doc_id AS BIGINT), coalesce(text, ''))"
_WINDOW_DDL = (
    "key BIGINT, reading BIGINT, position BIGINT, text_tokens BIGINT,"
    " types ARRAY<TINYINT>, fillers ARRAY<BIGINT>"
)

_WindowSelector = Callable[[Template, np.ndarray, int], np.ndarray]


@dataclass(frozen=True)
class MatchSettings:
    """Thresholds for matching a benchmark item, measured in template tokens.

    Matching windows of ``window`` tokens, each with at least ``min_literals`` non-slot tokens,
    must cover ``min_match`` tokens of the item, or the whole item if it is shorter. Items with
    fewer than ``min_item`` tokens are too generic to indicate contamination and never match.
    """

    window: int = 8
    min_literals: int = 3
    min_match: int = 13
    min_item: int = 5


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return one row per occurrence of a benchmark item (``item_id``, ``text``) in a document.

    The columns are ``doc_id``, ``row_key`` (distinguishes texts that share an id), ``item_id``,
    ``matched_tokens`` and ``changed_slots`` (the number of slots whose value differs).
    """
    item_windows = stored(_item_windows(benchmark, settings))
    doc_windows = _document_windows(docs, item_windows, settings)
    offset = F.expr("doc.position - item.position")
    tokens_sql = """transform(item.types, (type, at) -> struct(
        item.position + at AS position, type, item.fillers[at] AS was, doc.fillers[at] AS now))"""
    alignments = (
        doc_windows.alias("doc")
        .join(item_windows.alias("item"), ["key", "reading"])
        .where("doc.types = item.types")
        .groupBy("doc_id", "row_key", "item_id", "item_key", "reading", offset)
        .agg(
            F.expr(f"array_distinct(flatten(collect_set({tokens_sql}))) AS tokens"),
            F.expr(f"least(min(item.text_tokens), {settings.min_match}) AS needed"),
        )
    )
    bindings_sql = f"""array_distinct(transform(filter(tokens, one -> one.type IN ({NAME}, {UNIT})),
        one -> struct(one.was AS was, one.now AS now)))"""
    return (
        alignments.where("size(tokens) >= needed")
        .withColumn("bindings", F.expr(bindings_sql))
        .where("size(array_distinct(bindings.was)) = size(bindings)")
        .where("size(array_distinct(bindings.now)) = size(bindings)")
        .selectExpr(
            "doc_id",
            "row_key",
            "item_id",
            "CAST(size(tokens) AS BIGINT) AS matched_tokens",
            "CAST(size(filter(tokens, one -> one.was != one.now)) AS BIGINT) AS changed_slots",
        )
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the longest match's columns per row.

    Matching ignores case, punctuation and Unicode normalization form. Ties are broken by fewest
    changed slots, then lowest ``item_id``. Null or empty texts and items never match. Rows that
    share an id are evaluated independently, and duplicate items are counted once.
    """
    best_match_sql = (
        "min(struct(-matched_tokens AS shortness, changed_slots, item_id)) AS best"
    )
    match_summary = (
        benchmark_matches(docs, benchmark, settings)
        .groupBy(F.col("doc_id").alias("found_id"), F.col("row_key").alias("found_key"))
        .agg(
            F.expr("count(DISTINCT struct(item_id)) AS n_items"), F.expr(best_match_sql)
        )
    )
    doc_keys = select_texts(docs).selectExpr("doc_id", f"{_ROW_KEY} AS row_key")
    join_condition = F.expr("row_key = found_key AND doc_id <=> found_id")
    return doc_keys.join(stored(match_summary), join_condition, "left").selectExpr(
        "doc_id",
        "best IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "best.item_id",
        "coalesce(-best.shortness, 0) AS matched_tokens",
        "coalesce(best.changed_slots, 0) AS changed_slots",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, preserving all input columns."""
    matches = benchmark_matches(docs, benchmark, settings)
    matched_keys = stored(
        matches.selectExpr("doc_id AS found_id", "row_key AS found_key").distinct()
    )
    keyed_docs = docs.selectExpr("struct(*) AS row", f"{_ROW_KEY} AS row_key")
    join_condition = F.expr("row_key = found_key AND row.doc_id <=> found_id")
    return keyed_docs.join(matched_keys, join_condition, "anti").select("row.*")


def _item_windows(benchmark: DataFrame, settings: MatchSettings) -> DataFrame:
    def select_windows(template: Template, keys: np.ndarray, width: int) -> np.ndarray:
        if width == settings.window:
            return np.arange(len(keys))
        return template.bounds[:-1][np.diff(template.bounds) == width]

    items = benchmark.selectExpr(
        "item_id", "xxhash64(text) AS item_key", "text"
    ).distinct()
    widths = range(min(settings.min_item, settings.window), settings.window + 1)
    return _extract_windows(items, widths, settings.min_literals, select_windows)


def _document_windows(
    docs: DataFrame, item_windows: DataFrame, settings: MatchSettings
) -> DataFrame:
    n_windows, widths = item_windows.selectExpr(
        "count(*)", "collect_set(size(types))"
    ).first()
    mask = (
        min(_MAX_BITMAP_BITS, 1 << ((n_windows + 1) * _BITS_PER_WINDOW).bit_length())
        - 1
    )
    nonzero_words = (
        item_windows.groupBy(F.expr(f"shiftright(key & {mask}, 6) AS word"))
        .agg(F.expr("bit_or(shiftleft(1L, CAST(key & 63 AS INT))) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros((mask >> 6) + 1, np.int64)
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    broadcast_bitmap = docs.sparkSession.sparkContext.broadcast(bitmap)

    def select_windows(template: Template, keys: np.ndarray, width: int) -> np.ndarray:
        return np.flatnonzero(
            broadcast_bitmap.value[(keys & mask) >> 6] >> (keys & 63) & 1
        )

    keyed_docs = spread(select_texts(docs)).selectExpr(
        "doc_id", f"{_ROW_KEY} AS row_key", "text"
    )
    return _extract_windows(keyed_docs, widths, settings.min_literals, select_windows)


def _extract_windows(
    df: DataFrame,
    widths: Sequence[int],
    min_literals: int,
    select_windows: _WindowSelector,
) -> DataFrame:
    """Return one row per selected window of ``text``, passing the other columns through."""

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon()
        for chunk in (
            chunk
            for batch in batches
            for chunk in iter_text_chunks(batch, _CHUNK_BYTES)
        ):
            for template in Template.readings(chunk, lexicon):
                for width in widths:
                    keys = template.window_keys(width)
                    starts = template.usable(
                        select_windows(template, keys, width), width, min_literals
                    )
                    if len(starts):
                        yield _build_window_batch(chunk, template, keys, starts, width)

    return df.mapInArrow(
        scan_batches, f"{df.drop('text').schema.toNullable().toDDL()}, {_WINDOW_DDL}"
    )


def _build_window_batch(
    batch: pa.RecordBatch,
    template: Template,
    keys: np.ndarray,
    starts: np.ndarray,
    width: int,
) -> pa.RecordBatch:
    row_indices = template.owners(starts)
    token_indices = (starts[:, None] + np.arange(width)).ravel()
    offsets = np.arange(len(starts) + 1, dtype=np.int32) * width
    passthrough_columns = {
        name: batch[name].take(row_indices)
        for name in batch.column_names
        if name != "text"
    }
    window_columns = {
        "key": keys[starts],
        "reading": np.full(len(starts), template.reading),
        "position": starts - template.bounds[row_indices],
        "text_tokens": np.diff(template.bounds)[row_indices],
        "types": pa.ListArray.from_arrays(
            offsets, template.types[token_indices].astype(np.int8)
        ),
        "fillers": pa.ListArray.from_arrays(
            offsets, template.values[token_indices].view(np.int64)
        ),
    }
    return pa.record_batch(passthrough_columns | window_columns)
