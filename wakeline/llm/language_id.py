"""Language identification using hyperdimensional profiles of letter trigrams.

Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing", 2016. Each letter maps to a
fixed random bipolar vector. A trigram vector binds three of these, each rotated by its position,
and a profile bundles (sums) the trigram vectors of a text or language. Trigrams are weighted by
the square root of their count so that a few frequent ones do not dominate.
"""

import unicodedata
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.evaluation import with_pushdown_barrier
from wakeline.llm.arrays import (
    decode_texts,
    mix64,
    bounds_to_segment_ids,
    iter_text_chunks,
)
from wakeline.llm.corpus import spread
from wakeline.llm.words import Characters

UNDETERMINED = "und"

# Caps the broadcast prototypes at 32 MB with the default dimensions.
MAX_LANGUAGES = 4096

_CODE_BITS = 21
_WORD_BOUNDARY = ord(" ")
_CHUNK_LIMITS = {"max_bytes": 512 * 1024, "max_rows": 128}
_TRIGRAM_BATCH_SIZE = 256
_BUNDLES_PER_LANGUAGE = 64
_PREDICTION_SCHEMA = "lang_pred STRING, score DOUBLE, n_trigrams BIGINT"


@dataclass(frozen=True)
class LanguageProfiles:
    """One L2-normalized prototype vector per language."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, dimensions: int = 2048) -> "LanguageProfiles":
        """Fit one prototype per ``lang`` from ``text``, ignoring rows with nulls or no letters.

        Trigram counts are pre-aggregated in each task before the shuffle, and each language is
        split into hash buckets, so the dominant language of a corpus does not cause skew.
        """
        if dimensions < 64 or dimensions % 64:
            raise ValueError("dimensions must be a positive multiple of 64")

        def build_partial_profile(counts: pa.Table) -> pa.Table:
            weights = np.sqrt(counts["count"].to_numpy(), dtype=np.float32)
            vector = _bundle_trigram_vectors(
                counts["trigram"].to_numpy(), weights[None], dimensions
            )[0]
            lang = pa.repeat(counts["lang"][0], dimensions)
            return pa.table(
                {"lang": lang, "at": np.arange(dimensions), "value": vector}
            )

        labelled_docs = spread(docs.select("lang", "text").dropna())
        rows = (
            labelled_docs.mapInArrow(
                _count_trigrams, "lang STRING, trigram BIGINT, count BIGINT"
            )
            .groupBy("lang", "trigram")
            .agg(F.sum("count").alias("count"))
            .withColumn("part", F.pmod(F.hash("trigram"), _BUNDLES_PER_LANGUAGE))
            .groupBy("lang", "part")
            .applyInArrow(build_partial_profile, "lang STRING, at BIGINT, value FLOAT")
            .groupBy("lang", "at")
            .agg(F.sum("value").alias("value"))
            .groupBy("lang")
            .agg(F.expr("sort_array(collect_list(struct(at, value))).value AS vector"))
            .take(MAX_LANGUAGES + 1)
        )
        if len(rows) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        rows.sort()
        vectors = np.array([row.vector for row in rows], np.float32).reshape(
            -1, dimensions
        )
        return cls(tuple(row.lang for row in rows), _l2_normalize(vectors))


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``n_trigrams`` for each row.

    Each row is classified independently from its full text. The score is the cosine similarity to
    the nearest prototype, clipped at 0. Ties go to the language that sorts first. Texts that are
    null or have no letters get ``und`` with score 0, as do all texts if ``profiles`` is empty.
    """
    return _with_prediction(docs.select("doc_id", "text"), profiles).select(
        "row.doc_id", "found.*"
    )


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    languages: Collection[str] | None = None,
    min_score: float = 0.15,
    min_trigrams: int = 100,
) -> DataFrame:
    """Keep rows predicted to be in ``languages`` (default: any), preserving all input columns.

    Rows predicted as ``und`` or scoring below ``min_score`` are dropped. Texts with fewer than
    ``min_trigrams`` trigrams score low in every language, so they are exempt from ``min_score``.
    """
    prediction = F.col("found")
    allowed_languages = set(profiles.languages if languages is None else languages) - {
        UNDETERMINED
    }
    passes_score_check = (prediction.score >= min_score) | (
        prediction.n_trigrams < min_trigrams
    )
    keep_condition = (
        prediction.lang_pred.isin(sorted(allowed_languages)) & passes_score_check
    )
    return _with_prediction(docs, profiles).where(keep_condition).select("row.*")


def _with_prediction(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (profiles.languages, profiles.prototypes)
    )

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks(pa.record_batch({"text": texts}), **_CHUNK_LIMITS)
        return pa.concat_arrays(
            [
                _predict_nearest_language(chunk["text"], *broadcast_model.value)
                for chunk in chunks
            ]
        )

    prediction = with_pushdown_barrier(predict("text")).alias("found")
    return spread(docs).select(F.struct("*").alias("row"), prediction)


def _predict_nearest_language(
    texts: pa.Array, languages: tuple[str, ...], prototypes: np.ndarray
) -> pa.Array:
    trigrams, counts = _trigram_counts(texts, np.arange(len(texts)))
    n_trigrams = counts.sum(axis=1)
    labels = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    if languages:
        weights = np.sqrt(counts[n_trigrams > 0], dtype=np.float32)
        similarities = (
            _l2_normalize(
                _bundle_trigram_vectors(trigrams, weights, prototypes.shape[1])
            )
            @ prototypes.T
        )
        labels[n_trigrams > 0] = np.array(languages, object)[
            similarities.argmax(axis=1)
        ]
        scores[n_trigrams > 0] = similarities.max(axis=1).clip(0, 1)
    fields = {
        "lang_pred": pa.array(labels, pa.string()),
        "score": scores,
        "n_trigrams": n_trigrams,
    }
    return pa.record_batch(fields).to_struct_array()


def _letter_code(char: str) -> int:
    is_letter_or_mark = char.isalpha() or unicodedata.category(char).startswith("M")
    return ord(char.lower()[0]) if is_letter_or_mark else _WORD_BOUNDARY


def _trigram_counts(
    texts: pa.Array, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct trigrams in ``texts`` and a count matrix with one row per group.

    One trigram is centered on each letter, and non-letters are treated as word boundaries.
    """
    decoded_texts = [
        text if any(map(str.isalpha, text)) else "" for text in decode_texts(texts)
    ]
    chars = Characters(decoded_texts)
    letters = chars.table(_letter_code, np.int64)[chars.codes]
    codes = (np.roll(letters, 1) << _CODE_BITS | letters) << _CODE_BITS | np.roll(
        letters, -1
    )
    center_indices = np.flatnonzero(letters != _WORD_BOUNDARY)
    encoded = pa.array(codes[center_indices]).dictionary_encode()
    shape = (group_ids.max() + 1, len(encoded.dictionary))
    row_indices = group_ids[
        bounds_to_segment_ids(np.searchsorted(center_indices, chars.bounds))
    ].astype(np.int64)
    flat_indices = row_indices * shape[1] + encoded.indices.to_numpy()
    counts = np.bincount(flat_indices, minlength=shape[0] * shape[1]).reshape(shape)
    return encoded.dictionary.to_numpy(), counts


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        partial_counts = []
        for chunk in iter_text_chunks(batch, **_CHUNK_LIMITS):
            langs = chunk["lang"].dictionary_encode()
            trigrams, counts = _trigram_counts(chunk["text"], langs.indices.to_numpy())
            lang_ids, trigram_ids = np.nonzero(counts)
            columns = [
                langs.dictionary.take(lang_ids),
                trigrams[trigram_ids],
                counts[lang_ids, trigram_ids],
            ]
            partial_counts.append(pa.table(columns, ["lang", "trigram", "count"]))
        grouped = pa.concat_tables(partial_counts).group_by(
            ["lang", "trigram"], use_threads=False
        )
        totals = grouped.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )
        yield from totals.to_batches()


def _bundle_trigram_vectors(
    trigrams: np.ndarray, weights: np.ndarray, dimensions: int
) -> np.ndarray:
    """Return the weighted sum of the trigram vectors for each row of ``weights``.

    Vectors are bit-packed, with a set bit for each negative component, so binding is an XOR.
    """
    word_indices = np.arange(dimensions // 64, dtype=np.uint64)
    negative_sums = np.zeros((len(weights), dimensions), np.float32)
    for start in range(0, len(trigrams), _TRIGRAM_BATCH_SIZE):
        batch_slice = slice(start, start + _TRIGRAM_BATCH_SIZE)
        trigram_bits = np.uint8(0)
        for position in range(3):
            letters = (trigrams[batch_slice] >> position * _CODE_BITS) % (
                1 << _CODE_BITS
            )
            letter_bits = mix64(
                letters.astype(np.uint64)[:, None] << 32 | word_indices
            ).view(np.uint8)
            trigram_bits = trigram_bits ^ np.roll(letter_bits, position, axis=1)
        negative_sums += weights[:, batch_slice] @ np.unpackbits(
            trigram_bits, axis=1
        ).astype(np.float32)
    return weights.sum(axis=1, keepdims=True) - 2 * negative_sums


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
