"""Pseudonymize PII with surrogates that keep a corpus readable and consistent.

Each entity maps to one surrogate across the corpus, preserving coreference. Candidates are
generated from a keyed hash and regenerated if they collide with a real entity in the corpus or
with another entity's surrogate. Distinct entities therefore stay distinct.
"""

import heapq
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from wakeline.functions.evaluation import with_pushdown_barrier
from wakeline.llm.arrays import decode_texts
from wakeline.llm.corpus import stored
from wakeline.llm.entities import (
    NAME_PREFILTER,
    STRUCTURED_PREFILTER,
    Mention,
    name_mentions,
    generate_surrogate,
    structured_mentions,
    match_original_format,
)
from wakeline.operators.skew import salted_join

_MAX_ATTEMPTS = 64
_MENTIONS_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "end": pa.int64(),
            "kind": pa.string(),
            "value": pa.string(),
        }
    )
)


def replace_personal_data(docs: DataFrame, secret: bytes) -> DataFrame:
    """Return each input ``row`` as a struct with its ``text`` pseudonymized, plus ``n_replaced``.

    Replaces email and IP addresses, phone, card, bank account and social security numbers, and
    personal names in Latin, Cyrillic and Greek script. Surrogates preserve the kind, format and
    case of the original, and a name's script and gender. The output is deterministic for a given
    secret and corpus. Texts without PII, including null and empty ones, are not modified or
    shuffled. Ids are ignored, so duplicate rows are all kept and rewritten identically.
    """
    if not secret:
        raise ValueError(
            "surrogates need a secret; without one they could be traced back"
        )
    mentions_udf = F.arrow_udf(_find_mentions, from_arrow_type(_MENTIONS_TYPE))
    scanned = docs.select(
        F.struct("*").alias("row"),
        with_pushdown_barrier(mentions_udf("text")).alias("mentions"),
    )
    docs_without_pii = scanned.where("size(mentions) = 0").selectExpr(
        "row", "0L AS n_replaced"
    )
    docs_with_pii = stored(
        scanned.where("size(mentions) > 0").withColumn(
            "row_no", F.monotonically_increasing_id()
        )
    )

    mentions = docs_with_pii.selectExpr("row_no", "inline(mentions)")
    surrogates = assign_surrogates(mentions, secret)
    edits = (
        salted_join(mentions, surrogates, ["kind", "value"], ["row_no"])
        .groupBy("row_no")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(start, end, kind, surrogate))) AS edits"
            )
        )
    )
    rewritten_text = F.arrow_udf(_apply_replacements, "string")("row.text", "edits")
    pseudonymized = docs_with_pii.join(edits, "row_no").select(
        F.col("row").withField("text", rewritten_text).alias("row"),
        F.size("edits").cast("long").alias("n_replaced"),
    )
    return docs_without_pii.union(pseudonymized)


def assign_surrogates(mentions: DataFrame, secret: bytes) -> DataFrame:
    """Assign each distinct ``kind`` and ``value`` a unique ``surrogate``, never a real value."""
    entities = stored(mentions.select("kind", "value").distinct())
    reserved = entities.selectExpr("kind", "value AS surrogate")
    pending = entities
    assignments = []
    for attempt in range(_MAX_ATTEMPTS):
        available = _generate_candidates(pending, secret, attempt).join(
            reserved, ["kind", "surrogate"], "anti"
        )
        assigned = stored(
            available.groupBy("kind", "surrogate").agg(F.min("value").alias("value"))
        )
        assignments.append(assigned)
        reserved = reserved.union(assigned.select("kind", "surrogate"))
        pending = stored(pending.join(assigned, ["kind", "value"], "anti"))
        if pending.isEmpty():
            return reduce(lambda acc, df: acc.union(df), assignments)
    raise ValueError(
        f"no free surrogate is left for some entities of kind {pending.first().kind}"
    )


def _generate_candidates(pending: DataFrame, secret: bytes, attempt: int) -> DataFrame:
    @F.arrow_udf("string")
    def generate_batch(kinds: pa.Array, values: pa.Array) -> pa.Array:
        entities = zip(kinds.to_pylist(), values.to_pylist(), strict=True)
        return pa.array(
            [generate_surrogate(secret, *entity, attempt) for entity in entities],
            pa.string(),
        )

    return pending.withColumn(
        "surrogate", with_pushdown_barrier(generate_batch("kind", "value"))
    )


def _find_mentions(texts: pa.Array) -> pa.Array:
    mentions: list[list[Mention]] = [[] for _ in range(len(texts))]
    for prefilter, detect in (
        (STRUCTURED_PREFILTER, structured_mentions),
        (NAME_PREFILTER, name_mentions),
    ):
        indices = pc.indices_nonzero(pc.match_substring_regex(texts, prefilter))
        for index, text in zip(
            indices.to_pylist(), decode_texts(texts.take(indices)), strict=True
        ):
            mentions[index] = _remove_overlaps(mentions[index], list(detect(text)))
    return pa.array(mentions, _MENTIONS_TYPE)


def _remove_overlaps(*sorted_lists: list[Mention]) -> list[Mention]:
    """Merge sorted mentions, resolving overlaps by earliest start and then longest span."""
    merged = []
    for mention in heapq.merge(*sorted_lists, key=lambda m: (m.start, -m.end)):
        if not merged or mention.start >= merged[-1].end:
            merged.append(mention)
    return merged


def _apply_replacements(texts: pa.Array, edits: pa.Array) -> pa.Array:
    rewritten_texts = []
    for text, row_edits in zip(decode_texts(texts), edits.to_pylist(), strict=True):
        parts, cursor = [], 0
        for start, end, kind, surrogate in (edit.values() for edit in row_edits):
            parts += [
                text[cursor:start],
                match_original_format(text[start:end], kind, surrogate),
            ]
            cursor = end
        rewritten_texts.append("".join(parts) + text[cursor:])
    return pa.array(rewritten_texts, pa.string())
