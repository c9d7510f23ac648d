"""Test cross-entropy difference scoring against dictionary-based reference n-gram models."""

import math
import re
from collections import Counter

import pytest

from tests.llm.made_up import EDGE_CASE_ROWS, documents, generate_text
from wakeline.llm.lm_scoring import NgramSettings, cross_entropy_difference


def reference_tokens(text):
    return re.findall(r"[映画]|[^\W\d映画]+|\d+|[^\w\s]+", (text or "").lower())


def reference_losses(rows, target_ids, settings):
    tokenized = [
        (doc_id in target_ids, reference_tokens(text)) for doc_id, text in rows
    ]
    doc_freq = Counter(
        word for is_target, words in tokenized if is_target for word in set(words)
    )
    vocab = {
        word
        for word, count in doc_freq.items()
        if count >= settings.min_target_documents
    }
    sequences = [
        [w if w in vocab else "<unk>" for w in words] + ["</s>"]
        for _, words in tokenized
    ]

    def get_cyclic_ngram(seq, end, size):
        return tuple(seq[i % len(seq)] for i in range(end - size + 1, end + 1))

    orders = range(settings.order + 1)
    counts_by_doc = [
        Counter(get_cyclic_ngram(s, end, n) for end in range(len(s)) for n in orders)
        for s in sequences
    ]
    corpus_counts = Counter()
    target_counts = Counter()
    for (is_target, _), counts in zip(tokenized, counts_by_doc, strict=True):
        corpus_counts.update(counts)
        target_counts.update(counts if is_target else ())

    def compute_loss(seq, counts, held_out, scale):
        bits = 0.0
        for end, token in enumerate(seq):
            prob = corpus_counts[token,] / corpus_counts[()]
            strength = settings.prior_strength
            for ngram in (get_cyclic_ngram(seq, end, size) for size in orders[1:]):
                ngram_count, context_count = (
                    scale * (counts[g] - held_out[g]) for g in (ngram, ngram[:-1])
                )
                prob = (ngram_count + strength * prob) / (context_count + strength)
            bits -= math.log2(prob)
        return bits / len(seq)

    return {
        (doc_id, len(seq)): (
            compute_loss(
                seq, target_counts, counts if doc_id in target_ids else Counter(), 1
            ),
            compute_loss(
                seq, corpus_counts, counts, target_counts[()] / corpus_counts[()]
            ),
        )
        for (doc_id, _), seq, counts in zip(rows, sequences, counts_by_doc, strict=True)
    }


def ids(spark, doc_ids):
    return spark.createDataFrame([(doc_id,) for doc_id in doc_ids], "doc_id BIGINT")


@pytest.mark.parametrize("order", [2, 3])
def test_losses_match_reference_models(spark, finely_split, order):
    rows = [
        (n, generate_text(n, 80, "ka" if n % 3 else "ol")) for n in range(60)
    ] + EDGE_CASE_ROWS
    target_ids = {*range(0, 60, 2), 9001, 9006}
    settings = NgramSettings(order, prior_strength=20)
    target_df = ids(spark, [*target_ids, 2, None, 777])
    scored_rows = cross_entropy_difference(
        documents(spark, rows), target_df, settings
    ).collect()
    expected = reference_losses(rows, target_ids, settings)
    assert len(scored_rows) == len(rows)
    for doc_id, n_tokens, target_loss, background_loss, score in scored_rows:
        assert (target_loss, background_loss) == pytest.approx(
            expected[doc_id, n_tokens]
        )
        assert score == target_loss - background_loss


def test_held_out_in_domain_documents_score_lowest(spark):
    rows = [(n, generate_text(n, 300, "ol" if n < 40 else "sh")) for n in range(120)]
    scored_df = cross_entropy_difference(documents(spark, rows), ids(spark, range(25)))
    ranked_ids = [
        row.doc_id for row in scored_df.where("doc_id >= 25").orderBy("score").collect()
    ]
    assert set(ranked_ids[:15]) == set(range(25, 40))


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS[:5]])
def test_scores_are_zero_for_empty_target_set(spark, rows):
    scored_df = cross_entropy_difference(documents(spark, rows), ids(spark, []))
    assert [row.score for row in scored_df.collect()] == [0] * len(rows)
