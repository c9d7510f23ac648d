"""Test weighted MinHash deduplication against a brute-force pairwise comparison."""

import math
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.made_up import EDGE_CASE_ROWS, documents, edited, generate_text
from tests.support.compare import row_multiset
from wakeline.llm.arrays import mix64
from wakeline.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from wakeline.llm.weighted_minhash import compute_weighted_minhash


def count_shingles(text):
    words = re.findall(r"[^\W\d]+|\d+", text.lower())
    return Counter(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def reference_clusters(rows):
    counts = {
        text or "": count_shingles(text or "")
        for doc_id, text in rows
        if doc_id is not None
    }
    doc_freq = Counter(
        shingle for term_freq in counts.values() for shingle in term_freq
    )

    def tf(shingle, count):
        return 1 + math.log(count)

    def tf_idf(shingle, count):
        return tf(shingle, count) * (
            1 + math.log((1 + len(counts)) / (1 + doc_freq[shingle]))
        )

    clusters = {text: {text} for text in counts}
    for weight_fn in (tf_idf, tf):
        vectors = {
            text: Counter({s: weight_fn(s, term_freq[s]) for s in term_freq})
            for text, term_freq in counts.items()
        }
        totals = {text: weights.total() for text, weights in vectors.items()}
        for left, right in combinations(sorted(vectors, key=len), 2):
            overlap = (vectors[left] & vectors[right]).total()
            if overlap and overlap / (totals[left] + totals[right] - overlap) >= 0.8:
                merged = clusters[left] | clusters[right]
                clusters |= dict.fromkeys(merged, merged)
    keyed_rows = [(doc_id, text or "") for doc_id, text in rows if doc_id is not None]
    return {
        doc_id: min(i for i, t in keyed_rows if t in clusters[text])
        for doc_id, text in keyed_rows
    }


def make_near_duplicate_rows():
    """Build copies of varying similarity, a chain of edits, and documents sharing a passage."""
    original = generate_text("original", 200)
    passage = generate_text("passage", 90)
    rows = [(500 - n, edited(original, n, edits=n % 6)) for n in range(60)]
    revision = generate_text("chain", 200)
    for n in range(12):
        revision = edited(revision, f"link {n}", edits=2)
        rows.append((600 + 7 * n % 12, revision))
    rows += [(700 + n, f"{passage} {generate_text(n, 2 + n)}") for n in range(25)]
    return [
        *rows,
        (800, "Only three words"),
        (801, "only, THREE words!"),
        (802, "only two"),
    ]


def test_clusters_match_connected_components_of_similar_pairs(spark, finely_split):
    rows = make_near_duplicate_rows() + EDGE_CASE_ROWS
    expected = reference_clusters(rows)
    clusters_df = cluster_near_duplicates(documents(spark, rows))
    assert row_multiset(clusters_df) == Counter(
        (i, expected.get(i), expected.get(i) != i) for i, _ in rows
    )
    assert {expected[600 + n] for n in range(12)} == {600}
    assert 1 < len({expected[500 - n] for n in range(60)}) < 40
    assert (expected[801], expected[9002], expected[9003]) == (800, 9001, 9003)


@pytest.mark.parametrize("copies", [2, 300])
def test_detects_near_duplicates_regardless_of_cluster_size(spark, copies):
    original = generate_text("popular", 200)
    cluster = [
        (0, original),
        *((n, edited(original, n, edits=4)) for n in range(1, copies)),
    ]
    unrelated = [(1000 + n, generate_text(n, 50)) for n in range(100)]
    clusters_df = cluster_near_duplicates(documents(spark, cluster + unrelated))
    assert row_multiset(clusters_df, "class_id") == Counter(
        [(0,)] * copies + [(n,) for n, _ in unrelated]
    )


def test_detects_duplicates_with_different_boilerplate(spark):
    footers = [generate_text(f"footer {n}", 40) for n in range(2)]
    article = generate_text("article", 200)
    rows = [
        (n, f"{article if n < 2 else generate_text(n, 200)} {footers[n % 2]}")
        for n in range(100)
    ]
    clusters_df = cluster_near_duplicates(documents(spark, rows))
    assert row_multiset(
        clusters_df.where("is_duplicate"), "doc_id", "class_id"
    ) == Counter([(1, 0)])


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text("kept", 200)
    docs = documents(
        spark, [(3, text), (2, edited(text, 1, 1)), (4, text), *EDGE_CASE_ROWS]
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    expected_ids = [2, 9001, 9003, 9004, 9005, 9006, None, None, -(1 << 62)]
    assert row_multiset(deduped_df, "doc_id", "label") == Counter(
        (doc_id, "own") for doc_id in expected_ids
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("spread", [0.2, 1.0, 3.0])
def test_minhash_collision_rate_approximates_weighted_jaccard(spread):
    rng = np.random.default_rng(1)
    keys = mix64(np.arange(700, dtype=np.uint64))
    weights_a = rng.uniform(1, 10, 700).astype(np.float32)
    weights_b = (weights_a * np.exp(rng.uniform(-spread, spread, 700))).astype(
        np.float32
    )
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    collisions = compute_weighted_minhash(
        keys, weights_a, 4000
    ) == compute_weighted_minhash(keys[::-1], weights_b[::-1], 4000)
    assert collisions.mean() == pytest.approx(similarity, abs=0.03)
