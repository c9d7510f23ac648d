"""Test quality signals against reference counts, and the label model against ground truth."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.made_up import EDGE_CASE_ROWS, documents, generate_text
from tests.support.compare import row_multiset
from wakeline.llm.corpus import read_table
from wakeline.llm.jobs import filter_by_quality
from wakeline.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from wakeline.llm.quality import classify_quality, compute_quality_signals

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(doc_id, text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    n_symbols, word_chars = sum(map(text.count, "#*$%&|<>")), sum(map(len, words))
    return (
        doc_id,
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_signals_match_reference_for_edge_cases_and_repetitive_text(spark):
    rng, pieces = random.Random(2), [
        "a ",
        "a ",
        "b ",
        "b\n",
        "\n",
        "\r\n",
        "#\x0b",
        "\x85",
        "\x1c",
    ]
    rows = [(n, "".join(rng.choices(pieces, k=n))) for n in range(150)]
    rows += [
        (200, "a a a a a"),
        (201, "a a a a a a"),
        (202, "x " * 20_000),
        *EDGE_CASE_ROWS,
    ]
    expected = Counter(reference_counts(*row) for row in rows)
    assert (
        row_multiset(compute_quality_signals(documents(spark, rows)), *COUNT_COLUMNS)
        == expected
    )


def test_label_model_recovers_accuracies_and_outperforms_majority_vote(spark):
    rng = random.Random(3)
    accuracies = [0.97, 0.9, 0.65, 0.6, 0.6, 0.55]

    def sample_vote(label, accuracy):
        return (
            ABSTAIN
            if rng.random() < 0.2
            else label if rng.random() < accuracy else -label
        )

    labels = rng.choices([GOOD, BAD], [7, 3], k=20_000)
    rows = [
        (label, [sample_vote(label, accuracy) for accuracy in accuracies])
        for label in labels
    ]
    votes_df = spark.createDataFrame(rows, "truth INT, votes ARRAY<INT>")
    model = LabelModel.fit(votes_df, len(accuracies), prior_weight=0)
    assert model.accuracies() == pytest.approx(accuracies, abs=0.03)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    correct_df = votes_df.where(
        (model.probability(F.col("votes")) > 0.5) == (F.col("truth") == GOOD)
    )
    assert correct_df.count() > sum(label * sum(votes) >= 0 for label, votes in rows)


def test_single_failed_rule_does_not_reject_document(spark):
    good_rows = [(n, generate_text(n, 150)) for n in range(60)]
    good_rows.append((60, generate_text(60, 150).replace(".\n", "\n")[:-1]))
    bad_rows = [
        (100 + n, generate_text(n, 150).upper().replace(" ", "!! ")) for n in range(6)
    ]
    bad_rows += [
        (200 + n, generate_text(n, 150).replace(" ", "### ")) for n in range(6)
    ]
    predictions = classify_quality(
        documents(spark, good_rows + bad_rows + EDGE_CASE_ROWS)
    )[0].collect()
    by_id = {row.doc_id: row for row in predictions}
    assert len(predictions) == len(good_rows + bad_rows + EDGE_CASE_ROWS)
    assert (
        all(by_id[doc_id].is_good for doc_id, _ in good_rows) and BAD in by_id[60].votes
    )
    assert not any(by_id[doc_id].is_good for doc_id, _ in bad_rows + EDGE_CASE_ROWS[:3])


def test_handles_empty_input(spark):
    predictions_df, model = classify_quality(documents(spark, []))
    assert predictions_df.isEmpty() and model.good_share == 0.5


def test_sample_results_match_reference_counts_and_held_out_labels(
    spark, sample_dir, sample_texts
):
    result_df = filter_by_quality(spark, sample_dir)
    assert row_multiset(result_df, *COUNT_COLUMNS) == Counter(
        reference_counts(*row) for row in sample_texts
    )
    labels_df = read_table(spark, sample_dir, "labels")
    joined_df = result_df.where("NOT base_failed").join(labels_df, "doc_id")
    assert joined_df.selectExpr("avg(int(kept = (quality = 1)))").first()[0] > 0.98
