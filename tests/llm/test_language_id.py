"""Test language profiles against held-out texts and a per-trigram reference implementation."""

import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.made_up import EDGE_CASE_ROWS, SYLLABLES, documents, generate_text
from tests.support.compare import row_multiset
from wakeline.llm.arrays import mix64
from wakeline.llm.corpus import read_table
from wakeline.llm.jobs import predict_languages
from wakeline.llm.language_id import (
    LanguageProfiles,
    identify_languages,
    filter_by_language,
)

EXAMPLES = [
    (n, generate_text(n, 100, lang), lang) for n, lang in enumerate([*SYLLABLES] * 5)
]


@pytest.fixture(scope="module")
def profiles(spark):
    invalid_rows = [(50, None, "xx"), (51, "12 ́", "yy"), (52, "zzz zzz", None)]
    return LanguageProfiles.fit(documents(spark, EXAMPLES + invalid_rows, ["lang"]))


def reference_profile(text):
    def encode_char(char, shift):
        bits = mix64(np.uint64(ord(char) << 32) | np.arange(32, dtype=np.uint64)).view(
            np.uint8
        )
        return np.roll(1.0 - 2 * np.unpackbits(bits), 8 * shift)

    words = [f" {word} " for word in re.findall(r"[^\W\d]+", text.lower())]
    counts = Counter(
        word[i : i + 3] for word in words for i in range(len(word) - 2)
    ).items()
    total = sum(
        n**0.5 * encode_char(a, 2) * encode_char(b, 1) * encode_char(c, 0)
        for (a, b, c), n in counts
    )
    return total / np.linalg.norm(total)


def test_score_is_cosine_similarity_to_language_prototype(spark, profiles):
    assert profiles.languages == tuple(SYLLABLES)
    rows = [(n, generate_text(-n, 6, lang)) for n, lang in enumerate(SYLLABLES)]
    predictions = sorted(identify_languages(documents(spark, rows), profiles).collect())
    for row, (_, text), lang in zip(predictions, rows, SYLLABLES, strict=True):
        prototype = reference_profile(
            " ".join(text for _, text, label in EXAMPLES if label == lang)
        )
        assert row.lang_pred == lang
        assert row.score == pytest.approx(reference_profile(text) @ prototype, abs=1e-4)


def test_texts_without_letters_are_undetermined(spark, profiles):
    predictions = identify_languages(
        documents(spark, EDGE_CASE_ROWS), profiles
    ).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in predictions
    )
    undetermined = {
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    }
    assert undetermined == {(9001, 0), (9002, 0), (9003, 0), (9004, 0), (None, 0)}


def test_drops_unknown_and_excluded_languages(spark, profiles):
    russian_text = "съешь же ещё этих мягких французских булок да выпей чаю " * 4
    rows = [
        (1, generate_text(1, 90)),
        (2, "Kami"),
        (3, generate_text(3, 90, "ol")),
        (4, russian_text),
        (5, None),
    ]
    docs = documents(spark, rows)
    assert row_multiset(filter_by_language(docs, profiles)) == row_multiset(
        docs.where("doc_id <= 3")
    )
    assert set(row_multiset(filter_by_language(docs, profiles, ["ol"]), "doc_id")) == {
        (3,)
    }


def test_handles_ties_and_empty_input(spark, profiles):
    docs = documents(spark, [(1, "kami")])
    tied_profiles = LanguageProfiles(("a", "b"), profiles.prototypes[[0, 0]])
    assert identify_languages(docs, tied_profiles).first().lang_pred == "a"
    empty_profiles = LanguageProfiles.fit(documents(spark, [], ["lang"]))
    assert identify_languages(docs, empty_profiles).first().lang_pred == "und"
    assert filter_by_language(docs, empty_profiles).isEmpty()
    assert identify_languages(documents(spark, []), profiles).isEmpty()


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    held_out_df = predict_languages(spark, sample_dir).where("held_out")
    labeled_df = held_out_df.join(read_table(spark, sample_dir, "documents"), "doc_id")
    count, accuracy = labeled_df.selectExpr(
        "count(*)", "avg(int(lang = lang_pred))"
    ).first()
    assert count > 100 and accuracy > 0.98
