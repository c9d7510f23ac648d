"""Tests for detecting benchmark items, verbatim or with substituted values. Items are synthetic."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.llm.made_up import EDGE_CASE_ROWS, documents, generate_text
from tests.support.compare import row_multiset
from wakeline.llm.decontamination import drop_contaminated, find_contamination
from wakeline.llm.jobs import flag_benchmark_leaks

# Each span between two names is too short to count as contamination on its own.
QUESTION_TEMPLATE = (
    "{0} buys {3} {5} of apples from {1} at the market and gives {4} {6} away."
    " How many apples does {2} have left in {7} basket?"
)
ITEM = QUESTION_TEMPLATE.format("Alice", "Bob", "Alice", 12, 5, "kg", "kg", "her")
SHORT_ITEM = "name the longest river on that continent"
BENCHMARK_ITEMS = [
    (1, ITEM),
    (1, ITEM),
    (2, SHORT_ITEM),
    (3, "the market"),
    (4, None),
    (None, ""),
]

CONTAMINATED_CASES = {
    1: (ITEM, 1, 0),
    2: (ITEM.upper(), 1, 0),
    3: (ITEM.title().replace(" ", " ,\n"), 1, 0),
    4: (
        QUESTION_TEMPLATE.format(
            "Li Wei", "Mei", "Li Wei", "1,250.5", "six", "lb", "lb", "his"
        ),
        1,
        8,
    ),
    5: (ITEM[:80], 1, 0),
    6: (SHORT_ITEM, 2, 0),
}
CLEAN_CASES = {
    20: QUESTION_TEMPLATE.format("Carol", "Dan", "Erin", 12, 5, "kg", "kg", "her"),
    21: QUESTION_TEMPLATE.format("Carol", "Carol", "Carol", 12, 5, "kg", "kg", "her"),
    22: QUESTION_TEMPLATE.format(
        "Carol", "Dan", "Carol", 12, 5, "miles", "hours", "her"
    ),
    23: ITEM[:45],
    24: " ".join(reversed(ITEM.split())),
    25: "name the longest river on that",
}


def benchmark(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id BIGINT, text STRING").selectExpr(
        "*", "0 AS key"
    )


def embed_in_document(doc_id, text):
    return (
        doc_id,
        f"{generate_text(doc_id, 40)} {text} {generate_text(-doc_id, 40).lower()}",
    )


def test_flags_only_copies_and_consistent_variants(spark):
    contaminated = [
        embed_in_document(doc_id, text)
        for doc_id, (text, *_) in CONTAMINATED_CASES.items()
    ]
    clean = [embed_in_document(doc_id, text) for doc_id, text in CLEAN_CASES.items()]
    clean += [(30, ITEM[:50]), (31, ITEM[50:95]), *EDGE_CASE_ROWS]
    result_df = find_contamination(
        documents(spark, contaminated + clean), benchmark(spark)
    )
    expected = [
        (doc_id, True, 1, item_id, n_changed)
        for doc_id, (_, item_id, n_changed) in CONTAMINATED_CASES.items()
    ]
    expected += [(doc_id, False, 0, None, 0) for doc_id, _ in clean]
    assert row_multiset(result_df.drop("matched_tokens")) == Counter(expected)


def test_drops_rows_by_text_not_doc_id(spark):
    docs = documents(
        spark, [(9006, ITEM), (None, ITEM), (7, f"{ITEM} " * 300), *EDGE_CASE_ROWS]
    )
    cleaned_df = drop_contaminated(docs, benchmark(spark))
    assert cleaned_df.dtypes == docs.dtypes
    assert row_multiset(cleaned_df, "doc_id", "text") == Counter(EDGE_CASE_ROWS)


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], BENCHMARK_ITEMS), ([(1, ITEM)], []), ([(1, "")], BENCHMARK_ITEMS)],
)
def test_handles_empty_input(spark, rows, items):
    assert drop_contaminated(
        documents(spark, rows), benchmark(spark, items)
    ).count() == len(rows)


def test_flags_sample_documents_containing_benchmark_items(
    spark, sample_dir, sample_texts
):
    items = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    casefolded = [(doc_id, text.casefold()) for doc_id, text in sample_texts]
    expected = {
        (doc_id,)
        for item in items
        for doc_id, text in casefolded
        if item.casefold() in text
    }
    flagged_df = flag_benchmark_leaks(spark, sample_dir).where("contaminated")
    assert expected and set(row_multiset(flagged_df, "doc_id")) == expected
