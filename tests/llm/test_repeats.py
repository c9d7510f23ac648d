"""Test suffix arrays against a naive sort and substring deduplication against a brute-force index."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.made_up import EDGE_CASE_ROWS, documents, edited, generate_text
from tests.support.compare import row_multiset
from wakeline.llm.difference_cover import suffix_array
from wakeline.llm.jobs import remove_repeated_passages
from wakeline.llm.repeats import deduplicate_substrings


def reference_remove_repeats(rows, window_size):
    """Yield the id, size in bytes, removed spans and retained bytes of each document."""
    ranked = [
        (i, math.inf if i is None else i, (text or "").encode()) for i, text in rows
    ]
    min_rank = {}
    for _, rank, data in sorted(ranked, key=lambda row: -row[1]):
        min_rank.update(
            (data[start : start + window_size], rank)
            for start in range(len(data) - window_size + 1)
        )
    for doc_id, rank, data in ranked:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if min_rank[data[start : start + window_size]] < rank:
                removal_mask[start : start + window_size] = b"x" * window_size
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        yield doc_id, len(data), spans, bytes(
            b for b, removed in zip(data, removal_mask) if not removed
        )


@pytest.mark.parametrize("alphabet", [1, 2, 4, 256, 1 << 40])
def test_suffix_array_matches_naive_sort(alphabet):
    rng = random.Random(alphabet)
    for size in [0, 1, 2, *range(60, 160), 2000]:
        period = [rng.randint(1, alphabet) for _ in range(rng.randint(1, size + 1))]
        symbols = (period * size)[:size]
        expected = sorted(range(size), key=lambda start: symbols[start:])
        assert suffix_array(np.array(symbols, np.int64)).tolist() == expected


@pytest.mark.parametrize("width", [7, 50])
def test_deduplicates_skewed_and_edge_case_rows(spark, finely_split, width):
    passage = generate_text("passage", 40, "sh")
    original = generate_text("original", 150)
    edge = generate_text("edge", 40)
    rows = [
        (n, f"{generate_text(n, n % 9)} {passage[n % 7 :]} {generate_text(-n, 5)}")
        for n in range(100, 40, -1)
    ]
    rows += [(200 + n, edited(original, n, edits=n % 4)) for n in range(12)]
    rows += [
        (300, edge),
        (301, f"<{edge[:49]}>"),
        (302, f"<{edge[60:110]}>"),
        (303, edge[:50]),
    ]
    rows += [(304, edge[110:135]), (305, edge[135:160]), (306, edge[110:135])]
    rows += [(400, "ab" * 3000), (401, "ba" * 40), (402, "a" * 50), (403, "a" * 4000)]
    rows += [
        (500, "é" * 40),
        (501, "©" + "é" * 40 + "è"),
        (600, "one " * 20),
        (600, "one " * 30),
    ]
    rows += [(None, original), *EDGE_CASE_ROWS]
    assert row_multiset(
        deduplicate_substrings(documents(spark, rows), width)
    ) == Counter(reference_remove_repeats(rows, width))


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS[:2]])
def test_handles_tables_without_text(spark, rows):
    assert row_multiset(deduplicate_substrings(documents(spark, rows))) == Counter(
        reference_remove_repeats(rows, 50)
    )


def test_matches_reference_on_sample_documents(spark, sample_dir, sample_texts):
    expected = Counter(
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in reference_remove_repeats(
            sample_texts, 50
        )
    )
    assert row_multiset(remove_repeated_passages(spark, sample_dir)) == expected
