"""Test detected secret spans against plain regular expressions. All credentials here are fake."""

import hashlib
import random
import re
import string
from collections import Counter

import pytest
from tests.support.compare import row_multiset
from wakeline.llm.jobs import scan_for_secrets

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
IDENTIFIERS = [
    "getElementsByTagName",
    "MAX_RETRY_INTERVAL_SECONDS",
    "internationalization",
    "/usr/share/applications/terminal",
    "customer_order_history_2024",
    "AbstractSingletonProxyFactoryBean",
    "1700000000123456789",
]


def reference_spans(text):
    spans = [
        (match.start(), kind, match.end())
        for kind, pattern, group, min_length in SECRET_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return tuple(sorted(spans, key=lambda span: span[0]))


def test_matches_reference_on_sample_documents(spark, sample_dir, sample_texts):
    expected = Counter()
    for doc_id, text in sample_texts:
        spans = reference_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, kind, end in spans
        )
        counts = [
            sum(span[1] == kind for span in spans) for kind, *_ in SECRET_PATTERNS
        ]
        expected[
            doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()
        ] += 1
    assert row_multiset(scan_for_secrets(spark, sample_dir).drop("spans")) == expected
