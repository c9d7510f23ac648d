"""Tests for row numbering with deduplication within window partitions."""

from collections import Counter

from tests.support.compare import row_multiset
from wakeline.operators.ordering import with_row_numbers


def test_deduplication_and_row_numbering_share_one_shuffle(spark):
    df = spark.range(0, 90, 1, 3).selectExpr(
        "id % 30 AS place", "id % 30 DIV 10 AS start"
    )
    numbered_df = with_row_numbers(df, "number", ["place"], ["start"], distinct=True)
    assert (
        numbered_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    assert row_multiset(numbered_df, "place", "number") == Counter(
        (n, n % 10 + 1) for n in range(30)
    )
