"""Test the NOT NULL and append-only sink constraints."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.errors import PySparkException

from tests.support import made_up
from tests.support.compare import row_multiset
from tests.support.model import Director
from wakeline import OnViolation
from wakeline.operators.constraints import append_only, mark_appendable, not_null


def test_not_null_fails_by_default_and_reports_column(spark):
    df = spark.createDataFrame([("", "null"), ("a", None)], "id STRING, movie STRING")
    with pytest.raises(PySparkException, match="NOT NULL column movie"):
        not_null(df, ["id", "movie"]).collect()
    assert row_multiset(not_null(df, ["id", "movie"], OnViolation.DROP)) == {
        ("", "null"): 1
    }


def test_append_only_accepts_inserts_and_fails_on_delete(spark):
    inserts = 2 * [Director(1, "a", is_delete=True), Director(2, "a"), Director(3, "b")]
    _, log = made_up.logs(spark, inserts)
    assert row_multiset(append_only(mark_appendable(log)), "position") == Counter(
        [(2,), (3,)]
    )
    _, log = made_up.logs(spark, [*inserts, Director(4, "a", is_delete=True)])
    with pytest.raises(PySparkException, match="the delete at position 4"):
        append_only(mark_appendable(log)).collect()
