"""Tests that temporary streaming files skip Parquet dictionary encoding for faster writes."""

import pyarrow.parquet as pq
import pytest

from wakeline.storage import materialize, scratch_scope
from wakeline.streaming.intake import InputBatcher


def dictionary_encoding_flags(files):
    return {
        pq.read_metadata(file).row_group(0).column(0).has_dictionary_page
        for file in files
    }


@pytest.fixture
def repeats(spark):
    return spark.range(0, 1000, 1, 1).selectExpr("'same' AS text", "id")


def test_materialize_uses_dictionary_encoding_only_outside_scratch_scope(
    spark, repeats
):
    with scratch_scope(spark):
        assert dictionary_encoding_flags(materialize(repeats).inputFiles()) == {False}
    assert dictionary_encoding_flags(materialize(repeats).inputFiles()) == {True}


@pytest.mark.parametrize("limit", [400, 1000])
def test_queued_batches_skip_dictionary_encoding(tmp_path, work, repeats, limit):
    InputBatcher(work, ["id"], limit).offer(0, repeats)
    assert dictionary_encoding_flags(tmp_path.rglob("*.parquet")) == {False}
