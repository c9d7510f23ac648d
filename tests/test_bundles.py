"""Test that records are bundled into rows for the stateful processors without loss or corruption."""

from collections import Counter

from tests.support import model
from tests.support.model import Director, Movie
from tests.test_incremental_join import run_movie_join
from wakeline.streaming.bundles import BUNDLE_SCHEMA, bundle, chunk_by_size


def test_each_task_emits_one_row_per_bucket(spark):
    lines_df = spark.range(0, 60_000, 1, 2).selectExpr(
        "id % 5 AS bucket", "'é' || id AS lines"
    )
    bundles = lines_df.mapInArrow(bundle, BUNDLE_SCHEMA).collect()
    assert len(bundles) == 2 * 5
    actual = Counter(
        (bucket, line) for bucket, text in bundles for line in text.split("\n")
    )
    assert actual == Counter((n % 5, f"é{n}") for n in range(60_000))


def test_chunk_ends_once_size_limit_is_reached():
    assert list(chunk_by_size(["a", "bc", "defg", "h"], 3)) == [
        ["a", "bc"],
        ["defg"],
        ["h"],
    ]


def test_keys_and_values_can_contain_delimiters(work):
    # Synthetic strings that resemble field, line and JSON delimiters.
    texts = ["", "\t", "\n", "\t\n", "\\t", "\r\0\x85 ", '"}],null']
    records = [Movie(n, text, text, True, text) for n, text in enumerate(texts)]
    records += [Director(10 + n, text, text) for n, text in enumerate(texts)]
    [emitted], _ = run_movie_join(work, [records])
    assert emitted.total() == len(texts) and emitted == model.messages(records)


def test_bundles_are_grouped_by_timestamp_and_bucket(spark):
    columns = (
        "timestamp_micros(id % 3) AS written",
        "id % 5 AS bucket",
        "string(id) AS lines",
    )
    lines_df = spark.range(0, 600, 1, 1).selectExpr(*columns)
    bundles = lines_df.mapInArrow(
        bundle, f"written TIMESTAMP, {BUNDLE_SCHEMA}"
    ).collect()
    assert len(bundles) == 3 * 5
    actual = [
        (*group_keys, line)
        for *group_keys, text in bundles
        for line in text.split("\n")
    ]
    assert Counter(actual) == Counter(lines_df.collect())
