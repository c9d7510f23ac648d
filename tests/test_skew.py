"""Tests that skew handling distributes hot keys across tasks without changing results."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support.compare import row_multiset
from tests.support.sessions import LARGE_INPUT_SETTINGS
from wakeline import ChangeLog, settings
from wakeline.operators.join import compute_join_steps
from wakeline.operators.ordering import KeyOrder, with_row_numbers
from wakeline.operators.skew import SPLITS_PER_TASK, BusyKeys, salted_join
from wakeline.session import configured
from wakeline.streaming import state
from wakeline.streaming.intake import InputBatcher

NUM_ROWS = 12_000


@pytest.fixture(autouse=True)
def many_tasks(spark):
    skew_settings = {
        settings.MIN_ROWS_PER_SPLIT.name: 64,
        settings.VERSIONS_PER_BLOCK.name: 32,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with configured(spark, LARGE_INPUT_SETTINGS | skew_settings):
        yield


def crowded(spark, hot_key_expr="-1"):
    """Build a skewed DataFrame where every third row has the hot key and other keys have a few rows each."""
    return spark.range(NUM_ROWS).selectExpr(
        "id", f"IF(id % 3 = 0, {hot_key_expr}, id % 1999) AS key"
    )


def largest_task_share(df):
    partition_sizes = Counter(
        row[-1] for row in df.select("*", F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_detects_only_hot_keys(spark):
    (num_splits,) = BusyKeys.find(crowded(spark), ["key"]).pieces.values()
    assert 9 <= num_splits / SPLITS_PER_TASK <= 13
    assert not BusyKeys.find(spark.range(NUM_ROWS), ["id"])


@pytest.mark.parametrize("busy", ["-1", "NULL"])
def test_lag_and_lead_across_hot_key_splits(spark, busy):
    df = crowded(spark, busy)
    df_with_duplicates = df.union(df.where("id % 7 = 0"))
    order = KeyOrder.measure(df_with_duplicates, ["key"], "id")
    result_df = order.with_neighbours(
        df_with_duplicates, previous={"earlier": "id"}, next_at="later"
    )
    window = "OVER (PARTITION BY key ORDER BY id)"
    assert row_multiset(result_df) == row_multiset(
        df, "*", f"lag(id) {window}", f"lead(id) {window}"
    )
    assert largest_task_share(result_df) < 0.15


@pytest.mark.parametrize("tasks", [32, 100])
def test_global_row_numbering_is_correct_and_distributed(spark, tasks):
    with configured(spark, {"spark.sql.shuffle.partitions": tasks}):
        numbered_df = with_row_numbers(crowded(spark), "number", ["key", "id"])
        assert row_multiset(numbered_df) == row_multiset(
            crowded(spark), "*", "row_number() OVER (ORDER BY key, id)"
        )
        assert largest_task_share(numbered_df) < 0.2


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df = crowded(spark)
    lookup_df = spark.range(-1, 1000).selectExpr("id AS key", "id * 2 AS value")
    salted = salted_join(skewed_df, lookup_df, ["key"], ["id"], how)
    unsalted = skewed_df.join(lookup_df, "key", how)
    assert row_multiset(salted, *unsalted.columns) == row_multiset(unsalted)
    assert largest_task_share(salted) < 0.15


def test_join_distributes_parent_key_skewed_on_both_sides(spark):
    children = crowded(spark).selectExpr("id % 30 AS child", "id", "key")
    parents = crowded(spark).where("id % 4 = 0")
    steps = compute_join_steps(
        ChangeLog.of(children, ["child"], ["id"], ["key"]),
        ChangeLog.of(parents, ["key"], ["id"], ["id AS version"]),
        ["key"],
    )
    assert largest_task_share(steps) < 0.2


def test_streaming_join_distributes_children_of_hot_parent_key(spark, work):
    df = spark.range(301).selectExpr("id AS seq", "id AS child", "0L AS parent")
    batcher = InputBatcher(work, ["seq"])
    rows_per_task = Counter()
    batcher.offer(0, df)
    stream = batcher.records(df.schema)
    child = ChangeLog.of(stream.where("seq < 300"), ["child"], ["seq"], ["parent"])
    parent = ChangeLog.of(stream.where("seq = 300"), ["parent"], ["seq"], [])
    partition_ids = state.pair_steps(child, parent, ["parent"], salts=64).select(
        F.spark_partition_id()
    )
    with (
        configured(spark, {settings.STATE_PARTITIONS.name: 4}),
        batcher.feeding(
            partition_ids.toDF("task"),
            lambda _, batch: rows_per_task.update(row_multiset(batch)),
        ) as query,
    ):
        batcher.hand_over(query)
    assert rows_per_task.total() == 300 and max(rows_per_task.values()) < 0.45 * 300


def test_duplicate_records_do_not_create_oversized_input_batch(spark, work):
    input_df = spark.range(NUM_ROWS).selectExpr("IF(id % 3 = 0, 0, id) AS seq")
    InputBatcher(work, ["seq"], limit=NUM_ROWS // 8).offer(0, input_df)
    stored_df = spark.read.parquet(work.path, recursiveFileLookup=True)
    assert set(row_multiset(stored_df)) == set(row_multiset(input_df))
    assert max(row_multiset(stored_df, "input_file_name()").values()) < NUM_ROWS / 6
