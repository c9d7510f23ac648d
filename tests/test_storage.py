"""Tests that storage writes are atomic and idempotent."""

import random
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.support.compare import row_multiset
from wakeline import settings
from wakeline.session import configured
from wakeline.sinks.keyed_table import KeyedTable
from wakeline.sinks.tables import BatchLog, read_current_version, replace_table
from wakeline.storage import materialize, scratch_scope, get_checkpoint_root


def test_failed_write_preserves_previous_table_version(spark, work):
    replace_table(spark.range(1), work)
    with pytest.raises(PySparkException, match="broken"):
        replace_table(
            spark.range(9).selectExpr("IF(id = 8, raise_error('broken'), id) id"), work
        )
    assert row_multiset(read_current_version(work)) == {(0,): 1}
    replace_table(spark.range(5, 6), work)
    assert row_multiset(read_current_version(work)) == {(5,): 1}


def test_batch_append_is_idempotent(spark, work):
    log = BatchLog(work)
    for batch_id in (0, 2, 2):
        log.append(batch_id, spark.range(1), note={"by": batch_id})
    assert row_multiset(log.read(), "batch") == {(0,): 1, (2,): 1}
    assert [log.note_before(batch_id) for batch_id in (0, 2, 3)] == [
        {},
        {"by": 0},
        {"by": 2},
    ]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        file = Path(materialize(spark.range(3)).inputFiles()[0].removeprefix("file://"))
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def test_keyed_table_applies_upserts_and_deletes_across_compactions(spark, work):
    rng, table, expected = random.Random(6), KeyedTable(work, ["key"]), {}
    with configured(spark, {settings.MAX_TABLE_FOLDERS.name: 3}):
        for version in range(8):
            changes = {
                key: rng.choice([version, None]) for key in rng.sample(range(20), 6)
            }
            expected = {
                key: value
                for key, value in (expected | changes).items()
                if value is not None
            }
            changes_df = spark.createDataFrame(changes.items(), "key BIGINT, value INT")
            table.commit(version, materialize(changes_df), is_delete="value IS NULL")
        table.commit(7, changes_df.selectExpr("key", "-1 AS value"))
    assert len(work.entries()) < 8
    assert row_multiset(table.read()) == Counter(expected.items())
