"""Tests that streaming jobs avoid unnecessary materialization and excess state partitions."""

import pytest

from tests.support import made_up, model
from tests.support.compare import row_multiset
from tests.support.model import Director, Movie
from tests.test_incremental_join import run_movie_join
from wakeline.jobs import changelogs
from wakeline.session import configured
from wakeline.settings import STATE_PARTITIONS
from wakeline.storage import materialize
from wakeline.streaming import runner

RENAME_EVENTS = [Movie(n, f"m{n}", "", True, "d") for n in range(20)]
RENAME_EVENTS += [Director(100 + n, "d", f"name {n}") for n in range(30)]


@pytest.fixture
def renames_dir(spark, tmp_path_factory):
    record_types = {"movie_changes": Movie, "director_changes": Director}
    tables = {
        name: made_up.stored_rows(RENAME_EVENTS, record_type)
        for name, record_type in record_types.items()
    }
    return made_up.write_tables(tmp_path_factory.mktemp("renames"), tables)


@pytest.fixture
def copied_rows(monkeypatch):
    """Record the row count of each micro-batch that is materialized before processing."""
    row_counts = []

    def materialize_and_count(frame, session):
        materialized_df = materialize(frame, session)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(runner, "materialize", materialize_and_count)
    return row_counts


def test_normalized_stream_is_written_without_materialization(
    spark, renames_dir, copied_rows
):
    messages = changelogs.stream_normalize_changelog(spark, renames_dir)
    assert row_multiset(messages, "kind") == {("+I",): 1, ("-U",): 29, ("+U",): 29}
    assert not copied_rows


def test_state_partitions_are_capped_at_two_per_core(spark, work):
    cores = spark.sparkContext.defaultParallelism
    with configured(
        spark, {STATE_PARTITIONS.name: 0, "spark.sql.shuffle.partitions": 3 * cores}
    ):
        [emitted], [stages] = run_movie_join(work, [RENAME_EVENTS])
    assert emitted == model.messages(RENAME_EVENTS)
    assert {stage.numShufflePartitions for stage in stages} == {2 * cores}
