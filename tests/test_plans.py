"""Tests for shuffle counts, predicate pushdown and column pruning in physical plans."""

import re

import pytest

from tests.support.statements import JOBS
from wakeline.session import configured
from wakeline.sources.tables import read_table


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain_job(name):
        with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
            JOBS[name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_job


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("normalize_changelog", 1),
        ("decode_movies", 1),
        ("approx_dirty_ratio", 1),
        ("retract_to_upsert", 1),
        ("join_snapshot", 3),
        ("join_changelog_retract", 3),
    ],
)
def test_shuffle_count(plan_of, name, shuffles):
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan_of(name), re.MULTILINE)) == shuffles
    )


def test_topic_filter_is_pushed_down_and_json_is_parsed_once(plan_of):
    plan = plan_of("decode_movies")
    assert "EqualTo(topic,movies)" in plan
    assert plan.count("from_json(") == 1


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("approx_dirty_ratio", "record_value"),
        ("movies_per_director_changelog", "_name"),
    ],
)
def test_unused_columns_are_pruned(plan_of, name, unread):
    schemas = re.findall("ReadSchema: .*", plan_of(name))
    assert schemas and not any(unread in schema for schema in schemas)


def test_snapshot_drops_superseded_records_before_shuffle(plan_of):
    assert plan_of("join_snapshot").count("row_number(), 1, Partial") == 2
