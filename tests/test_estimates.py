"""Test jobs with no plain SQL equivalent against exact counts and brute-force implementations."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from tests.support import made_up
from tests.support.compare import row_multiset, run_sql
from tests.support.model import Movie
from tests.support.statements import JOBS, SQL_BY_JOB
from wakeline.jobs import housekeeping, sizing
from wakeline.operators import return_model
from wakeline.operators.components import find_connected_components

WEEK = timedelta(days=7)


@pytest.fixture(params=["sample_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name", sorted(JOBS.keys() - SQL_BY_JOB.keys()))
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []


def test_distinct_keys_are_estimated_within_five_percent(spark, data_dir):
    keys_by_partition = defaultdict(list)
    for record in run_sql("FROM topic_records WHERE record_key IS NOT NULL", data_dir):
        keys_by_partition[record["topic"], record["partition_no"]].append(
            record["record_key"]
        )
    for row in housekeeping.approx_dirty_ratio(spark, data_dir).collect():
        stored_keys = keys_by_partition.pop((row.topic, row.partition_no))
        assert 1 <= row.est_keys <= row.stored_rows == len(stored_keys)
        assert row.est_keys == pytest.approx(len(set(stored_keys)), rel=0.05, abs=2)
        assert row.est_dirty_ratio == pytest.approx(1 - row.est_keys / row.stored_rows)
        assert row.eligible == (row.est_dirty_ratio >= 0.1)
    assert not keys_by_partition


def test_finds_hot_keys_with_at_least_one_percent_of_rows(spark, data_dir):
    rows = run_sql("SELECT movie_id, director_id FROM movie_changes", data_dir)
    counts = Counter(
        item for row in rows for item in row.items() if item[1] is not None
    )
    hot_keys = [
        (*item, count) for item, count in counts.items() if 100 * count >= len(rows)
    ]
    assert hot_keys and row_multiset(
        sizing.approx_hot_keys(spark, data_dir)
    ) == Counter(hot_keys)


def test_gap_quantiles_are_within_rank_tolerance(spark, data_dir):
    gaps = defaultdict(list)
    per_key_sql = """
        SELECT topic, list(epoch_us(log_ts) // 1000 ORDER BY log_ts) AS times
        FROM (SELECT DISTINCT * FROM topic_records)
        WHERE topic IN ('movies', 'directors') AND record_key IS NOT NULL
        GROUP BY topic, record_key"""
    for key_row in run_sql(per_key_sql, data_dir):
        gaps[key_row["topic"]] += [
            later - earlier for earlier, later in pairwise(key_row["times"])
        ]
    rows = sizing.approx_idle_gap_quantiles(spark, data_dir).collect()
    assert len(rows) == 4 * len(gaps)
    for row in rows:
        sorted_gaps = sorted(gaps[row.topic])
        target_rank = len(sorted_gaps) * row.pct / 100
        tolerance = 0.002 * len(sorted_gaps) + 1
        assert row.gaps == len(sorted_gaps) and row.gap_ms in sorted_gaps
        assert bisect_left(sorted_gaps, row.gap_ms) + 1 <= target_rank + tolerance
        assert bisect_right(sorted_gaps, row.gap_ms) >= target_rank - tolerance


def test_replay_groups_match_naive_set_merging(spark, data_dir):
    per_movie_sql = """
        SELECT list(director_id) AS directors FROM movie_changes
        WHERE NOT is_delete AND director_id IS NOT NULL GROUP BY movie_id"""
    directors_per_movie, group_by_director = [
        movie["directors"] for movie in run_sql(per_movie_sql, data_dir)
    ], {}
    for directors in directors_per_movie:
        merged = frozenset(directors).union(
            *[group_by_director.get(d, ()) for d in directors]
        )
        group_by_director |= dict.fromkeys(merged, merged)
    movie_counts = Counter(
        group_by_director[directors[0]] for directors in directors_per_movie
    )
    expected = [
        (d, min(group), len(group), movie_counts[group])
        for d, group in group_by_director.items()
    ]
    assert row_multiset(sizing.replay_groups(spark, data_dir)) == Counter(expected)


def test_long_chain_ending_in_high_degree_node_is_one_component(spark, any_size):
    nodes = random.Random(13).sample(range(120), 120)
    edges = [
        *pairwise(nodes[:60]),
        *((nodes[59], node) for node in nodes[60:]),
        (501, 500),
    ]
    roots_df = find_connected_components(
        spark.createDataFrame(edges, "a INT, b INT"), "a", "b"
    )
    assert row_multiset(roots_df) == Counter(
        [*((node, 0) for node in range(1, 120)), (501, 500)]
    )


def features(timestamps_by_key, cutoff):
    """Return [1, ln(1 + record count), ln(1 + idle days)] for each key seen as of the cutoff."""
    history = {
        key: [ts for ts in timestamps if ts <= cutoff]
        for key, timestamps in timestamps_by_key.items()
    }
    return {
        key: [
            1,
            np.log1p(len(timestamps)),
            np.log1p((cutoff - max(timestamps)) / timedelta(days=1)),
        ]
        for key, timestamps in history.items()
        if timestamps
    }


def test_return_model_matches_newton_method_optimum(spark, sample_dir, work):
    timestamps_by_key = defaultdict(list)
    for record in run_sql("SELECT DISTINCT * FROM movie_changes", sample_dir):
        if record["event_ts"]:
            timestamps_by_key[record["movie_id"]].append(record["event_ts"])
    max_ts = max(map(max, timestamps_by_key.values()))
    training_features = features(timestamps_by_key, max_ts - WEEK)
    scoring_features = features(timestamps_by_key, max_ts)
    x = np.array(list(training_features.values()))
    y = np.array(
        [max(timestamps_by_key[key]) > max_ts - WEEK for key in training_features]
    )
    weights, penalty = np.zeros(3), np.diag([0, 0.001, 0.001])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = (x.T * p * (1 - p)) @ x / len(y) + penalty
        weights -= np.linalg.solve(hessian, x.T @ (p - y) / len(y) + penalty @ weights)
    expected = {
        key: 1 / (1 + np.exp(-weights @ row)) for key, row in scoring_features.items()
    }

    scored_df = sizing.key_return_model(spark, sample_dir, work.path)
    reloaded_model = PipelineModel.load(work.entries()[-1].path)
    for result_df in (
        scored_df,
        return_model.score(reloaded_model, scored_df.drop("probability")),
    ):
        actual = dict(result_df.select("movie_id", "probability").collect())
        assert actual == pytest.approx(expected, abs=1e-6)


def test_return_model_probability_is_null_for_single_class_labels(spark, tmp_path):
    weekly_records = [
        Movie(n, "m", event_ts=made_up.START_TIME + n * WEEK) for n in range(3)
    ]
    made_up.append_changelogs(tmp_path, weekly_records)
    assert row_multiset(sizing.key_return_model(spark, tmp_path)) == {
        ("m", 3, 0.0, None): 1
    }
