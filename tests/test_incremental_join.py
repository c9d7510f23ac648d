"""Test that the streaming join matches the reference model regardless of micro-batch boundaries."""

import math
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import pairwise, product

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import made_up, model, orders
from tests.support.compare import row_multiset
from tests.support.model import MESSAGE_COLUMNS, VIEW_COLUMNS, Director, Movie
from wakeline import IncrementalJoin
from wakeline.functions.encoding import from_text, to_sortable_hex, to_text
from wakeline.operators.expiry import CLOCK_COLUMN
from wakeline.plans.catalog import (
    NOMINATED_MOVIES,
    PAIR_KEY_COLUMNS,
    director_log,
    movie_log,
)
from wakeline.settings import JOIN_SALTS
from wakeline.streaming.intake import InputBatcher
from wakeline.streaming.refresh import IncrementalView


def split_into_batches(records, *boundaries):
    """Split the records into batches before the given indices of their sorted distinct positions."""
    positions = sorted({record.seq for record in records})
    spans = [
        set(positions[start:end]) for start, end in pairwise([0, *boundaries, None])
    ]
    return [[record for record in records if record.seq in span] for span in spans]


def run_join(join, batch_dfs, build_changelogs, collect_result):
    """Run one micro-batch per DataFrame and return each one's collected result and state metrics."""
    batcher = InputBatcher(join.work, order=(), limit=math.inf)
    results = []
    stream = join.stream(*build_changelogs(batcher.records(batch_dfs[0].schema)))

    def process_batch(batch_id, batch_df):
        results.append(collect_result(join.changes(batch_df)))

    with batcher.feeding(stream, process_batch) as active_stream:
        for index, df in enumerate(batch_dfs):
            batcher.offer(index, df)
        batcher.hand_over(active_stream)
        recent_progress = active_stream.query.recentProgress
    return results, [
        progress.stateOperators for progress in recent_progress if progress.numInputRows
    ]


def run_movie_join(work, batches, retention=timedelta(0)):
    """Call ``run_join`` for the movie view, deriving the clock column from each record's position."""

    def build_batch_df(records):
        movies_df, directors_df = (
            made_up.frame(
                work.spark, table_name, made_up.stored_rows(records, record_type)
            )
            for table_name, record_type in (
                ("movie_changes", Movie),
                ("director_changes", Director),
            )
        )
        combined_df = movies_df.unionByName(directors_df, allowMissingColumns=True)
        return combined_df.withColumn(CLOCK_COLUMN, F.col("seq") + (1 << 50)).coalesce(
            1
        )

    def build_changelogs(combined_df):
        return (
            movie_log(combined_df.where("movie_id IS NOT NULL"), carry=[CLOCK_COLUMN]),
            director_log(combined_df.where("movie_id IS NULL"), carry=[CLOCK_COLUMN]),
        )

    join = IncrementalJoin(NOMINATED_MOVIES, work, retention)
    batch_dfs = list(map(build_batch_df, batches))
    return run_join(
        join,
        batch_dfs,
        build_changelogs,
        lambda changes: row_multiset(changes.retract(), *MESSAGE_COLUMNS),
    )


def test_ignores_redelivered_records_across_restart(work):
    records = made_up.random_records(seed=7)
    batches = []
    delivered = []
    for batch in split_into_batches(records, 60, 61, 130):
        batches.append(batch + delivered[::3])
        delivered += batch
    emitted = [
        *run_movie_join(work, batches[:2])[0],
        *run_movie_join(work, batches[2:])[0],
    ]
    assert sum(emitted, Counter()) == model.messages(records)


def test_intermediate_foreign_key_joins_with_parent_in_state(work):
    first_batch = [Director(1, "between"), Movie(2, "m", "", True, "first")]
    second_batch = [Movie(3, "m", "", True, "between"), Movie(4, "m", "", True, "last")]
    _, emitted = run_movie_join(work, [first_batch, second_batch])[0]
    assert sorted(message[:2] for message in emitted) == [(3, "+I"), (4, "-D")]


def test_upserts_from_out_of_order_batches_match_snapshot(spark, work):
    rows, table = orders.random_rows(seed=8), {}
    batches = [rows[1::3], rows[2::3], rows[::3]]

    def apply_upserts(changes):
        upserts = sorted(
            changes.upsert().collect(), key=lambda message: message.position
        )
        assert len(
            {(message.position, message.order_id) for message in upserts}
        ) == len(upserts)
        table.update((m.order_id, None if m.kind == "-D" else m[2:]) for m in upserts)
        return Counter(filter(None, table.values()))

    batch_dfs = [spark.createDataFrame(batch, orders.SCHEMA) for batch in batches]
    table_states, _ = run_join(
        IncrementalJoin(orders.LARGE_ORDERS_VIEW, work),
        batch_dfs,
        orders.sides,
        apply_upserts,
    )
    for num_batches, actual in enumerate(table_states, start=1):
        processed_rows = [row for batch in batches[:num_batches] for row in batch]
        assert actual == row_multiset(
            orders.LARGE_ORDERS_VIEW.snapshot(*orders.logs(spark, processed_rows))
        )


def test_idle_state_is_evicted_without_retractions_across_restarts(work):
    def add_generation_suffix(record):
        """Rotate ids every 15 positions so that state keeps growing unless it is evicted."""
        ids = {
            name: getattr(record, name, None) for name in ("movie_id", "director_id")
        }
        generation = positions.index(record.seq) // 15
        return record._replace(
            **{n: f"{value}/{generation}" for n, value in ids.items() if value}
        )

    records, retention_us = made_up.random_records(seed=9), 6 << 33
    positions = sorted({record.seq for record in records})
    records, emitted, max_seq = (
        list(map(add_generation_suffix, records)),
        Counter(),
        -math.inf,
    )
    for batch in split_into_batches(records, *range(15, 150, 15)):
        [messages], [(join_metrics, latest_row_metrics)] = run_movie_join(
            work, [batch], timedelta(microseconds=retention_us)
        )
        emitted += messages
        min_retained_seq, max_seq = max_seq - retention_us - 1, max(
            record.seq for record in batch
        )
        retained_keys = {
            (type(r), r[1]) for r in records if min_retained_seq <= r.seq <= max_seq
        }
        assert latest_row_metrics.numRowsTotal == len(retained_keys)
        assert join_metrics.numRowsTotal <= len(retained_keys) * JOIN_SALTS.of(
            work.spark
        )
    assert emitted == model.messages(
        records, remembers=lambda old, new: new.seq - old.seq <= retention_us
    )
    assert emitted != model.messages(records)


def test_state_reads_for_small_batch_do_not_grow_with_state_size(work):
    def make_movies(first_seq, indices):
        return [
            Movie(first_seq + n, f"m{n}", str(first_seq), True, f"d{n % 10}")
            for n in indices
        ]

    directors = [Director(n, f"d{n}") for n in range(10)]
    batches = [
        directors + make_movies(10_000, range(100)),
        make_movies(20_000, range(100)),
    ]
    batches += [make_movies(30_000, range(100, 2000)), make_movies(40_000, range(100))]
    _, small_state_metrics, _, large_state_metrics = run_movie_join(work, batches)[1]
    for before, after in zip(small_state_metrics, large_state_metrics, strict=True):
        assert after.numRowsTotal > 15 * before.numRowsTotal
        assert after.numRowsUpdated == before.numRowsUpdated == 100
        for metric in ("GetCount", "TotalBytesRead", "TotalBytesReadThroughIterator"):
            assert (
                after.customMetrics[f"rocksdb{metric}"]
                == before.customMetrics[f"rocksdb{metric}"]
            )


def test_refreshed_view_with_stable_key_matches_snapshot(spark, work):
    logs = orders.logs(spark, orders.random_rows(seed=10))
    view = IncrementalView(orders.LARGE_ORDERS_VIEW, *logs, ["order_id"], work)
    view.refresh([0, 0, 99])
    assert view.completed_runs() == 2
    assert row_multiset(view.read().drop("last_run")) == row_multiset(
        orders.LARGE_ORDERS_VIEW.snapshot(*logs)
    )


@pytest.mark.parametrize("table_written", [False, True])
def test_refresh_recovers_from_interrupted_run(spark, work, table_written):
    records = made_up.random_records(seed=11)

    def open_view():
        return IncrementalView(
            NOMINATED_MOVIES, *made_up.logs(spark, records), PAIR_KEY_COLUMNS, work
        )

    def crash_on_commit(*args):
        if table_written:
            open_view().table.commit(*args)
        raise OSError("the machine went away")

    view = open_view()
    view.table.commit = crash_on_commit
    with pytest.raises(StreamingQueryException, match="went away"):
        view.refresh([120 << 33])
    view = open_view()
    view.refresh()
    assert (view.completed_runs(), view.reached()) == (
        2,
        max(record.seq for record in records),
    )
    assert row_multiset(view.read(), *VIEW_COLUMNS) == Counter(
        model.view(records).values()
    )


def test_position_encoding_preserves_sort_order_and_round_trips(spark):
    timestamps = [
        None,
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(2024, 3, 31, 2, 30),
    ]
    dates = [date(1, 1, 1), date(2024, 1, 1)]
    texts = ["", "a", "a\0", "ab", "é", "😀"]
    rows = product(
        timestamps, texts, dates, [None, -(1 << 63), -1, 0, 16, (1 << 63) - 1]
    )
    schema = "a TIMESTAMP_NTZ, b STRING, c DATE, d BIGINT"
    positions_df = spark.createDataFrame(rows, schema).selectExpr(
        "struct(*) AS position"
    )
    data_type = positions_df.schema[0].dataType
    encoded_df = positions_df.select(
        to_sortable_hex("position", data_type), to_text(F.col("position"))
    )
    decoded_df = (
        encoded_df.toDF("by", "text").orderBy("by").select(from_text("text", data_type))
    )
    assert decoded_df.collect() == positions_df.orderBy("position").collect()
