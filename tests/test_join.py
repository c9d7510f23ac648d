"""Tests for the updating join against a reference model that recomputes the view at each position."""

from collections import Counter
from dataclasses import replace
from datetime import datetime

import pytest

from tests.support import made_up, model, orders
from tests.support.compare import row_multiset
from tests.support.model import MESSAGE_COLUMNS, VIEW_COLUMNS, Director, Movie
from wakeline import ChangeLog, Epochs, JoinView, settings
from wakeline.operators.consistency import (
    compare_encodings,
    compute_net_changes,
    view_at_cuts,
)
from wakeline.plans.catalog import NOMINATED_MOVIES, PAIR_KEY_COLUMNS
from wakeline.session import configured


@pytest.mark.parametrize("seed", [2, 3])
def test_join_matches_model_on_random_changelogs(spark, any_size, seed):
    records = made_up.random_records(seed, positions=300)
    logs = made_up.logs(spark, records)
    messages = NOMINATED_MOVIES.changes(*logs).retract()
    assert row_multiset(messages, *MESSAGE_COLUMNS) == model.messages(records)
    snapshot = NOMINATED_MOVIES.snapshot(*logs)
    assert row_multiset(snapshot, *VIEW_COLUMNS) == Counter(
        model.view(records).values()
    )


def test_long_parent_histories_with_broadcast_disabled(spark, as_if_large):
    records = made_up.random_records(seed=15, positions=300)
    with configured(spark, {settings.MAX_BROADCAST_ROWS.name: 0}):
        messages = NOMINATED_MOVIES.changes(*made_up.logs(spark, records)).retract()
    assert row_multiset(messages, *MESSAGE_COLUMNS) == model.messages(records)


@pytest.mark.parametrize(("size", "inline_cuts"), [(25, 1000), (2, 1000), (25, 2)])
def test_net_changes_per_epoch_match_model(spark, size, inline_cuts):
    records = made_up.random_records(seed=4)
    logs = made_up.logs(spark, records)
    positions = sorted({record.seq for record in records})
    with configured(spark, {settings.MAX_INLINE_CUTS.name: inline_cuts}):
        net_changes = compute_net_changes(
            NOMINATED_MOVIES, *logs, Epochs.every(size, *logs)
        )
    expected = model.messages(
        records, step=lambda record: positions.index(record.seq) // size
    )
    assert row_multiset(net_changes.retract(), *MESSAGE_COLUMNS) == expected


def test_provenance_uses_director_unless_movie_is_newer(spark):
    early = datetime(2024, 1, 1)
    late = datetime(2024, 1, 2)
    cases = {
        "later": (late, early),
        "tie": (late, late),
        "a": (None, late),
        "b": (late, None),
    }
    records = []
    for seq, (name, (movie_ts, director_ts)) in enumerate(cases.items()):
        records.append(Movie(seq, name, "", True, name, movie_ts))
        records.append(Director(seq, name, "", director_ts))
    view = NOMINATED_MOVIES.snapshot(*made_up.logs(spark, records))
    assert set(row_multiset(view, "movie_id", "event_ts", "updated_by")) == {
        ("later", late, "Movies"),
        ("tie", late, "Directors"),
        ("a", late, "Directors"),
        ("b", None, "Directors"),
    }


def test_custom_view_with_composite_foreign_key_and_all_filters(spark, any_size):
    stock = spark.createDataFrame(
        [
            (1, 10, "eu", 1, 5),
            (3, 11, "us", 1, 5),
            (5, 10, "eu", 1, 50),
            (7, 11, "eu", 1, 5),
        ],
        "at INT, item INT, region STRING, site INT, amount INT",
    )
    sites = spark.createDataFrame(
        [(2, "eu", 1, 20, True), (4, "us", 1, 20, False), (6, "eu", 1, 99, True)],
        "at INT, area STRING, number INT, room INT, open BOOLEAN",
    )
    view = JoinView(
        child="stock",
        parent="site",
        foreign_key=("region", "site"),
        columns=("stock.item", "site.room - stock.amount AS spare"),
        child_filter="amount > 0",
        parent_filter="open",
        pair_filter="stock.amount <= site.room",
    )
    changes = view.changes(
        ChangeLog.of(stock, ["item"], ["at"], ["region", "site", "amount"]),
        ChangeLog.of(sites, ["area", "number"], ["at"], ["room", "open"]),
    )
    expected = [
        (2, "+I", 10, 15),
        (5, "-D", 10, 15),
        (6, "+I", 10, 49),
        (7, "+I", 11, 94),
    ]
    assert row_multiset(changes.retract()) == Counter(expected)


def test_foreign_key_change_with_stable_output_key_emits_one_update(spark):
    logs = orders.logs(spark, orders.FOREIGN_KEY_CHANGES)
    upserts = row_multiset(
        orders.LARGE_ORDERS_VIEW.changes(*logs).upsert(), "kind", "order_id", "name"
    )
    assert upserts == Counter([("+I", 1, "Ada"), ("+U", 1, "Bo"), ("-D", 1, "Bo")])


@pytest.mark.parametrize("key", [("order_id",), ("order_id", "total")])
def test_replayed_view_changelog_matches_snapshot_for_any_key(spark, key):
    view = replace(orders.LARGE_ORDERS_VIEW, key=key)
    logs = orders.logs(spark, orders.random_rows(1))
    snapshot = row_multiset(view.snapshot(*logs))
    assert (
        snapshot
        and row_multiset(view.changes(*logs).as_log().current().drop("position"))
        == snapshot
    )


@pytest.mark.parametrize("name", ["position", "kind", "Row"])
def test_reserved_column_names_must_be_aliased(spark, name):
    df = spark.sql(f"SELECT 1 AS id, 7 AS seq, 3 AS {name}")
    aliased_log = ChangeLog.of(df, ["id"], ["seq"], [f"{name} AS own"])
    assert row_multiset(aliased_log.where("own <= 3").changes().retract()) == Counter(
        [(7, "+I", 1, 3)]
    )
    with pytest.raises(ValueError, match="reserved"):
        ChangeLog.of(df, ["id"], ["seq"], [name])
    with pytest.raises(ValueError, match="reserved"):
        aliased_log.select(f"own AS {name}")
    with pytest.raises(ValueError, match="reserved"):
        JoinView("a", "b", ("own",), (f"a.own AS {name}",)).changes(
            aliased_log, aliased_log
        )


def test_upsert_encoding_requires_output_key(spark):
    changes = replace(NOMINATED_MOVIES, key=()).changes(*made_up.logs(spark, []))
    with pytest.raises(ValueError, match="output key"):
        changes.upsert()


def test_consistency_check_detects_missing_change(spark):
    records = [
        Movie(1, "m", "Old", True, "d"),
        Director(2, "d"),
        Movie(3, "m", "New", True, "d"),
    ]
    logs = made_up.logs(spark, records)
    epochs = Epochs.at(spark.range(2, 4), "id")
    changes = NOMINATED_MOVIES.changes(*logs)
    incomplete = replace(changes, frame=changes.frame.where("position != 3"))
    comparison = compare_encodings(
        view_at_cuts(NOMINATED_MOVIES, *logs, epochs),
        incomplete,
        PAIR_KEY_COLUMNS,
        epochs,
    )
    assert row_multiset(comparison.where("NOT agrees"), "epoch", "movie") == Counter(
        [(1, "Old"), (1, "New")]
    )
