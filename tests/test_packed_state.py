"""Tests that large micro-batches use packed state and still match the reference model."""

import pickle
import random
from collections import Counter
from datetime import timedelta
from types import SimpleNamespace
from zlib import crc32

import pyarrow as pa
import pytest

from tests.support import made_up, model
from tests.support.compare import row_multiset
from tests.support.model import Director, Movie
from tests.test_incremental_join import split_into_batches, run_movie_join
from wakeline.plans.catalog import NOMINATED_MOVIES
from wakeline.session import configured
from wakeline.storage import get_or_create_json
from wakeline.streaming.packed import PackedMap


@pytest.fixture(autouse=True)
def one_bucket(spark):
    with configured(spark, {"spark.wakeline.stateBuckets": 1}):
        yield


def shuffled_records(count, movies, directors, gap=1):
    """Generate random inserts, renames, foreign key changes, nomination changes and deletes.

    The data is skewed: about a third of the movies reference the same director.
    """
    rng, records = random.Random(count), []
    for seq in range(gap, (count + 1) * gap, gap):
        director_id = (
            f"d{rng.choice([0, rng.randrange(directors), rng.randrange(directors)])}"
        )
        name = rng.choice([None, "", "a\nb", '],"', "é"])
        is_delete = rng.random() < 0.1
        if rng.random() < 0.2:
            records.append(
                Director(
                    seq, director_id, name, made_up.START_TIME, is_delete=is_delete
                )
            )
        movie_id = f"m\n{rng.randrange(movies)}"
        records.append(
            Movie(
                seq,
                movie_id,
                name,
                rng.random() < 0.9,
                director_id,
                is_delete=is_delete,
            )
        )
    return records


def test_large_batch_makes_few_state_store_calls(work):
    directors = [Director(n, f"d{n}") for n in range(500)]
    movies = [Movie(500 + n, f"m{n}", "", True, f"d{n % 500}") for n in range(2500)]
    [emitted], [stages] = run_movie_join(work, [directors + movies])
    assert emitted.total() == len(movies)
    for stage in stages:
        assert stage.numRowsUpdated < 30
        assert stage.customMetrics["rocksdbGetCount"] < 60


def test_small_batch_on_large_state_does_not_rewrite_packs(work):
    directors = [Director(n, f"d{n}") for n in range(5000)]
    movies = [Movie(5000 + n, f"m{n}", "", True, f"d{n % 5000}") for n in range(15_000)]
    renames = [Director(30_000, "d7", "New"), Movie(30_001, "m8", "New", True, "d8")]
    (_, emitted), (_, stages) = run_movie_join(work, [directors + movies, renames])
    assert Counter(message[1] for message in emitted) == {"-U": 4, "+U": 4}
    for stage in stages:
        assert stage.numRowsUpdated <= 3
        assert stage.customMetrics["rocksdbGetCount"] < 20


def test_mixed_batch_sizes_match_model_across_restart(work):
    records = shuffled_records(1600, movies=1200, directors=60)
    batches = split_into_batches(records, 3, 1200, 1204, 1208, 1590, 1595)
    batches[4] = batches[4] + batches[1][::3]
    emitted = [
        *run_movie_join(work, batches[:3])[0],
        *run_movie_join(work, batches[3:])[0],
    ]
    assert sum(emitted, Counter()) == model.messages(records)


def test_packed_rows_expire_and_are_evicted(work):
    records = shuffled_records(600, movies=300, directors=40, gap=10_000)
    ttl_micros = 1_500_000
    eviction_batches = [[Director(n * 10**8, "last")] for n in (1, 2)]
    batches = split_into_batches(records, 200, 400, 403) + eviction_batches
    emitted, stages = run_movie_join(work, batches, timedelta(microseconds=ttl_micros))
    expected = model.messages(
        records, remembers=lambda old, new: new.seq - old.seq <= ttl_micros
    )
    assert sum(emitted, Counter()) == expected
    # Each stage retains only the last director's pack and the pack count. All child rows are evicted.
    assert [stage.numRowsTotal for stage in stages[-1]] == [2, 2]


def test_rejects_legacy_state_layout_without_buckets(work):
    get_or_create_json(work / "join.json", {"salts": 2})
    with pytest.raises(ValueError, match="older layout"):
        run_movie_join(work, [[Director(1, "d")]])


def test_large_batch_on_large_state_makes_few_state_store_calls(work):
    records = shuffled_records(24_000, movies=40_000, directors=3000)
    records = [
        record
        for record in records
        if not (isinstance(record, Director) and record[1] == "d0")
    ]
    emitted, (_, stages) = run_movie_join(work, split_into_batches(records, 18_000))
    expected_df = NOMINATED_MOVIES.changes(*made_up.logs(work.spark, records)).retract()
    assert sum(emitted, Counter()) == row_multiset(expected_df, *model.MESSAGE_COLUMNS)
    for stage in stages:
        assert stage.numRowsUpdated < 12


def fake_state_store(states):
    """Return an in-memory fake of one bucket's state store, backed by the ``states`` dict."""

    def get_state(name, *_):
        entries = states.setdefault(name, {})
        return SimpleNamespace(
            get=lambda: entries.get(()),
            update=lambda value: entries.update({(): value}),
            getValue=entries.get,
            updateValue=entries.__setitem__,
            removeKey=lambda key: entries.pop(key, None),
            iterator=entries.items,
            clear=entries.clear,
        )

    return SimpleNamespace(getMapState=get_state, getValueState=get_state)


def test_get_unpacks_only_requested_entries():
    packed_map = PackedMap(fake_state_store({}), "rows")
    packed_map.open()
    packed_map.update({f"k{n}": n for n in range(20_000)})
    requested = {f"k{n}": n for n in range(0, 20_000, 100)}
    packed_map.open()
    assert packed_map.get([*requested, "absent"]) == requested


def test_pickled_packs_are_read_and_rewritten():
    entries = {f"g{n % 300}\n{n}": n for n in range(1500)}
    packs = {}
    for pack_id in range(3):
        pack_entries = {
            k: v
            for k, v in entries.items()
            if crc32(k.split()[0].encode()) % 3 == pack_id
        }
        pickled = pickle.dumps(pack_entries)
        packs[(pack_id,)] = (len(pickled), pa.compress(pickled, "zstd", asbytes=True))
    packed_map = PackedMap(
        fake_state_store({"rowsPacks": packs, "rowsPackCount": {(): (3,)}}), "rows"
    )
    packed_map.open()
    assert packed_map.scan(["g7"]) == {f"g7\n{n}": n for n in range(7, 1500, 300)}
    changes = {f"g{n % 300}\n{n}": None if n % 2 else -n for n in range(1400, 1600)}
    packed_map.update(changes)
    packed_map.open()
    assert packed_map.scan() == {
        k: v for k, v in (entries | changes).items() if v is not None
    }
    assert len(packs) == 1


def test_get_columns_reads_packed_individual_and_pickled_entries():
    def to_string_array(values):
        return pa.array(list(values), pa.large_string())

    packed_map = PackedMap(fake_state_store({}), "rows")
    rows = {f"k{n}": f"é{n}" for n in range(9000)}
    packed_map.open()
    packed_map.update({f"k{n}": ("line", n) for n in range(8990, 9020)})
    for changes in (rows, {"k1": "new", "k2": ""}):
        packed_map.open()
        packed_map.update_columns(
            to_string_array(changes), to_string_array(changes.values())
        )
    expected = {"k1": "new", "k2": "", "k8999": "é8999", "k9000": "line\t9000"}
    for requested in (expected, expected | rows):
        packed_map.open()
        actual = dict(
            zip(
                *(
                    column.to_pylist()
                    for column in packed_map.get_columns(to_string_array(requested))
                )
            )
        )
        assert actual.items() >= expected.items()
