"""Keyed state that minimizes state store calls for large micro-batches.

Every call from Python to the store is a round trip, which costs far more than processing a record.
Processors are therefore keyed by a bucket of many keys. A micro-batch that changes few of a
bucket's entries writes them individually; one that changes many compacts all entries into packs of
thousands per state row. A pack is an Arrow record batch, so string entries can be read and written
as whole columns.
"""

import math
import pickle
import sys
from collections.abc import Collection, Iterable, Mapping
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql.streaming import StatefulProcessorHandle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Keys with the same prefix before this separator form a group and are stored in the same pack.
SEPARATOR = "\n"

_PACK_SCHEMA = pa.schema(
    {"group": pa.uint32(), "key": pa.large_string(), "value": pa.large_binary()}
)
_EMPTY_PACK = pa.RecordBatch.from_pylist([], _PACK_SCHEMA)
_ENTRIES_PER_PACK = 4096
_UNPACKED_ENTRIES_THRESHOLD = 512
_GROUP_COUNT_THRESHOLD = 12


class PackedMap:
    """A per-bucket map of string keys to plain values; call ``open`` when switching buckets.

    An individually stored entry overrides a packed one, and a value of None is a tombstone. The
    columnar methods accept and return string arrays, with the empty string representing None.
    """

    def __init__(self, handle: StatefulProcessorHandle, name: str):
        self._single = handle.getMapState(name, "key STRING", "value BINARY")
        self._packs = handle.getMapState(
            f"{name}Packs", "number INT", "size BIGINT, pack BINARY"
        )
        self._pack_count = handle.getValueState(f"{name}PackCount", "count INT")

    def open(self) -> None:
        (self._count,) = self._pack_count.get() or (0,)
        self._read_packs: dict[int, pa.RecordBatch] = {}
        self._read_singles: dict | None = None

    def get(self, keys: Collection[str]) -> dict:
        """Return the entries for ``keys``. The result may include other entries."""
        if self._are_many(len(keys)):
            return self.scan(keys)
        state_rows = {key: self._single.getValue((key,)) for key in keys}
        entries = {key: pickle.loads(row[0]) for key, row in state_rows.items() if row}
        return self._unpacked(key for key in keys if key not in entries) | entries

    def scan(self, groups: Iterable[str] | None = None) -> dict:
        """Return the entries for ``groups`` (default: all). The result may include others."""
        return self._unpacked(groups) | self._singles()

    def update(self, changes: Mapping[str, object]) -> None:
        """Write all changes to the bucket. Call ``open`` before using the map again."""
        num_unpacked = len(changes) + len(self._read_singles or ())
        needs_compaction = num_unpacked >= max(_UNPACKED_ENTRIES_THRESHOLD, self._count)
        if needs_compaction or self._are_many(
            len({key.partition(SEPARATOR)[0] for key in changes})
        ):
            self._pack(_to_pack(changes))
            return
        for key, value in changes.items():
            if value is None and not self._count:
                self._single.removeKey((key,))
            else:
                self._single.updateValue((key,), (pickle.dumps(value),))

    def get_columns(self, keys: pa.Array) -> tuple[pa.Array, pa.Array]:
        if self._are_many(len(keys)):
            return self.scan_columns(keys)
        return _to_columns(_to_pack(self.get(keys.to_pylist())))

    def scan_columns(self, groups: pa.Array | None = None) -> tuple[pa.Array, pa.Array]:
        return _to_columns(
            _upsert_entries(self._packed(groups), _to_pack(self._singles()))
        )

    def update_columns(self, keys: pa.Array, values: pa.Array) -> None:
        values = pc.if_else(pc.equal(values, ""), None, values)
        if len(keys) < max(_UNPACKED_ENTRIES_THRESHOLD, self._count):
            self.update(
                dict(zip(_to_object_array(keys), _to_object_array(values), strict=True))
            )
        else:
            columns = [_hash_key_groups(keys), keys, values.cast(pa.large_binary())]
            self._pack(pa.record_batch(columns, schema=_PACK_SCHEMA))

    def _are_many(self, num_groups: int) -> bool:
        return num_groups >= max(_GROUP_COUNT_THRESHOLD, self._count)

    def _singles(self) -> dict:
        if self._read_singles is None:
            state_rows = self._single.iterator()
            self._read_singles = {
                key: pickle.loads(value) for (key,), (value,) in state_rows
            }
        return self._read_singles

    def _unpacked(self, keys: Iterable[str] | None) -> dict:
        entries = self._packed(
            None if keys is None else pa.array(list(keys), pa.large_string())
        )
        values = map(_deserialize, _to_object_array(entries["value"]))
        return dict(zip(_to_object_array(entries["key"]), values, strict=True))

    def _packed(self, keys: pa.Array | None) -> pa.RecordBatch:
        if not self._count or (keys is not None and not len(keys)):
            return _EMPTY_PACK
        if keys is None:
            return pa.concat_batches(map(self._read, range(self._count)))
        group_hashes = _hash_key_groups(keys)
        entries = pa.concat_batches(
            map(self._read, np.unique(group_hashes % self._count).tolist())
        )
        return entries.filter(pc.is_in(entries["group"], pa.array(group_hashes)))

    def _read(self, pack_id: int) -> pa.RecordBatch:
        if pack_id not in self._read_packs:
            size, compressed = self._packs.getValue((pack_id,))
            raw = pa.decompress(compressed, size, "zstd")
            # Backward compatibility: earlier versions stored packs as pickled dicts.
            self._read_packs[pack_id] = (
                _to_pack(pickle.loads(raw))
                if raw[0] == pickle.PROTO[0]
                else pa.ipc.read_record_batch(raw, _PACK_SCHEMA)
            )
        return self._read_packs[pack_id]

    def _pack(self, changes: pa.RecordBatch) -> None:
        changes = _upsert_entries(_to_pack(self._singles()), changes)
        live_entries = _upsert_entries(self._packed(None), changes).drop_null()
        num_packs = math.ceil(len(live_entries) / _ENTRIES_PER_PACK)
        for pack_id, pack in enumerate(_partition_entries(live_entries, num_packs)):
            if pack_id not in self._read_packs or not pack.equals(
                self._read_packs[pack_id]
            ):
                raw = pack.serialize()
                compressed = pa.compress(raw, "zstd", asbytes=True)
                self._packs.updateValue((pack_id,), (len(raw), compressed))
        for pack_id in range(num_packs, self._count):
            self._packs.removeKey((pack_id,))
        if self._read_singles:
            self._single.clear()
        if not num_packs:
            self._pack_count.clear()
        elif num_packs != self._count:
            self._pack_count.update((num_packs,))


def _to_object_array(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def _hash_key_groups(keys: pa.Array) -> np.ndarray:
    parts = pc.split_pattern(keys, SEPARATOR)
    groups = parts.values.take(parts.offsets[:-1]).cast(pa.large_binary())
    return np.fromiter(map(crc32, _to_object_array(groups)), np.uint32, len(keys))


def _serialize(value: object) -> str | bytes | None:
    """Pickle everything except strings and None.

    This is unambiguous because valid UTF-8 never starts with the pickle protocol marker.
    """
    return value if isinstance(value, str | None) else pickle.dumps(value)


def _deserialize(stored: bytes) -> object:
    return pickle.loads(stored) if stored.startswith(pickle.PROTO) else stored.decode()


def _to_pack(entries: Mapping[str, object]) -> pa.RecordBatch:
    if not entries:
        return _EMPTY_PACK
    keys = pa.array(list(entries), pa.large_string())
    values = list(map(_serialize, entries.values()))
    return pa.record_batch([_hash_key_groups(keys), keys, values], schema=_PACK_SCHEMA)


def _to_columns(entries: pa.RecordBatch) -> tuple[pa.Array, pa.Array]:
    values = entries["value"].fill_null(b"")
    if pc.any(pc.starts_with(values, pickle.PROTO)).as_py():
        # Backward compatibility: an earlier version pickled strings and stored lines as tuples.
        deserialized = map(_deserialize, _to_object_array(values))
        values = pa.array(
            [v if isinstance(v, str) else "\t".join(map(str, v)) for v in deserialized]
        )
    return entries["key"], values.cast(pa.large_string())


def _upsert_entries(entries: pa.RecordBatch, changes: pa.RecordBatch) -> pa.RecordBatch:
    if not len(entries) or not len(changes):
        return max(entries, changes, key=len)
    is_changed = pc.is_in(entries["key"], changes["key"])
    return pa.concat_batches([entries.filter(pc.invert(is_changed)), changes])


def _partition_entries(entries: pa.RecordBatch, num_packs: int) -> list[pa.RecordBatch]:
    if num_packs <= 1:
        return [entries] * num_packs
    pack_ids = entries["group"].to_numpy() % num_packs
    end_offsets = np.bincount(pack_ids, minlength=num_packs).cumsum()
    return list(
        map(entries.take, np.split(pack_ids.argsort(kind="stable"), end_offsets[:-1]))
    )
