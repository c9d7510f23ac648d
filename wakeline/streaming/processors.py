"""Stateful processors for the streaming operators, backed by Spark's state store.

Rows, keys and positions arrive as opaque strings that are only compared or passed through.
``order`` and ``step`` use an order-preserving string encoding. An empty string represents null.
A change without a position updates the state without emitting output. The records in each bucket
are processed in columnar form.
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Row
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues

from wakeline.streaming.bundles import (
    fields,
    iter_pandas_frames,
    concat_columns,
    rows_per_frame,
    parse_sorted_columns,
    to_string_array,
)
from wakeline.streaming.packed import SEPARATOR, PackedMap

# Pickle the processors by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECORD_FIELDS = ("key", "order", "step", "position", "row", "ref", "expiry")
TRANSITION_FIELDS = ("key", "step", "position", "before", "after", "old_ref", "new_ref")
JOIN_GROUP_CHANGE_FIELDS = ("family", "step", "position", "child", "before", "after")
JOIN_STEP_FIELDS = (
    "position",
    "child_before",
    "child_after",
    "parent_before",
    "parent_after",
)

_MAX_STEP_SENTINEL = "~"
_ENTRY_FIELDS = ("order", "row", "ref", "expiry")
_EMPTY_ENTRY = "\t" * (len(_ENTRY_FIELDS) - 1)
_CHEAP_SWEEP_KEYS = 64


class LatestRecordProcessor(StatefulProcessor):
    """Tracks the latest record per key in a bucket and emits a transition when its row changes.

    Input follows ``RECORD_FIELDS`` and output follows ``TRANSITION_FIELDS``.

    Deletes are stored as tombstones so that late records cannot undo them. If ``sweep_millis`` is
    set, a timer evicts records once the watermark reaches their ``expiry``. Eviction scans the
    whole bucket, so large buckets are swept at most once per ``sweep_millis``. Records that have
    already expired on arrival are ignored.
    """

    def __init__(self, sweep_millis: int = 0):
        self._sweep_millis = sweep_millis

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle, self._latest = handle, PackedMap(handle, "latest")

    def handleInputRows(
        self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues
    ) -> Iterator[pd.DataFrame]:
        keys, order, step, position, row, ref, expiry = parse_sorted_columns(
            rows, len(RECORD_FIELDS)
        )
        is_key_start = _is_run_start(keys)
        key_ids = is_key_start.cumsum() - 1
        unique_keys = keys.filter(is_key_start)
        self._latest.open()
        stored_keys, entries = self._latest.get_columns(unique_keys)
        entries = pa.concat_arrays([entries, to_string_array([""])])
        entries = pc.if_else(_is_non_empty(entries), entries, _EMPTY_ENTRY)
        stored_order, stored_row, stored_ref, _ = fields(
            entries, len(_ENTRY_FIELDS), _find_first_indices(unique_keys, stored_keys)
        )

        is_newer = _to_numpy_mask(pc.greater(order, stored_order.take(key_ids)))
        if self._sweep_millis:
            is_newer &= (
                expiry.cast(pa.int64()).to_numpy()
                > timerValues.getCurrentWatermarkInMs()
            )
        applied_idx = np.flatnonzero(
            _is_run_end(is_key_start | _is_run_start(step)) & is_newer
        )
        applied_idx = applied_idx[
            _is_run_start(key_ids[applied_idx]) | _is_run_start(order.take(applied_idx))
        ]
        is_first = _is_run_start(key_ids[applied_idx])
        latest_idx = applied_idx[_is_run_end(is_first)]
        entries = concat_columns("\t", order, row, ref, expiry).take(latest_idx)
        self._latest.update_columns(keys.take(latest_idx), entries)
        if self._sweep_millis and len(latest_idx):
            min_expiry_ms = pc.min(expiry.take(latest_idx).cast(pa.int64())).as_py()
            if min(self._handle.listTimers(), default=math.inf) > min_expiry_ms:
                self._handle.registerTimer(min_expiry_ms)

        previous_idx = np.where(
            is_first, len(row) + key_ids[applied_idx], np.roll(applied_idx, 1)
        )
        row, ref = pa.concat_arrays([row, stored_row]), pa.concat_arrays(
            [ref, stored_ref]
        )
        is_changed = _to_numpy_mask(
            pc.not_equal(row.take(previous_idx), row.take(applied_idx))
        )
        before_idx = previous_idx[is_changed]
        after_idx = applied_idx[is_changed]
        metadata_columns = (column.take(after_idx) for column in (keys, step, position))
        change_columns = (
            column.take(idx) for column in (row, ref) for idx in (before_idx, after_idx)
        )
        return iter_pandas_frames(TRANSITION_FIELDS, *metadata_columns, *change_columns)

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[pd.DataFrame]:
        watermark_ms = timerValues.getCurrentWatermarkInMs()
        self._latest.open()
        keys, entries = self._latest.scan_columns()
        keys, entries = keys.filter(_is_non_empty(entries)), entries.filter(
            _is_non_empty(entries)
        )
        _, row, ref, expiry = fields(entries, len(_ENTRY_FIELDS))
        expiry_ms = expiry.cast(pa.int64()).to_numpy()
        expired_keys = keys.filter(expiry_ms <= watermark_ms)
        pending_expiries = expiry_ms[expiry_ms > watermark_ms]
        self._latest.update_columns(
            expired_keys, to_string_array([""] * len(expired_keys))
        )
        if len(pending_expiries):
            min_delay_ms = (
                self._sweep_millis if len(pending_expiries) > _CHEAP_SWEEP_KEYS else 0
            )
            self._handle.registerTimer(
                max(int(pending_expiries.min()), watermark_ms + min_delay_ms)
            )
        is_expired_row = (expiry_ms <= watermark_ms) & _is_non_empty(row)
        keys, row, ref = (column.filter(is_expired_row) for column in (keys, row, ref))
        step = to_string_array([_MAX_STEP_SENTINEL] * len(keys))
        empty = to_string_array([""] * len(keys))
        return iter_pandas_frames(
            TRANSITION_FIELDS, keys, step, empty, row, empty, ref, empty
        )


class ParentChildJoinProcessor(StatefulProcessor):
    """Joins parent and child changes within each join group of a bucket.

    A join group (the ``family`` column) consists of a parent and its children for one salt value.
    Input follows ``JOIN_GROUP_CHANGE_FIELDS``, where an empty ``child`` marks a parent change.
    A child change writes one state entry; only a parent change scans the stored children.

    Output follows ``JOIN_STEP_FIELDS``, with one row per parent-child pair for each step at which
    either side changes. The after image is null for an unchanged side.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._parents, self._children = PackedMap(handle, "parents"), PackedMap(
            handle, "children"
        )

    def handleInputRows(
        self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues
    ) -> Iterator[pd.DataFrame]:
        changes = _JoinGroupChanges(
            *parse_sorted_columns(rows, len(JOIN_GROUP_CHANGE_FIELDS))
        )
        self._parents.open()
        self._children.open()
        yield from changes.child_steps(
            *self._parents.get_columns(changes.with_unchanged_parent())
        )
        if len(group_keys := changes.fanning_out()):
            yield from changes.bystander_steps(*self._children.scan_columns(group_keys))
        self._parents.update_columns(*changes.new_parents())
        self._children.update_columns(*changes.new_children())


class _JoinGroupChanges:
    """A bucket's changes, sorted by join group and step.

    For each change, ``owner`` holds the index of its join group and ``turn`` holds a sequence
    number that identifies one step of that group.
    """

    def __init__(self, *columns: pa.Array):
        group_key, step, self.position, child_key, self.before, self.after = columns
        is_group_start = _is_run_start(group_key)
        self.families = group_key.filter(is_group_start)
        self.owner = is_group_start.cumsum() - 1
        self.turn = (
            is_group_start | _is_run_start(step) | _is_run_start(self.position)
        ).cumsum()
        self.first_turns = np.append(self.turn[is_group_start], self.turn[-1] + 1)

        is_child = _is_non_empty(child_key)
        self.emits = _is_non_empty(self.position)
        self.by_child = np.flatnonzero(is_child)
        self.by_parent = np.flatnonzero(~is_child)
        self.fan_outs = np.flatnonzero(~is_child & self.emits)
        self.child_keys = concat_columns(SEPARATOR, group_key, child_key).take(
            self.by_child
        )

        child_ids = self.child_keys.dictionary_encode().indices.to_numpy()
        sort_idx = child_ids.argsort(kind="stable")
        self.last_of_child = sort_idx[_is_run_end(_is_run_start(child_ids[sort_idx]))]
        # Sequence number of each child's next change, or of the next group's start if it has none.
        self.until = np.empty(len(child_ids), np.int64)
        self.until[sort_idx] = np.roll(self.turn[self.by_child[sort_idx]], -1)
        group_ids = self.owner[self.by_child[self.last_of_child]]
        self.until[self.last_of_child] = self.first_turns[group_ids + 1]

    def with_unchanged_parent(self) -> pa.Array:
        change_counts = np.bincount(
            self.owner[self.by_parent], minlength=len(self.families)
        )
        return self.families.filter(change_counts == 0)

    def fanning_out(self) -> pa.Array:
        return self.families.take(np.unique(self.owner[self.fan_outs]))

    def new_parents(self) -> tuple[pa.Array, pa.Array]:
        latest_idx = self.by_parent[
            _is_run_end(_is_run_start(self.owner[self.by_parent]))
        ]
        return self.families.take(self.owner[latest_idx]), self.after.take(latest_idx)

    def new_children(self) -> tuple[pa.Array, pa.Array]:
        latest_idx = self.last_of_child
        return self.child_keys.take(latest_idx), self.after.take(
            self.by_child[latest_idx]
        )

    def child_steps(
        self, group_keys: pa.Array, stored_parents: pa.Array
    ) -> Iterator[pd.DataFrame]:
        """Join each child change to its parent's before and after images, given stored parents."""
        child_idx, num_changes = self.by_child, len(self.owner)
        versions = pa.concat_arrays(
            [self.after, self.before, stored_parents, to_string_array([""])]
        )
        initial_idx = 2 * num_changes + _find_first_indices(self.families, group_keys)
        first_change_idx = self.by_parent[_is_run_start(self.owner[self.by_parent])]
        initial_idx[self.owner[first_change_idx]] = num_changes + first_change_idx

        def find_parent_indices(side: str) -> np.ndarray:
            insertion_idx = np.searchsorted(
                self.turn[self.by_parent], self.turn[child_idx], side
            )
            latest_idx = np.append(-1, self.by_parent)[insertion_idx]
            is_same_group = (latest_idx >= 0) & (
                self.owner[latest_idx] == self.owner[child_idx]
            )
            return np.where(
                is_same_group, latest_idx, initial_idx[self.owner[child_idx]]
            )

        before_idx = find_parent_indices("left")
        after_idx = find_parent_indices("right")
        exists = _is_non_empty(versions)
        should_emit = self.emits[child_idx] & (
            exists[num_changes + child_idx] & exists[before_idx]
            | exists[child_idx] & exists[after_idx]
        )
        child_idx, before_idx, after_idx = (
            child_idx[should_emit],
            before_idx[should_emit],
            after_idx[should_emit],
        )
        row_images = map(
            versions.take,
            (
                num_changes + child_idx,
                child_idx,
                before_idx,
                pa.array(after_idx, mask=after_idx == before_idx),
            ),
        )
        return iter_pandas_frames(
            JOIN_STEP_FIELDS, self.position.take(child_idx), *row_images
        )

    def bystander_steps(
        self, keys: pa.Array, stored_children: pa.Array
    ) -> Iterator[pd.DataFrame]:
        """Join each parent change to every child unchanged at that step, given stored children."""
        group_ids = _find_first_indices(
            pc.list_element(pc.split_pattern(keys, SEPARATOR), 0), self.families
        )
        is_matched = group_ids < len(self.families)
        keys = keys.filter(is_matched)
        stored_children = stored_children.filter(is_matched)
        group_ids = group_ids[is_matched]
        sequence_numbers = np.append(self.turn[self.by_child], self.first_turns[-1])
        stored_valid_to = np.minimum(
            sequence_numbers[_find_first_indices(keys, self.child_keys)],
            self.first_turns[group_ids + 1],
        )

        versions = pa.concat_arrays([stored_children, self.after.take(self.by_child)])
        valid_from = np.append(
            self.first_turns[group_ids], self.turn[self.by_child] + 1
        )
        valid_to = np.append(stored_valid_to, self.until)
        fan_out_start, fan_out_end = (
            np.searchsorted(self.turn[self.fan_outs], bound)
            for bound in (valid_from, valid_to)
        )
        offsets = np.append(
            0,
            ((fan_out_end - fan_out_start).clip(0) * _is_non_empty(versions)).cumsum(),
        )
        chunk_size = rows_per_frame(
            self.position, versions, versions, self.before, self.after
        )
        for chunk_start in range(0, offsets[-1], chunk_size):
            pair_idx = np.arange(
                chunk_start, min(chunk_start + chunk_size, offsets[-1])
            )
            version_idx = np.searchsorted(offsets, pair_idx, "right") - 1
            change_idx = self.fan_outs[
                fan_out_start[version_idx] + pair_idx - offsets[version_idx]
            ]
            child_images = versions.take(version_idx), pa.nulls(
                len(pair_idx), versions.type
            )
            parent_images = self.before.take(change_idx), self.after.take(change_idx)
            yield from iter_pandas_frames(
                JOIN_STEP_FIELDS,
                self.position.take(change_idx),
                *child_images,
                *parent_images,
            )


def _to_numpy_mask(mask: pa.Array) -> np.ndarray:
    return mask.to_numpy(zero_copy_only=False)


def _is_non_empty(column: pa.Array) -> np.ndarray:
    return pc.binary_length(column).to_numpy() > 0


def _find_first_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the first index of each value in ``value_set``, or ``len(value_set)`` if absent."""
    return (
        pc.index_in(values, value_set)
        .fill_null(len(value_set))
        .to_numpy()
        .astype(np.int64)
    )


def _is_run_start(column: pa.Array | np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of consecutive equal values."""
    run_starts = np.ones(len(column), bool)
    current = column[1:]
    previous = column[:-1]
    is_numpy = isinstance(column, np.ndarray)
    run_starts[1:] = (
        current != previous
        if is_numpy
        else _to_numpy_mask(pc.not_equal(current, previous))
    )
    return run_starts


def _is_run_end(run_starts: np.ndarray) -> np.ndarray:
    return np.roll(run_starts, -1)


class DistinctValuesProcessor(StatefulProcessor):
    """Tracks distinct values per key, the minimum ``number`` per value and the maximum per key."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._seen = handle.getValueState(
            "seen", "values ARRAY<STRING>, firsts ARRAY<BIGINT>, last BIGINT"
        )

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        values, min_numbers, max_number = self._seen.get() or ((), (), None)
        min_by_value = dict(zip(values, min_numbers, strict=True))
        for row in rows:
            min_by_value[row.value] = min(
                min_by_value.get(row.value, row.number), row.number
            )
            max_number = (
                row.number if max_number is None else max(max_number, row.number)
            )
        values = sorted(min_by_value, key=min_by_value.get)
        self._seen.update(
            (values, [min_by_value[value] for value in values], max_number)
        )
        yield Row(key=key[0], values=values, last=max_number)
