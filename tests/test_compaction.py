"""Test log compaction against a reference that processes each partition record by record."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests.support import made_up
from tests.support.compare import row_multiset
from wakeline.operators.compaction import CleanerSettings, clean_dirty_partitions
from wakeline.sources.tables import read_table


def size(record):
    return len(record.record_key or b"") + len(record.record_value or b"")


def reference_compact_partition(records, settings, now):
    closed_records = sorted(records, key=lambda record: record.log_offset)
    active_segment = [closed_records.pop()]
    while (
        closed_records
        and sum(map(size, [closed_records[-1], *active_segment]))
        <= settings.segment_bytes
    ):
        active_segment.append(closed_records.pop())
    latest_by_key = {record.record_key: record for record in closed_records}
    compacted = [
        r
        for r in closed_records
        if r.record_key is None or latest_by_key[r.record_key] is r
    ]
    if len(closed_records) - len(compacted) < settings.min_dirty_ratio * len(
        closed_records
    ):
        return closed_records + active_segment
    tombstone_cutoff = now - settings.tombstone_retention
    return [
        r
        for r in compacted
        if r.record_value is not None or r.log_ts >= tombstone_cutoff
    ] + active_segment


@pytest.mark.parametrize(
    "settings",
    [
        CleanerSettings(0, 0.0, timedelta(0)),
        CleanerSettings(300, 0.75, timedelta(days=30)),
    ],
)
def test_compaction_matches_reference_with_custom_settings(
    spark, sample_dir, any_size, settings
):
    records_df = read_table(spark, sample_dir, "topic_records")
    partitions = defaultdict(set)
    for record in records_df.collect():
        partitions[record.topic, record.partition_no].add(record)
    now = max(
        record.log_ts for partition in partitions.values() for record in partition
    )
    expected = [
        r
        for partition in partitions.values()
        for r in reference_compact_partition(partition, settings, now)
    ]
    assert row_multiset(clean_dirty_partitions(records_df, settings)) == Counter(
        map(tuple, expected)
    )


def test_compaction_preserves_current_rows_and_is_idempotent(spark):
    log, _ = made_up.logs(spark, made_up.random_records(seed=14))
    compacted = log.compacted()
    assert row_multiset(compacted.current()) == row_multiset(log.current())
    assert row_multiset(compacted.compacted().records) == row_multiset(
        compacted.records
    )
