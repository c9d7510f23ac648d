"""Reading and writing keyed JSON records. All broken values here are made up for the tests."""

import json
import random
from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from tests.support import made_up
from tests.support.compare import row_multiset
from wakeline import Field, OnViolation, TopicTable
from wakeline.jobs.records import encode_upsert_records
from wakeline.plans.catalog import (
    DIRECTORS,
    DIRECTORS_MOVIES,
    OUTPUT_COLUMNS,
    read_feed,
)
from wakeline.session import configured
from wakeline.sinks.tables import read_current_version
from wakeline.sources.records import decode, validate_records

VALID_DIRECTOR_JSON = (
    '{"id": "k", "name": "Ada", "metadata": {"tableName": "Directors"}}'
)

# This local time does not exist in New York, where DST moves the clocks from 02:00 to 03:00.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 0, 123_999)


def records(spark, values, key=b"k"):
    encoded_values = [
        value.encode() if isinstance(value, str) else value for value in values
    ]
    rows = [
        (offset, "directors", 0, DST_GAP_TIMESTAMP, key, value)
        for offset, value in enumerate(encoded_values)
    ]
    return made_up.frame(spark, "topic_records", rows)


def collect_by_offset(decoded_df, *columns):
    return [row[1:] for row in sorted(row_multiset(decoded_df, "log_offset", *columns))]


def test_invalid_records_report_first_matching_reason(spark):
    cases = {
        VALID_DIRECTOR_JSON: (None, ()),
        None: (None, ()),
        f" \n{VALID_DIRECTOR_JSON}\t": (None, ()),
        '{"metadata": null, "name": null, "id": "\\u006b", "more": [1, {}]}': (
            None,
            (),
        ),
        VALID_DIRECTOR_JSON.replace(
            '"id"', '"_seal": {}, "damage": 1, "pair": 2, "id"'
        ): (None, ()),
        "": ("bad_json", ()),
        "null": ("bad_json", ()),
        '"text"': ("bad_json", ()),
        f"[{VALID_DIRECTOR_JSON}]": ("bad_json", ()),
        f"{VALID_DIRECTOR_JSON} x": ("bad_json", ()),
        f"{VALID_DIRECTOR_JSON},{VALID_DIRECTOR_JSON}": ("bad_json", ()),
        f"{VALID_DIRECTOR_JSON}]}}": ("bad_json", ()),
        f"\ufeff{VALID_DIRECTOR_JSON}": ("bad_json", ()),
        VALID_DIRECTOR_JSON.replace('"', "'"): ("bad_json", ()),
        VALID_DIRECTOR_JSON.replace('"Ada"', "NaN"): ("bad_json", ()),
        VALID_DIRECTOR_JSON.encode().replace(b"Ada", b"\xe9"): ("bad_json", ()),
        "{}": ("missing_field", ("id", "metadata", "name")),
        '{"id": 1, "Name": "", "metadata": {}}': (
            "missing_field",
            ("metadata.tableName", "name"),
        ),
        VALID_DIRECTOR_JSON.replace('"Ada"', "7"): ("wrong_type", ()),
        VALID_DIRECTOR_JSON.replace('"Directors"', "true"): ("wrong_type", ()),
        '{"id": "other", "name": "", "metadata": []}': ("wrong_type", ()),
        VALID_DIRECTOR_JSON.replace('"k"', '"K"'): ("id_mismatch", ()),
        VALID_DIRECTOR_JSON.replace('"k"', "null"): ("id_mismatch", ()),
    }
    results = collect_by_offset(
        decode(records(spark, cases), DIRECTORS), "reason", "missing_fields"
    )
    assert dict(zip(cases, results, strict=True)) == cases


@pytest.mark.parametrize("key", [None, b"\xff"])
def test_invalid_key_is_reported_even_for_tombstones(spark, key):
    decoded_df = decode(records(spark, [None, "{"], key), DIRECTORS)
    assert row_multiset(decoded_df, "reason") == {("bad_key",): 2}


def test_fuzzed_json_validation_matches_stdlib_parser(spark):
    rng = random.Random(5)
    valid_json = VALID_DIRECTOR_JSON.replace(
        '"name"', '"more": [1.5, {"a": "b"}, true], "name"'
    )

    def mutate_json():
        text = valid_json
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(text) + 1)
            inserted = rng.choice(["", *'{}[]",:\\ \nx0-'])
            text = text[:index] + inserted + text[index + rng.randint(0, 2) :]
        return text

    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    texts = [mutate_json() for _ in range(5000)]
    results = collect_by_offset(
        decode(records(spark, texts), DIRECTORS), "NOT reason <=> 'bad_json'"
    )
    assert [
        text
        for text, (is_valid,) in zip(texts, results, strict=True)
        if is_valid != is_json_object(text)
    ] == []


def test_fail_drop_and_quarantine_violation_policies(spark):
    decoded_df = decode(records(spark, [VALID_DIRECTOR_JSON, '{"id": "k"}']), DIRECTORS)
    quarantined = []
    with pytest.raises(
        PySparkException, match="directors/0 at offset 1 .* metadata, name"
    ):
        validate_records(decoded_df).collect()
    assert row_multiset(
        validate_records(decoded_df, OnViolation.DROP), "log_offset"
    ) == {(0,): 1}
    validate_records(
        decoded_df.union(decoded_df), OnViolation.QUARANTINE, quarantined.append
    )
    assert row_multiset(quarantined[0], "record_value", "reason") == {
        (b'{"id": "k"}', "missing_field"): 1
    }


def test_timestamps_truncate_to_milliseconds_regardless_of_session_timezone(spark):
    expected = {
        "2024-03-10T02:30:00": "2024-03-10 02:30:00",
        "2024-03-10T02:30:00.5Z": "2024-03-10 02:30:00.5",
        "2024-03-10T02:30:00.123999999": "2024-03-10 02:30:00.123",
        "2024-03-10T02:30:00.1234567890": "bad_timestamp",
        "2024-03-10T02:30:00+01:00": "bad_timestamp",
        "2024-03-10 02:30:00": "bad_timestamp",
        "2024-03-10T02:30:00\n": "bad_timestamp",
        "2024-03-10T24:00:00": "bad_timestamp",
        "2023-02-29T00:00:00": "bad_timestamp",
        None: None,
    }
    values = [json.dumps({"metadata": {"eventTimestamp": text}}) for text in expected]
    with configured(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        decoded_df = decode(records(spark, values), DIRECTORS_MOVIES)
        results = collect_by_offset(
            decoded_df, "coalesce(reason, string(DirectorsMovies.event_ts))"
        )
        log_times = row_multiset(
            decode(records(spark, [VALID_DIRECTOR_JSON]), DIRECTORS),
            "string(Directors.event_ts)",
        )
    assert [value for (value,) in results] == list(expected.values())
    assert log_times == {("2024-03-10 02:30:00.123",): 1}


def test_decodes_deeply_nested_numeric_fields(spark):
    fields = (Field("id", "id"), Field("stock", "a.b.count", "bigint"))
    values = [
        f'{{"id": "k", "a": {{"b": {inner}}}}}' for inner in ('{"count": 7}', "{}", "3")
    ]
    decoded_df = decode(
        records(spark, values), TopicTable("Items", "items", "id", fields)
    )
    assert collect_by_offset(decoded_df, "Items.stock", "reason") == [
        (7, None),
        (None, "missing_field"),
        (None, "wrong_type"),
    ]


def test_encode_decode_round_trip(spark, sample_dir, work):
    encoded_rows = encode_upsert_records(spark, sample_dir, work.path).collect()
    stored_df = read_current_version(work)
    messages = read_feed(spark, sample_dir).messages.where("id IS NOT NULL").distinct()
    row_expr = f"IF(kind = '-D', NULL, struct({', '.join(OUTPUT_COLUMNS)}))"
    expected = row_multiset(
        messages.where("kind IN ('+I', '+U', '-D')"), "msg_no", "id", row_expr
    )
    decoded_df = validate_records(decode(stored_df, DIRECTORS_MOVIES))
    assert (
        row_multiset(decoded_df, "log_offset", "key_text", "DirectorsMovies")
        == expected
    )
    assert len(row_multiset(stored_df, "record_key", "partition_no")) == len(
        row_multiset(stored_df, "record_key")
    )
    for record in (record for record in encoded_rows if not record.is_tombstone):
        value = json.loads(record.record_value)
        assert list(value) == [
            "id",
            "director",
            "movie",
            "nominatedToOscar",
            "metadata",
        ]
        assert list(value["metadata"]) == ["eventTimestamp", "updatedBy"]
        assert value["metadata"]["eventTimestamp"] == record.time_text
