"""Synthetic test data with skewed keys, duplicates, ties, nulls and deliberately malformed bytes."""

import json
import random
import uuid
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import model
from tests.support.model import Director, Movie
from wakeline.plans.catalog import WATCHED_TITLE, director_log, movie_log
from wakeline.sources.tables import SCHEMAS

START_TIME = datetime(2024, 3, 1)
NAMES = [
    WATCHED_TITLE,
    None,
    "",
    "Ada",
    "ada",
    "Ada ",
    "Zoë",
    'say "|"\n',
    "null",
    "映画",
]

# ("d1", "x:m") and ("d1:x", "m") produce the same output id.
_MOVIE_IDS = [*(f"m{n}" for n in range(20)), "x:m", "m"]
_DIRECTOR_IDS = ["d1", "d2", "d3", "d4", "d1:x"]


def random_records(seed, positions=150):
    """Generate both changelogs in random order. Each has a hot key with about a third of its records."""
    rng, records = random.Random(seed), []

    def choose_skewed_key(hot_key, other_keys):
        return hot_key if rng.random() < 0.35 else rng.choice(other_keys)

    def choose_event_ts(index):
        return rng.choice(
            [
                None,
                *[START_TIME + timedelta(hours=6 * (index + n)) for n in range(-3, 4)],
            ]
        )

    for index in range(positions):
        seq, side_draw = (index - 5) << 33, rng.random()
        if side_draw < 0.7:
            movie_id = choose_skewed_key("m0", _MOVIE_IDS)
            director_id = choose_skewed_key("d0", [*_DIRECTOR_IDS, "D1", None])
            row = (
                rng.choice(NAMES),
                rng.choice([True] * 5 + [False, None]),
                director_id,
                choose_event_ts(index),
            )
            source_table = rng.choice(["Movies"] * 4 + [None])
            records.append(
                Movie(seq, movie_id, *row, source_table, is_delete=rng.random() < 0.12)
            )
        if side_draw > 0.6:
            row = (
                choose_skewed_key("d0", _DIRECTOR_IDS),
                rng.choice(NAMES),
                choose_event_ts(index),
            )
            records.append(Director(seq, *row, is_delete=rng.random() < 0.2))
        if rng.random() < 0.1:
            records.append(records[-1]._replace(seq=seq + 1))
    records += rng.choices(records, k=10) + [rng.choice(records)] * (positions // 3)
    rng.shuffle(records)
    return records


def to_arrow_table(table_name, rows):
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def frame(spark, table_name, rows):
    return spark.createDataFrame(to_arrow_table(table_name, rows), SCHEMAS[table_name])


def stored_rows(records, record_type):
    """Convert the records of the given type to rows of its change table."""
    matching_records = [record for record in records if isinstance(record, record_type)]
    return [
        (*r[:-2], r.table_name and {"table_name": r.table_name}, r.is_delete)
        for r in matching_records
    ]


def logs(spark, records):
    return (
        movie_log(frame(spark, "movie_changes", stored_rows(records, Movie))),
        director_log(frame(spark, "director_changes", stored_rows(records, Director))),
    )


def append_table_file(data_dir, table_name, rows):
    """Append one Parquet file to a table, simulating an upstream writer."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    temp_path = table_dir / f"_{uuid.uuid4().hex}.parquet"
    pq.write_table(to_arrow_table(table_name, rows), temp_path)
    temp_path.rename(table_dir / temp_path.name.removeprefix("_"))
    return str(table_dir)


def append_changelogs(data_dir, records):
    append_table_file(data_dir, "movie_changes", stored_rows(records, Movie))
    append_table_file(data_dir, "director_changes", stored_rows(records, Director))


def get_topic(record):
    return "movies" if isinstance(record, Movie) else "directors"


def to_json_value(record):
    if record.is_delete:
        return None
    value = {
        "id": record[1],
        "name": record[2],
        "metadata": {"tableName": record.table_name},
    }
    if isinstance(record, Movie):
        value |= {
            "nominatedToOscar": record.nominated,
            "directorId": record.director_id,
        }
    return json.dumps(value, ensure_ascii=False).encode()


def topic_row(record, log_ts, partition=0):
    return (
        record.seq,
        get_topic(record),
        partition,
        log_ts,
        record[1].encode(),
        to_json_value(record),
    )


def _inject_faults(rng, rows):
    """Corrupt the key or value of some keyed records and add duplicates."""
    faults = [
        lambda key, value: (None, value),
        lambda key, value: (b"\xff", value),
        lambda key, value: (key, b""),
        lambda key, value: (key, value and value[:-3]),
        lambda key, value: (key, b'{"id": 7, "movie": 7}'),
        lambda key, value: (key + b"?", value),
    ]
    rows = [
        (*r[:4], *rng.choice(faults)(*r[4:])) if rng.random() < 0.1 else r for r in rows
    ]
    return rows + rng.choices(rows, k=8) + [rng.choice(rows)] * (len(rows) // 2)


def _generate_log_timestamps(rng):
    now = START_TIME
    while True:
        now += rng.choice(
            [timedelta(0), timedelta(microseconds=1500), timedelta(hours=20)]
        )
        yield now


def _generate_topic_rows(rng, records):
    partitions = (rng.choice([0] * 8 + [1, 2]) for _ in records)
    rows = list(map(topic_row, records, _generate_log_timestamps(rng), partitions))
    return _inject_faults(rng, [*rows, (1, "Movies", 0, START_TIME, b"m1", None)])


def _generate_event_files(rng, records):
    files = []
    for index, record in enumerate(records):
        entry = f"{record[1]}|{(to_json_value(record) or b'').decode()}"
        text = rng.choice(
            [entry, entry, f"{entry}~", f"~{entry}~|x~no key~{entry}", ""]
        )
        sent_ts = START_TIME + timedelta(seconds=index + rng.randint(-3, 3))
        files.append(
            (index * 7, f"outbox/{index}.json", get_topic(record), sent_ts, text)
        )
    return files


def _generate_feed_rows(rng, messages):
    rows = []
    for index, (
        seq,
        kind,
        _,
        row_id,
        director,
        movie,
        event_ts,
        updated_by,
    ) in enumerate(messages):
        kind = rng.choice([kind] * 30 + ["+I", "-U", "+i"])
        row = rng.choice([row_id] * 30 + [None]), director, movie, True
        rows.append(
            (
                index * 3,
                seq,
                kind,
                *row,
                {"event_ts": event_ts, "updated_by": updated_by},
            )
        )
    return rng.sample(rows, len(rows) - 5) + [rng.choice(rows)] * (len(rows) // 2)


def _generate_output_rows(rng, messages):
    rows = []
    for offset, (message, log_ts) in enumerate(
        zip(messages, _generate_log_timestamps(rng))
    ):
        _, kind, _, row_id, director, movie, event_ts, updated_by = message
        iso_timestamp = event_ts and event_ts.isoformat() + rng.choice(
            ["", "Z", ".123456789", ".5Z", "+01:00"]
        )
        metadata = {"eventTimestamp": iso_timestamp, "updatedBy": updated_by}
        value = json.dumps(
            {"director": director, "movie": movie, "metadata": metadata}
        ).encode()
        record = row_id.encode(), None if kind == "-D" else value
        rows.append(
            (offset, "directors-movies", rng.choice([0, 0, 0, 1]), log_ts, *record)
        )
    return _inject_faults(rng, rows)


def random_tables(seed):
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    records = random_records(seed)
    unique_records = sorted(
        set(records), key=lambda record: (record.seq, get_topic(record))
    )
    messages = sorted(
        model.messages(records), key=lambda m: (m[0], m[1][0] == "+", m[2])
    )
    feed = _generate_feed_rows(rng, messages)
    middle_seq = unique_records[len(unique_records) // 2].seq
    view_rows_by_id = {
        row[3]: (*row[3:], rng.choice([row[0]] * 5 + [None]))
        for row in feed[:60]
        if row[3]
    }
    savepoint_seqs = [
        unique_records[0].seq - 1,
        unique_records[30].seq,
        middle_seq,
        middle_seq,
        unique_records[-30].seq + 5,
    ]
    return {
        "movie_changes": stored_rows(records, Movie),
        "director_changes": stored_rows(records, Director),
        "savepoints": [
            (9 - index, START_TIME, seq) for index, seq in enumerate(savepoint_seqs)
        ],
        "topic_records": _generate_topic_rows(rng, unique_records),
        "output_records": _generate_output_rows(rng, messages),
        "consumer_offsets": [
            (group, topic, 0, offset, None)
            for group, offset in [
                ("slow", unique_records[40].seq),
                ("half", middle_seq),
                ("done", 1 << 60),
            ]
            for topic in ("movies", "directors", "gone")
        ],
        "event_files": _generate_event_files(rng, unique_records),
        "retract_feed": feed,
        "stored_view": [
            *view_rows_by_id.values(),
            ("by hand", "Ada", None, None, None, None),
        ],
        "events": [
            (
                n // 2,
                rng.choice([1, 1, 2, None]),
                rng.choice(["view", "buy"]),
                rng.choice(NAMES),
            )
            for n in range(150)
        ],
    }


def write_tables(data_dir, tables):
    for table_name in SCHEMAS:
        append_table_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)
