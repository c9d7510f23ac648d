"""Tests that the walkthrough emits the expected messages, both in batch mode and end to end."""

import json
import os
from collections import Counter
from datetime import UTC

import pytest

from tests.support import made_up
from tests.support.compare import row_multiset
from tests.support.walkthrough import (
    EVENTS,
    RETRACT_MESSAGES,
    TENET_HISTORY,
    UPSERT_MESSAGES,
)
from wakeline import cli, topic_tool
from wakeline.jobs import analytics
from wakeline.plans.catalog import NOMINATED_MOVIES

MESSAGE_FIELDS = ("kind", "id", "director", "movie")
EVENT_NUMBER_EXPR = "second(position.log_ts)"


def test_retract_and_upsert_encodings(spark):
    changes = NOMINATED_MOVIES.changes(*made_up.logs(spark, EVENTS))
    assert row_multiset(changes.retract(), "position", *MESSAGE_FIELDS) == Counter(
        RETRACT_MESSAGES
    )
    assert row_multiset(changes.upsert(), "position", *MESSAGE_FIELDS) == Counter(
        UPSERT_MESSAGES
    )


def test_encoding_totals_and_director_history(spark, tmp_path):
    made_up.append_changelogs(tmp_path, EVENTS)
    totals = analytics.encoding_totals(spark, tmp_path).first()
    assert (totals.retract_messages, totals.upsert_messages) == (24, 16)
    assert (totals.removals, totals.view_rows) == (12, 0)
    history = analytics.director_history_running(spark, tmp_path, title="Tenet")
    assert row_multiset(history, "seq", "directors") == Counter(TENET_HISTORY)


def send(spark, base_dir, events):
    for event in events:
        file = base_dir / "outbox" / made_up.get_topic(event) / f"event{event.seq}.json"
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(
            event[1].encode() + b"|" + (made_up.to_json_value(event) or b"")
        )
        os.utime(file, (0, event.event_ts.replace(tzinfo=UTC).timestamp()))
    for topic in ("movies", "directors"):
        options = ["--topic", topic, "--files", f"{base_dir}/outbox/{topic}"]
        topic_tool.main(["produce", *options, "--sink", f"{base_dir}/input"], spark)


@pytest.mark.parametrize(
    ("mode", "label", "expected"),
    [
        ("RETRACT_STREAM", "queryRetractStream", RETRACT_MESSAGES),
        ("UPSERT_STREAM", "queryUpsertStream", UPSERT_MESSAGES),
    ],
)
def test_end_to_end_from_text_files_to_output_topic(
    spark, tmp_path, capsys, mode, label, expected
):
    conf = tmp_path / "job.properties"
    conf.write_text(
        f"sql-output={mode}\nsource={tmp_path}/input\nsink={tmp_path}/output\n"
        f"work-dir={tmp_path}/work\nrun-until=drained\noutput-partitions=1\nconsole=true\n"
    )
    for events in (EVENTS[:9], EVENTS[9:]):
        send(spark, tmp_path, events)
        job = cli.main(["--conf", str(conf)], spark)

    assert row_multiset(
        job.output(label).read(), EVENT_NUMBER_EXPR, *MESSAGE_FIELDS
    ) == Counter(expected)
    removals = [
        (seq, row_id) for seq, kind, row_id, *_ in expected if kind.startswith("-")
    ]
    removal_counts = row_multiset(
        job.output("numDeleteEventsStream").read(),
        "removals",
        f"({EVENT_NUMBER_EXPR}, id)",
    )
    assert removal_counts == Counter(enumerate(removals, start=1))
    history = job.output("directorsHistory").read()
    assert row_multiset(history, EVENT_NUMBER_EXPR, "directors") == Counter(
        TENET_HISTORY
    )
    assert capsys.readouterr().out.count(f"{label}> ") == len(expected)

    published = spark.read.parquet(f"{tmp_path}/output").orderBy("log_offset").collect()
    assert [(r.record_key.decode(), r.record_value is None) for r in published] == [
        (row_id, kind == "-D") for _, kind, row_id, *_ in UPSERT_MESSAGES
    ]
    assert json.loads(published[0].record_value) == {
        "id": "directorId1:movieId1",
        "director": "Christopher Nolan",
        "movie": "Inception",
        "nominatedToOscar": True,
        "metadata": {
            "eventTimestamp": "2024-01-01T00:00:02.000",
            "updatedBy": "Directors",
        },
    }

    options = ["--topic", "directors-movies", "--source", f"{tmp_path}/output"]
    topic_tool.main(["consume", *options, "--dump", f"{tmp_path}/dump"], spark)
    dump = "".join(file.read_text() for file in (tmp_path / "dump").rglob("part-*"))
    assert dump.count("key_bytes=20") == 16
    assert dump.count("value=<null>") == 4
