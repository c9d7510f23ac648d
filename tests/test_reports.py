"""Tests for the diagnostic and audit jobs, using synthetic input and hand-computed results."""

from collections import Counter
from datetime import timedelta

import pytest

from tests.support import made_up
from tests.support.compare import row_multiset
from tests.support.model import Director, Movie
from tests.support.statements import JOBS
from tests.support.walkthrough import D1, D2, EMPIRE_TITLE, EVENTS, M1, M2, M3

EXPECTED_WALKTHROUGH_REPORTS = {
    "late_parent_matches": [(2, M1, D1, 1, "Christopher Nolan", "Inception", 1000)],
    "director_fanout": [
        (2, D1, False, 1, 0, 0),
        (4, D2, False, 0, 0, 0),
        (6, D1, False, 0, 2, 0),
        (7, D2, False, 0, 1, 0),
        (8, D1, False, 0, 2, 0),
        (11, D2, False, 0, 0, 0),
        (13, D2, False, 0, 1, 0),
        (14, D1, False, 0, 1, 0),
        (16, D2, True, 0, 0, 1),
    ],
    "movie_field_updates": [
        (9, M1, f"{D1}:{M1}", "Quentin Tarantino", "Inception", EMPIRE_TITLE)
    ],
    "filter_flip_changes": [
        (10, M3, "-D", f"{D2}:{M3}", "Martin Scorsese", "Avatar", False)
    ],
    "foreign_key_moves": [(12, M2, D1, D2, f"{D1}:{M2}", f"{D2}:{M2}")],
    "delete_retractions": [
        (15, M1, "movie", f"{D1}:{M1}", "Tim Burton", EMPIRE_TITLE),
        (16, M2, "director", f"{D2}:{M2}", "Guillermo del Toro", "Tenet"),
    ],
    "silent_records": [
        ("movies", 1, M1, "no_director"),
        ("directors", 4, D2, "no_movies"),
        ("directors", 11, D2, "no_movies"),
        ("movies", 17, M2, "no_director"),
    ],
    "provenance_audit": [],
    "orphan_movies": [(M2, 17, "Kill Bill", D2, "deleted", 16)],
}


def day(day_offset):
    return made_up.START_TIME + timedelta(days=day_offset)


def run_report(spark, name, data_dir, **tables):
    return row_multiset(JOBS[name](spark, made_up.write_tables(data_dir, tables)))


@pytest.mark.parametrize("name", EXPECTED_WALKTHROUGH_REPORTS)
def test_walkthrough_reports_match_expected_rows(spark, tmp_path, name):
    made_up.append_changelogs(tmp_path, EVENTS)
    assert row_multiset(JOBS[name](spark, tmp_path)) == Counter(
        EXPECTED_WALKTHROUGH_REPORTS[name]
    )


def test_movie_rename_with_stale_timestamp_is_attributed_to_director(spark, tmp_path):
    late_event = EVENTS[8]._replace(event_ts=EVENTS[0].event_ts)
    made_up.append_changelogs(tmp_path, [*EVENTS[:8], late_event, *EVENTS[9:]])
    expected = (9, M1, "movie", late_event.event_ts, EVENTS[7].event_ts, "Directors")
    assert row_multiset(JOBS["provenance_audit"](spark, tmp_path)) == Counter(
        [expected]
    )


def feed(*messages):
    return [
        (n, n, *message, "Title", True, None)
        for n, message in enumerate(messages, start=1)
    ]


def test_audit_reports_each_retract_protocol_violation(spark, tmp_path):
    messages = feed(
        *[("+I", "a", "Ada"), ("+I", "a", "Ada"), ("-U", "a", "Bo"), ("+U", "a", "Cy")],
        *[
            ("-D", "b", "Ada"),
            ("+U", "b", "Ada"),
            ("+i", "a", "Ada"),
            ("+I", None, "Ada"),
        ],
    )
    assert set(
        run_report(spark, "retract_feed_audit", tmp_path, retract_feed=messages * 2)
    ) == {
        (2, "a", "+I", "double_add", 1),
        (3, "a", "-U", "wrong_row", 2),
        (5, "b", "-D", "stray_removal", None),
        (6, "b", "+U", "unpaired_update", 5),
        (7, "a", "+i", "unknown_kind", None),
        (8, None, "+I", "null_id", None),
    }


def test_reconciles_stored_view_with_feed_up_to_last_applied_message(spark, tmp_path):
    messages = feed(
        *[("+I", "lost", "Ada"), ("+I", "edited", "Bo"), ("-D", "kept", "Cy")],
        *[("+I", "right", "Di"), ("+I", "later", "Ed")],
    )
    rows = [("edited", "Bob", 2), ("kept", "Cy", None), ("right", "Di", 4)]
    stored_rows = [
        (key, director, "Title", True, None, msg_no) for key, director, msg_no in rows
    ]
    tables = {"retract_feed": messages, "stored_view": stored_rows}
    assert set(run_report(spark, "reconcile_stored_view", tmp_path, **tables)) == {
        ("lost", "missing", None, None, "Ada", "Title"),
        ("edited", "different", "Bob", "Title", "Bo", "Title"),
        ("kept", "extra", "Cy", "Title", None, None),
    }


def test_reports_consumer_backlog_and_missed_deletes(spark, tmp_path):
    log = [
        (10, 0, b"a", b"1"),
        (20, 0, b"b", b"1"),
        (30, 1, b"a", None),
        (40, 9, b"b", None),
    ]
    group_offsets = {"slow": 21, "recent": 35, "done": 41}
    tables = {
        "topic_records": [
            (offset, "movies", 0, day(n), *record) for offset, n, *record in log
        ],
        "consumer_offsets": [
            (group, "movies", 0, offset, None)
            for group, offset in group_offsets.items()
        ],
    }
    assert set(run_report(spark, "consumer_backlog", tmp_path, **tables)) == {
        ("slow", "movies", 0, 2, 2, 2, day(1), False),
        ("recent", "movies", 0, 1, 1, 1, day(9), True),
        ("done", "movies", 0, 0, 0, 0, None, True),
    }
    assert set(run_report(spark, "missed_deletes", tmp_path)) == {
        ("slow", "movies", 0, 30, 10, "a")
    }


def test_reports_incorrect_rows_caused_by_one_week_retention(spark, tmp_path):
    records_by_day = {
        0: [Director(1, "d", "Old"), Director(2, "e", "Idle")],
        1: [Movie(3, "stale", "A", True, "d"), Movie(4, "gone", "B", True, "d")],
        9: [Movie(5, "gone", is_delete=True), Director(6, "d", "New")],
        10: [Movie(7, "new", "C", True, "e")],
    }
    rows = [
        made_up.topic_row(record, day(n))
        for n, records in records_by_day.items()
        for record in records
    ]
    assert set(run_report(spark, "expiry_damage", tmp_path, topic_records=rows)) == {
        ("stale", "d", "different", "Old", "A", "New", "A"),
        ("gone", "d", "extra", "Old", "B", None, None),
        ("new", "e", "missing", None, None, "Idle", "C"),
    }
