"""Tests for parsing keyed text files into records and producing them to topics."""

import os
from collections import Counter

import pytest

from tests.support import made_up
from tests.support.compare import row_multiset
from wakeline import topic_tool
from wakeline.sinks import producer
from wakeline.sinks.producer import produce
from wakeline.sources.keyed_text import KeyedTextFormat

RECORD_COLUMNS = ("topic", "log_offset", "string(record_key)", "string(record_value)")


def files(spark, *file_specs):
    rows = [
        (file_number, "", topic, made_up.START_TIME, text)
        for file_number, topic, text in file_specs
    ]
    return made_up.frame(spark, "event_files", rows)


def test_splits_on_first_delimiter_and_parses_empty_as_null(spark):
    records = KeyedTextFormat().records(
        files(spark, (1, "t", "~a|x|y~~b|~|v~bare~|~ c | ~\n"))
    )
    pairs = [
        ("a", "x|y"),
        ("b", None),
        (None, "v"),
        (None, "bare"),
        (None, None),
        (" c ", " "),
    ]
    expected = [
        ("t", offset, *pair) for offset, pair in enumerate([*pairs, (None, "\n")])
    ]
    assert row_multiset(records, *RECORD_COLUMNS) == Counter(expected)


def test_delimiters_are_non_empty_literal_strings(spark):
    records = KeyedTextFormat("=>", ".*").records(
        files(spark, (1, "t", "a=>1.2|~.*b=>"))
    )
    assert row_multiset(records, *RECORD_COLUMNS) == Counter(
        [("t", 0, "a", "1.2|~"), ("t", 1, "b", None)]
    )
    with pytest.raises(ValueError, match="empty"):
        KeyedTextFormat(key_delimiter="")


def test_rerun_produces_only_new_files_and_continues_offsets(spark, work):
    initial_files = [(5, "t", "b|2"), (1, "t", "a|1"), (3, "t", "")]
    all_files = [*initial_files, (6, "t", "a|1"), (7, "T", "c|3")]
    for batch in (initial_files, all_files, all_files):
        produced_df = produce(files(spark, *batch), work)
    expected = [
        ("t", 0, "a", "1"),
        ("t", 1, "b", "2"),
        ("t", 2, "a", "1"),
        ("T", 0, "c", "3"),
    ]
    assert row_multiset(produced_df, *RECORD_COLUMNS) == Counter(expected)


def write_file(base_dir, key, mtime):
    file = base_dir / "outbox" / f"{key}.txt"
    file.parent.mkdir(exist_ok=True)
    file.write_text(f"{key}|value")
    os.utime(file, (0, mtime))
    return ["produce", "--topic", "t", "--files", str(file.parent)]


def test_file_is_produced_once_regardless_of_mtime(spark, tmp_path, work):
    for key, mtime in [("b", 1000), ("a", 1000), ("b", 2000), ("c", 500)]:
        topic_tool.main([*write_file(tmp_path, key, mtime), "--sink", work.path], spark)
    produced_rows = row_multiset(
        spark.read.parquet(work.path), "log_offset", "string(record_key)"
    )
    assert produced_rows == Counter(enumerate("bac"))
