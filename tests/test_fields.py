"""Test the streaming join's delimited-text row serialization and columnar processing."""

import json
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pandas as pd
from pyspark.sql import functions as F

from tests.support import made_up, model
from tests.test_incremental_join import split_into_batches, run_movie_join
from tests.test_packed_state import fake_state_store
from wakeline import IncrementalJoin
from wakeline.functions.fields import TextFormat
from wakeline.plans.catalog import NOMINATED_MOVIES
from wakeline.storage import get_or_create_json
from wakeline.streaming.processors import ParentChildJoinProcessor


def test_text_format_round_trips_without_collisions(spark):
    # Synthetic strings that resemble delimiters, escape sequences and null markers.
    names = [None, "", "=", " é ", "\t\n\x1f", "%t", "%pt", "%", "%%d\0"]
    timestamps = [
        None,
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(2024, 3, 31, 2, 30),
    ]
    struct_values = (
        -(1 << 63),
        False,
        0.1,
        Decimal("1.50"),
        date(2024, 1, 1),
        b"\t",
        ["\x1f", None],
    )
    schema = (
        "name STRING, at TIMESTAMP_NTZ, `the.rest` STRUCT<a: BIGINT, b: BOOLEAN, c: DOUBLE,"
        " d: DECIMAL(5, 2), e: DATE, f: BINARY, g: ARRAY<STRING>>"
    )
    input_df = spark.createDataFrame(
        product(names, timestamps, [None, (None,) * 7, struct_values]), schema
    )
    struct_df = input_df.selectExpr("struct(*) AS row").union(spark.sql("SELECT NULL"))
    data_type = struct_df.schema[0].dataType
    text_format = TextFormat()
    serialized = struct_df.select(
        text_format.write(F.col("row"), data_type).alias("row")
    ).collect()
    assert len(set(serialized)) == len(serialized)
    assert not set("\t\n") & set("".join(row or "" for (row,) in serialized))
    deserialized_df = text_format.read(
        spark.createDataFrame(serialized, "row STRING"), {"row": data_type}
    )
    assert deserialized_df.collect() == struct_df.collect()


def test_join_of_primitive_columns_avoids_json_serialization(spark, work):
    changes_df = IncrementalJoin(NOMINATED_MOVIES, work).stream(
        *made_up.logs(spark, [])
    )
    assert "_json" not in changes_df._jdf.queryExecution().analyzed().toString()


def test_existing_join_keeps_json_state_format(work):
    layout = get_or_create_json(work / "join.json", {"salts": 2, "buckets": 4})
    records = made_up.random_records(seed=12)
    emitted, _ = run_movie_join(work, split_into_batches(records, 70))
    assert sum(emitted, Counter()) == model.messages(records)
    assert json.loads((work / "join.json").read_text()) == layout
    changes_df = IncrementalJoin(NOMINATED_MOVIES, work).stream(
        *made_up.logs(work.spark, [])
    )
    assert "from_json" in changes_df._jdf.queryExecution().analyzed().toString()


def test_large_fan_out_is_emitted_in_bounded_chunks():
    children = [f"f\t00\t0\tc{n}\t\tchild {n}" for n in range(2000)]
    renames = [f"f\t{n:02}\t{n}\t\t{n - 1:500}\t{n:500}" for n in range(1, 31)]
    processor = ParentChildJoinProcessor()
    processor.init(fake_state_store({}))
    bundles = [pd.DataFrame({"lines": ["\n".join(renames + children)]})]
    output_pdfs = list(processor.handleInputRows((0,), iter(bundles), None))
    assert max(pdf.memory_usage().sum() for pdf in output_pdfs) < 10 << 20
    pairs = Counter(
        pair for pdf in output_pdfs for pair in zip(pdf.position, pdf.child_before)
    )
    expected_updates = Counter(
        (str(position), f"child {n}") for position in range(1, 31) for n in range(2000)
    )
    assert pairs == Counter({("0", ""): 2000}) + expected_updates
