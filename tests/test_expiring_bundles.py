"""Test that state retention applies per record when a bundle mixes different timestamps."""

from collections import Counter
from datetime import timedelta
from functools import partial

from tests.support import model
from tests.support.compare import row_multiset
from tests.support.model import Director, Movie
from tests.test_incremental_join import run_movie_join
from wakeline.session import configured
from wakeline.settings import STATE_BUCKETS
from wakeline.streaming.bundles import BUNDLE_SCHEMA, bundle


def test_bundle_uses_latest_record_timestamp(spark):
    columns = (
        "timestamp_micros(-id) AS written",
        "id % 5 AS bucket",
        "string(id) AS lines",
    )
    lines_df = spark.range(0, 600, 1, 1).selectExpr(*columns)
    schema = f"{BUNDLE_SCHEMA}, written TIMESTAMP"
    bundles_df = lines_df.mapInArrow(partial(bundle, latest="written"), schema)
    actual = row_multiset(
        bundles_df, "bucket", "unix_micros(written)", r"size(split(lines, '\n'))"
    )
    assert actual == Counter((bucket, -bucket, 120) for bucket in range(5))


def test_drops_late_record_bundled_with_on_time_record(work):
    on_time_records = [Director(1_000_000, "d"), Movie(1_000_001, "m", "", True, "d")]
    batches = [
        on_time_records[:1],
        [Movie(5, "late", "", True, "d"), on_time_records[1]],
    ]
    with configured(work.spark, {STATE_BUCKETS.name: 1}):
        emitted, _ = run_movie_join(work, batches, timedelta(milliseconds=100))
    assert sum(emitted, Counter()) == model.messages(on_time_records)
