"""Tests that a streaming query recovers from an unresponsive Python worker."""

import time

from pyspark.sql.streaming import StatefulProcessor

from tests.support.compare import row_multiset
from wakeline.session import configured
from wakeline.settings import STALL_SECONDS
from wakeline.sinks.tables import BatchLog
from wakeline.sources.topics import stream_folder
from wakeline.streaming.runner import run_batches


def test_stalled_batch_is_retried(spark, tmp_path, work):
    stalled_marker = tmp_path / "stalled"
    resumed_marker = tmp_path / "woke-up"

    class StallOnceProcessor(StatefulProcessor):
        def init(self, handle):
            handle.getValueState("unused", "id BIGINT")

        def handleInputRows(self, key, rows, timerValues):
            if not stalled_marker.exists():
                stalled_marker.touch()
                time.sleep(300)
                resumed_marker.touch()
            yield from rows

    spark.range(1).write.parquet((work / "input").path)
    grouped_ids = stream_folder(spark, (work / "input").path, "id BIGINT").groupBy("id")
    stream = grouped_ids.transformWithStateInPandas(
        StallOnceProcessor(), "id BIGINT", "Append", "None"
    )
    output = BatchLog(work / "output")
    with configured(spark, {STALL_SECONDS.name: 3}):
        run_batches(stream, output.append, work)
    assert row_multiset(output.read(), "id") == {(0,): 1}
    assert stalled_marker.exists() and not resumed_marker.exists()
