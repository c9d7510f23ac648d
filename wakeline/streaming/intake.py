"""Feed ordered input to a stateful query in micro-batches of bounded size.

Spark sources define micro-batches by files or by per-partition offsets. One partition can then run
ahead of another, and batch boundaries would affect the join output. To avoid this, an upstream
stateless query reads all available input and range-partitions it into slices by position. The
slices are moved, one at a time, into the folder that the stateful query reads.
"""

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wakeline.operators.skew import BusyKeys
from wakeline.settings import MIN_REPLAY_BATCHES, RECORDS_PER_CORE
from wakeline.sources.topics import stream_folder
from wakeline.storage import TEMP_WRITE_OPTIONS, Location, staged
from wakeline.streaming.runner import (
    BatchHandler,
    RunningQuery,
    StopCondition,
    run_batches,
)

_POLL_SECONDS = 0.1
_MIN_RECORDS_PER_FILE = 20_000


def default_batch_limit(spark: SparkSession) -> int:
    return RECORDS_PER_CORE.of(spark) * spark.sparkContext.defaultParallelism


def replay_batch_limit(log_df: DataFrame) -> int:
    """Return a batch size limit that splits even a small stored log into several micro-batches."""
    spark = log_df.sparkSession
    return min(
        default_batch_limit(spark),
        math.ceil(max(log_df.count(), 1) / MIN_REPLAY_BATCHES.of(spark)),
    )


class InputBatcher:
    """Splits input by ``order`` into slices of about ``limit`` records. Ties share a slice."""

    def __init__(
        self, work_folder: Location, order: Sequence[str], limit: float | None = None
    ):
        self.work = work_folder
        self.order = order
        self.limit = limit or default_batch_limit(work_folder.spark)
        self._folder = work_folder / "intake"
        self._waiting, self._inbox = self._folder / "waiting", self._folder / "inbox"
        self._preloaded = self._waiting / "0-start"
        self._written_here: set[str] = set()

    def offer(self, batch_id: int, records: DataFrame) -> None:
        """Enqueue records in ``batch_id`` order. Does nothing if the batch is already queued."""
        self._queue(records, self._waiting / f"{batch_id:012d}", self.limit)

    def preload(self, snapshot: DataFrame) -> None:
        """Enqueue the initial state. It is processed first and does not count as an input batch."""
        self._queue(snapshot, self._preloaded, default_batch_limit(self.work.spark))

    def records(self, schema: StructType) -> DataFrame:
        """Return the queued records as the streaming source for the stateful query."""
        self._inbox.make_folder()
        # A processed slice may be deleted while the query is listing the folder for the next one.
        return stream_folder(
            self.work.spark, self._inbox.path, schema, ignoreMissingFiles=True
        )

    @contextmanager
    def feeding(
        self, output_df: DataFrame, output_handler: BatchHandler, store: bool = True
    ) -> Iterator[RunningQuery]:
        """Run the stateful query, first finishing any slices submitted by a previous run."""
        interval = f"{_POLL_SECONDS} seconds"
        with RunningQuery(
            output_df, output_handler, self.work, store=store, processingTime=interval
        ) as query:
            query.catch_up()
            yield query

    def hand_over(self, query: RunningQuery, max_slices: int | None = None) -> bool:
        """Submit the pending slices, one per micro-batch. Return False if the query was stopped."""
        pending_slices = (
            (batch_folder, slice_folder)
            for batch_folder in self._waiting.entries()
            for slice_folder in sorted(
                batch_folder.entries(),
                key=lambda entry: int(entry.name.partition("=")[2]),
            )
        )
        if max_slices is not None:
            max_slices += len(self._preloaded.entries())
        for batch_folder, slice_folder in islice(pending_slices, max_slices):
            submitted_folder = self._inbox / uuid.uuid4().hex
            slice_folder.rename(submitted_folder)
            if not query.catch_up():
                return False
            if batch_folder.name in self._written_here:
                submitted_folder.remove()
                if not batch_folder.entries():
                    batch_folder.remove()
                    self._written_here.remove(batch_folder.name)
        return True

    def follow(
        self,
        source_df: DataFrame,
        source_handler: BatchHandler,
        output_df: DataFrame,
        output_handler: BatchHandler,
        until: StopCondition = StopCondition.DRAINED,
        on_poll: Callable[[], object] = lambda: None,
        store: bool = True,
    ) -> None:
        """Run both the stateless source query and the stateful query.

        ``source_handler`` enqueues the batches of ``source_df``, and ``output_handler`` processes
        those of ``output_df``. ``on_poll`` may enqueue more records. It is called at the end of the
        input or, when running until either query is stopped, several times a second.

        ``store`` can be disabled if ``source_df`` is a plain scan and ``output_handler`` reads each
        batch only once.
        """
        if until != StopCondition.STOPPED:
            run_batches(source_df, source_handler, self._folder, store=store)
            on_poll()
            with self.feeding(output_df, output_handler, store) as query:
                self.hand_over(query, 1 if until == StopCondition.ONE_BATCH else None)
            return
        source_query = RunningQuery(
            source_df,
            source_handler,
            self._folder,
            store=store,
            processingTime="1 second",
        )
        with self.feeding(output_df, output_handler, store) as query, source_query:
            while not any(q.has_ended(_POLL_SECONDS) for q in (source_query, query)):
                on_poll()
                self.hand_over(query)

    def _queue(self, records: DataFrame, target: Location, limit: float) -> None:
        if target.exists():
            return
        num_records = 0 if math.isinf(limit) else records.count()
        with staged(target) as staging:
            if num_records <= limit:
                records.write.options(**TEMP_WRITE_OPTIONS).parquet(
                    (staging / "slice=0").path
                )
            else:
                writer = self._sliced(records, num_records, limit).write.options(
                    **TEMP_WRITE_OPTIONS
                )
                writer.partitionBy("slice").parquet(staging.path)
            self._written_here.add(target.name)

    def _sliced(self, records: DataFrame, num_records: int, limit: float) -> DataFrame:
        if BusyKeys.find(records, self.order):
            # Deduplicate to avoid skew: all copies of a record would go to the same task.
            records = records.distinct()
        num_slices = math.ceil(num_records / limit)
        spark = self.work.spark
        records_per_core = math.ceil(limit / spark.sparkContext.defaultParallelism)
        records_per_file = min(
            max(records_per_core, _MIN_RECORDS_PER_FILE), RECORDS_PER_CORE.of(spark)
        )
        files_per_slice = math.ceil(limit / records_per_file)
        partitioned_df = records.repartitionByRange(
            num_slices * files_per_slice, *self.order
        )
        return partitioned_df.withColumn(
            "slice", F.expr(f"spark_partition_id() DIV {files_per_slice}")
        )
