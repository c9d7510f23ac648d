"""Run streaming queries that process their micro-batches with ``foreachBatch``."""

from collections.abc import Callable
from enum import StrEnum
from typing import Self

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wakeline.session import configured
from wakeline.settings import STALL_SECONDS, STATE_PARTITIONS
from wakeline.storage import Location, materialize, scratch_scope
from wakeline.streaming.stalls import StragglerWatchdog

BatchHandler = Callable[[int, DataFrame], object]

_CHECKPOINT = "checkpoint"
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_PARTITIONS_PER_CORE = 2

_QUERY_DEFAULTS = {
    # Use RocksDB to keep unbounded state off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # State eviction emits no output, so it can wait for the next non-empty micro-batch.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # The JVM does not JIT-compile methods above this size, and whole-stage codegen exceeds it for
    # stages that read the join's rows.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# Spark gives a new Python worker ten seconds to connect, which can time out under heavy load.
_SLOW_START = "Python worker failed to connect back"
_MAX_RESTARTS = 3

# A task that appears stalled may just be slow, so each retry multiplies the timeout by this factor.
_PATIENCE_GROWTH = 4


class StopCondition(StrEnum):
    """When a run stops. In every case, the next run resumes from the checkpoint."""

    STOPPED = "stopped"
    DRAINED = "drained"
    ONE_BATCH = "one-batch"


class RunningQuery:
    """Context manager that calls ``handler(batch_id, batch_df)`` for each micro-batch of a stream.

    By default, each batch is materialized first, so the handler may read it any number of times
    or not at all. With ``store=False``, the handler must either read a stateful stream's batch
    exactly once or return False to indicate that it was not read.

    Progress is checkpointed in ``work_dir``. After a crash, the last batch is replayed with the
    same ID, so the handler must be idempotent.
    """

    def __init__(
        self,
        stream_df: DataFrame,
        handler: BatchHandler,
        work_dir: Location,
        output_mode: str = "append",
        store: bool = True,
        **trigger_options: object,
    ):
        self._spark = spark = work_dir.spark
        self._patience = STALL_SECONDS.of(spark)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(spark):
                # The batch's own session may have AQE disabled, which also disables skew handling.
                was_read = handler(
                    batch_id,
                    materialize(batch_df, session=spark) if store else batch_df,
                )
                if was_read is False and not store:
                    # Force evaluation, since state is only updated when the batch is computed.
                    batch_df.write.save(format="noop", mode="append")

        self._writer = (
            stream_df.writeStream.foreachBatch(process_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", (work_dir / _CHECKPOINT).path)
            .trigger(**trigger_options)
        )

    def __enter__(self) -> Self:
        self._start()
        return self

    def __exit__(self, *_: object) -> None:
        self._stop()

    def catch_up(self) -> bool:
        """Block until all available input is processed. Return False if the query was stopped."""
        self._patiently(StreamingQuery.processAllAvailable)
        return self.query.isActive

    def has_ended(self, timeout_seconds: float | None = None) -> bool:
        """Await termination, with no timeout by default, and return whether the query ended."""
        return (
            self._patiently(lambda query: query.awaitTermination(timeout_seconds))
            is not False
        )

    def _start(self) -> None:
        conf = self._spark.conf
        overrides = {
            key: value
            for key, value in _QUERY_DEFAULTS.items()
            if not conf.get(key, None)
        }
        overrides[_SHUFFLE_PARTITIONS] = _get_state_partition_count(self._spark)
        with configured(self._spark, overrides):
            self.query = self._writer.start()
        self._watch = StragglerWatchdog(self._spark, self.query.runId, self._patience)

    def _stop(self) -> None:
        self._watch.close()
        self.query.stop()

    def _patiently[T](self, wait_fn: Callable[[StreamingQuery], T]) -> T:
        startup_retries = 0
        while True:
            try:
                return wait_fn(self.query)
            except StreamingQueryException as error:
                if self._watch.has_cancelled:
                    self._patience *= _PATIENCE_GROWTH
                elif _SLOW_START in str(error) and startup_retries < _MAX_RESTARTS:
                    startup_retries += 1
                else:
                    raise
                self._stop()
                self._start()


def _get_state_partition_count(spark: SparkSession) -> int:
    """Return the configured state partition count, or a capped shuffle partition count if unset.

    The cap limits overhead: every micro-batch opens and commits each partition's state store,
    even if the partition has no records.
    """
    max_partitions = _PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
    return STATE_PARTITIONS.of(spark) or min(
        int(spark.conf.get(_SHUFFLE_PARTITIONS)), max_partitions
    )


def has_checkpoint(work_dir: Location) -> bool:
    return (work_dir / _CHECKPOINT).exists()


def run_batches(
    stream_df: DataFrame,
    handler: BatchHandler,
    work_dir: Location,
    output_mode: str = "append",
    store: bool = True,
) -> None:
    """Process all currently available input in micro-batches, then stop."""
    with RunningQuery(
        stream_df, handler, work_dir, output_mode, store, availableNow=True
    ) as query:
        query.has_ended()
