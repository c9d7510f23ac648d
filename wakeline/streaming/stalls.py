"""Detect streaming queries that are blocked by a hung task.

A task in a stateful Python stage occasionally hangs indefinitely but succeeds on retry. Spark's
idle timeout applies to such a stage only if it was configured at application startup, which a
library cannot rely on.
"""

import threading
import time

from pyspark.sql import SparkSession

_POLL_SECONDS = 1
_SLOWDOWN_FACTOR = 10


class StragglerWatchdog:
    """Cancels a job group, at most once, if the last task of one of its stages is a straggler.

    A task is a straggler once it has been the only one remaining for longer than both
    ``timeout_seconds`` and ``_SLOWDOWN_FACTOR`` times the duration of the rest of the stage.
    """

    def __init__(self, spark: SparkSession, group: str, timeout_seconds: float):
        self.has_cancelled = False
        self._context = spark.sparkContext
        self._group = group
        self._patience = timeout_seconds
        self._status = self._context.statusTracker()
        self._closed = threading.Event()
        self._thread = threading.Thread(target=self._watch, daemon=True)
        self._thread.start()

    def close(self) -> None:
        self._closed.set()
        self._thread.join()

    def _watch(self) -> None:
        start_times: dict[int, float] = {}
        last_task_since: dict[int, float] = {}
        while self._patience and not self._closed.wait(_POLL_SECONDS):
            now = time.monotonic()
            start_times = {
                stage_id: start_times.get(stage_id, now)
                for stage_id in self._status.getActiveStageIds()
            }
            last_task_since = {
                s: last_task_since.get(s, now)
                for s in start_times
                if self._is_at_last_task(s)
            }
            for stage_id, since in last_task_since.items():
                threshold = max(
                    self._patience, _SLOWDOWN_FACTOR * (since - start_times[stage_id])
                )
                if now - since > threshold and self._is_in_group(stage_id):
                    self.has_cancelled = True
                    self._context.cancelJobGroup(self._group)
                    return

    def _is_at_last_task(self, stage_id: int) -> bool:
        stage_info = self._status.getStageInfo(stage_id)
        is_running = stage_info is not None and stage_info.numActiveTasks > 0
        return (
            is_running and 0 < stage_info.numCompletedTasks == stage_info.numTasks - 1
        )

    def _is_in_group(self, stage_id: int) -> bool:
        active_job_ids = set(self._status.getActiveJobsIds())
        group_job_ids = active_job_ids.intersection(
            self._status.getJobIdsForGroup(self._group)
        )
        return any(
            job and stage_id in job.stageIds
            for job in map(self._status.getJobInfo, group_job_ids)
        )
