"""A materialized view that is refreshed incrementally by scheduled runs."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.operators.changelog import ChangeLog
from wakeline.operators.join import JoinView
from wakeline.sinks.keyed_table import KeyedTable
from wakeline.storage import Location, get_or_create_json
from wakeline.streaming.intake import InputBatcher
from wakeline.streaming.join import IncrementalJoin


class IncrementalView:
    """A join view whose runs read only records past the high-water mark saved with the table.

    Each run is one micro-batch of the streaming join, so it looks up only the changed keys in the
    state from previous runs. The changelogs must have integer positions. The table's ``last_run``
    column identifies the run that last wrote each row.
    """

    def __init__(
        self,
        view: JoinView,
        child: ChangeLog,
        parent: ChangeLog,
        key: Sequence[str],
        work_dir: Location,
    ):
        self.logs = {"child": child, "parent": parent}
        self.work = work_dir
        self.table = KeyedTable(work_dir / "view", key)
        self.join = IncrementalJoin(view, work_dir)

    def completed_runs(self) -> int:
        return self.table.last_version() or 0

    def reached(self) -> int | None:
        return self.table.note().get("through")

    def read(self) -> DataFrame:
        return self.table.read()

    def newest_position(self) -> int:
        child, parent = (log.records.select("position") for log in self.logs.values())
        return child.union(parent).select(F.max("position")).first()[0] or 0

    def refresh(self, end_positions: Iterable[int] | None = None) -> None:
        """Run once per unprocessed end position (inclusive), defaulting to the latest position."""
        batcher = InputBatcher(self.work, order=(), limit=math.inf)
        stream_df = batcher.records(self._new_records(run=0, through=0).schema)
        logs = [
            replace(
                log,
                records=stream_df.where(f"{side} IS NOT NULL").select(
                    f"{side}.*", "_run"
                ),
            )
            for side, log in self.logs.items()
        ]
        with batcher.feeding(
            self.join.stream(*logs, step="_run"), self._store
        ) as query:
            batcher.hand_over(query)
            for through in (
                [self.newest_position()] if end_positions is None else end_positions
            ):
                while (
                    high_water_mark := self.reached()
                ) is None or high_water_mark < through:
                    run = self.completed_runs() + 1
                    batcher.offer(
                        run, self._new_records(run, self._plan(run, through)["through"])
                    )
                    if not batcher.hand_over(query):
                        return

    def _plan(self, run: int, through: int | None = None) -> dict:
        """Get or create the persisted plan that holds the run's end position.

        An interrupted run may already have queued its records, so a retry must use the same range.
        """
        return get_or_create_json(
            self.work / "runs" / f"{run:08d}.json", {"through": through}
        )

    def _new_records(self, run: int, through: int) -> DataFrame:
        """Return the run's latest record per key, compacting hot keys before the shuffle."""
        high_water_mark = self.reached()
        predicate = f"position <= {through}" + (
            "" if high_water_mark is None else f" AND position > {high_water_mark}"
        )
        child, parent = (
            log.part(predicate)
            .compacted()
            .records.selectExpr(f"struct(*) AS {side}", f"{run} AS _run")
            for side, log in self.logs.items()
        )
        return child.unionByName(parent, allowMissingColumns=True)

    def _store(self, batch_id: int, batch_df: DataFrame) -> None:
        upserts_df = (
            self.join.changes(batch_df)
            .upsert()
            .withColumnRenamed("position", "last_run")
        )
        self.table.merge(batch_id + 1, upserts_df, note=self._plan(batch_id + 1))
