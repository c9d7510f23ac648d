"""Incremental join of streaming change logs."""

from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.fields import TextFormat
from wakeline.operators.changelog import ChangeLog, Changes
from wakeline.operators.expiry import CLOCK_COLUMN, row_with_clock, mask_expired_rows
from wakeline.operators.join import JoinView
from wakeline.settings import JOIN_SALTS, STATE_BUCKETS
from wakeline.storage import Location, get_or_create_json
from wakeline.streaming.state import pair_steps


@dataclass(frozen=True)
class IncrementalJoin:
    """Maintains a ``JoinView`` in Spark's state store; ``work`` is the query's work folder.

    ``retention`` is the state TTL and requires records to have a ``clock`` column. A row that is
    not written within the TTL expires without a retraction, so later results can be incomplete.
    Records that are late by more than the TTL are dropped. The default of zero disables expiry.
    """

    view: JoinView
    work: Location
    retention: timedelta = timedelta(0)

    def __post_init__(self):
        if self.retention < timedelta(0):
            raise ValueError("the retention must not be negative")

    def stream(
        self, child: ChangeLog, parent: ChangeLog, step: str = "position"
    ) -> DataFrame:
        """Stream the updates to each child-parent pair. Pass every micro-batch to ``changes``.

        ``step`` is a SQL expression over the records. Only the net change per step is emitted, and
        null steps emit nothing. If records have a clock, it must be the same within a step.
        """
        num_salts, num_buckets, text_format = self._layout()
        logs, foreign_key = self.view.filtered(child, parent), self.view.foreign_key
        if not self.retention:
            steps = pair_steps(
                *logs,
                foreign_key,
                num_salts,
                step,
                buckets=num_buckets,
                text=text_format,
            )
            return Changes.of(self.view.render(steps)).frame
        clock_columns = {"row": row_with_clock()}
        logs = [
            replace(log, records=log.records.withColumns(clock_columns)) for log in logs
        ]
        step_with_clock = (
            f"IF({step} IS NULL, NULL, struct({step} AS at, {CLOCK_COLUMN}))"
        )
        steps = pair_steps(
            *logs,
            foreign_key,
            num_salts,
            step_with_clock,
            self.retention,
            num_buckets,
            text_format,
        )
        rendered_df = self.view.render(mask_expired_rows(steps, self.retention))
        return Changes.of(
            rendered_df.withColumn("position", F.col("position.at"))
        ).frame

    def changes(self, batch_df: DataFrame) -> Changes:
        """Return the view's changes for one micro-batch of ``stream``."""
        return self.view.changes_from(batch_df)

    def _layout(self) -> tuple[int, int, TextFormat]:
        """Return the salt count, bucket count and text format.

        These define the state layout, so a query keeps the values from its first run.
        """
        spark = self.work.spark
        configured = {"salts": JOIN_SALTS.of(spark), "buckets": STATE_BUCKETS.of(spark)}
        saved = get_or_create_json(
            self.work / "join.json", configured | {"delimited": True}
        )
        if "buckets" not in saved:
            raise ValueError(
                f"the state in {self.work.path} has an older layout; use a new folder"
            )
        return (
            saved["salts"],
            saved["buckets"],
            TextFormat(saved.get("delimited", False)),
        )
