"""Split a changelog into epochs at chosen positions, such as savepoints or batch boundaries."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from wakeline.functions.search import with_count_below
from wakeline.operators.changelog import ChangeLog
from wakeline.operators.ordering import KeyOrder, with_row_numbers
from wakeline.settings import MAX_INLINE_CUTS
from wakeline.storage import materialize, materialize_if_large


@dataclass(frozen=True)
class Epochs:
    """Ranges of integer positions. Epoch n ends at boundary n (zero-based), inclusive.

    Positions after the last boundary belong to a trailing epoch, numbered ``count``. ``cuts`` holds
    the boundaries as a list when there are few enough to inline, and as a DataFrame otherwise.
    """

    cuts: list[int] | DataFrame
    count: int
    last_cut: int | None

    @classmethod
    def at(cls, table: DataFrame, column: str) -> "Epochs":
        """Create epochs using the distinct values of a column as boundaries."""
        boundaries = materialize_if_large(
            table.selectExpr(f"bigint({column}) AS cut").distinct()
        )
        limit = MAX_INLINE_CUTS.of(table.sparkSession)
        values = sorted(boundary for (boundary,) in boundaries.take(limit + 1))
        if len(values) <= limit:
            return cls(values, len(values), max(values, default=None))
        return cls(boundaries, *boundaries.selectExpr("count(*)", "max(cut)").first())

    @classmethod
    def every(
        cls, batch_size: int, first_log: ChangeLog, *other_logs: ChangeLog
    ) -> "Epochs":
        """Create epochs of ``batch_size`` distinct positions across all the given logs."""
        if batch_size < 1:
            raise ValueError("a batch holds at least one position")
        positions = first_log.records.select("position")
        for log in other_logs:
            positions = positions.union(log.records.select("position"))
        numbered = with_row_numbers(positions, "number", ["position"], distinct=True)
        return cls.at(numbered.where(f"number % {batch_size} = 0"), "position")

    def label(self, df: DataFrame, position_col: str = "position") -> DataFrame:
        """Add an ``epoch`` column based on each row's position."""
        if isinstance(self.cuts, list):
            boundaries = [str(boundary) for boundary in self.cuts]
            labelled = with_count_below(
                df, "epoch", position_col, boundaries, LongType()
            )
            return labelled.withColumn("epoch", F.expr("bigint(epoch)"))
        data_rows = df.selectExpr(
            "*", f"struct(bigint({position_col}) AS at, 0 AS cut) AS _place"
        )
        boundary_rows = self.cuts.selectExpr("struct(cut AS at, 1 AS cut) AS _place")
        combined = data_rows.unionByName(boundary_rows, allowMissingColumns=True)
        key_order = KeyOrder.measure(combined, [], "_place")
        running_counts = key_order.with_running_sums(
            combined, {"epoch": F.expr("_place.cut")}
        )
        return materialize(running_counts.where("_place.cut = 0").drop("_place"))

    def coarsen(self, log: ChangeLog) -> ChangeLog:
        """Replace positions with epochs, hiding changes that are reverted within an epoch."""
        labelled = replace(log, records=self.label(log.records))
        return ChangeLog(
            labelled.coarsened("epoch").records.drop("epoch"), log.key, self.count + 1
        )

    def closed_part(self, log: ChangeLog) -> ChangeLog:
        """Return the records up to and including the last epoch boundary."""
        return log.part(f"position <= {self.last_cut}" if self.count else "false")

    def snapshots(self, log: ChangeLog) -> ChangeLog:
        """Return each key's latest record, including deletes, as of the end of every ``epoch``."""
        # Coarsening leaves at most one record per key and epoch, so no skew handling is needed.
        next_position = F.lead("position", 1, self.count).over(
            Window.partitionBy(*log.key).orderBy("position")
        )
        versions = self.coarsen(self.closed_part(log)).records.withColumn(
            "_end", next_position
        )
        exploded = versions.selectExpr(
            "*", "explode(sequence(position, _end - 1)) AS epoch"
        )
        return replace(log, records=exploded.drop("_end"))
