"""Change data capture (CDC) representations: upsert logs and before/after change events."""

import math
from collections.abc import Iterable, Sequence, Set
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.operators.ordering import KeyOrder, get_latest_per_key
from wakeline.settings import MIN_ROWS_PER_SPLIT
from wakeline.storage import materialize_if_large

# Change message kinds: +I (insert), -U (update before), +U (update after) and -D (delete).
IS_ADDITION = "kind IN ('+I', '+U')"
IS_REMOVAL = "kind IN ('-U', '-D')"

# Names of the metadata columns that operators add alongside row and key columns, respectively.
_RESERVED_ROW_COLUMNS = frozenset({"position", "row", "kind", "valid_from", "valid_to"})
_RESERVED_KEY_COLUMNS = _RESERVED_ROW_COLUMNS | {"before", "after", "until"}


def reject_reserved_columns(
    columns: Iterable[str], reserved: Set[str] = _RESERVED_ROW_COLUMNS
) -> None:
    """Raise ``ValueError`` if a column would be shadowed by an operator's metadata column."""
    if conflicts := [name for name in columns if name.lower() in reserved]:
        raise ValueError(
            f"rename the columns {conflicts} with AS; these names are reserved"
        )


@dataclass(frozen=True)
class ChangeLog:
    """An upsert log in which each record is either the full new row for a key or a tombstone.

    ``records`` has the key columns, ``position`` (any orderable type; the highest is the latest) and
    ``row``, a struct of key and payload that is null for a delete. Records with the same key and
    position are duplicates and count once. Physical row order is ignored.

    ``most_per_key`` is an upper bound on the number of records per key, if known. It lets operators
    skip hot key detection.
    """

    records: DataFrame
    key: tuple[str, ...]
    most_per_key: float = math.inf

    @classmethod
    def of(
        cls,
        table: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        payload: Sequence[str],
        is_delete: str = "false",
        carry: Sequence[str] = (),
    ) -> "ChangeLog":
        """Build a change log from a DataFrame.

        ``payload`` and ``is_delete`` are SQL expressions. Multiple ``order`` columns produce a struct
        position. ``carry`` lists passthrough columns to keep outside the ``row`` struct.
        """
        if not key or not order:
            raise ValueError("a change log needs key columns and order columns")
        reject_reserved_columns(key, _RESERVED_KEY_COLUMNS)
        position_expr = order[0] if len(order) == 1 else f"struct({', '.join(order)})"
        row_expr = f"IF({is_delete}, NULL, struct({', '.join([*key, *payload])}))"
        records = table.selectExpr(
            *key, f"{position_expr} AS position", f"{row_expr} AS row", *carry
        )
        reject_reserved_columns(records.schema["row"].dataType.names)
        return cls(records, tuple(key))

    def where(self, condition: str | Column) -> "ChangeLog":
        """Return the change log of the table filtered by ``condition``.

        Non-matching records become tombstones instead of being dropped, because they must retract
        the key's previous row if it matched.
        """
        predicate = F.expr(condition) if isinstance(condition, str) else condition
        return self._rewritten(F.when(predicate, F.expr("row")))

    def select(self, *payload: str) -> "ChangeLog":
        """Project each row to its key columns and the given SQL expressions."""
        columns = ", ".join([*self.key, *payload])
        return self._rewritten(F.expr(f"IF(row IS NULL, NULL, struct({columns}))"))

    def _rewritten(self, row_expr: Column) -> "ChangeLog":
        passthrough_columns = [name for name in self.records.columns if name != "row"]
        fields = [
            name
            for name in self.records.schema["row"].dataType.names
            if name not in passthrough_columns
        ]
        flattened = self.records.selectExpr("*", *[f"row.`{name}`" for name in fields])
        records = flattened.select(*passthrough_columns, row_expr.alias("row"))
        reject_reserved_columns(records.schema["row"].dataType.names)
        return replace(self, records=records)

    def part(self, condition: str | Column) -> "ChangeLog":
        """Filter the log records by a condition, usually on ``position``."""
        return replace(self, records=self.records.where(condition))

    def compacted(self) -> "ChangeLog":
        """Return the latest record for each key, including tombstones."""
        return ChangeLog(
            get_latest_per_key(self.records, self.key, "position"), self.key, 1
        )

    def coarsened(self, step_expr: str) -> "ChangeLog":
        """Downsample to the latest record per key and step, using the step as the new position.

        ``step_expr`` is a SQL expression that must be non-decreasing in ``position``.
        """
        with_step = self.records.withColumn("_step", F.expr(step_expr))
        latest = get_latest_per_key(with_step, [*self.key, "_step"], "position")
        return replace(
            self, records=latest.withColumn("position", latest["_step"]).drop("_step")
        )

    def settled(self) -> "ChangeLog":
        """Materialize a large derived log so repeated reads, such as hot key detection, are cheap."""
        return replace(self, records=materialize_if_large(self.records))

    def current(self) -> DataFrame:
        """Return the current snapshot: each live row with the position of its latest write."""
        return (
            self.compacted()
            .records.where("row IS NOT NULL")
            .select("position", "row.*")
        )

    def key_order(self) -> KeyOrder:
        if self.most_per_key <= MIN_ROWS_PER_SPLIT.of(self.records.sparkSession):
            return KeyOrder(self.key, "position")
        return KeyOrder.measure(self.records, self.key, "position")

    def transitions(
        self, until: bool = False, order: KeyOrder | None = None
    ) -> DataFrame:
        """Return every record with its ``before`` and ``after`` row images, including no-ops.

        If ``until`` is set, add an ``until`` column with the position of the key's next record.
        """
        with_neighbours = (order or self.key_order()).with_neighbours(
            self.records, previous={"before": "row"}, next_at="until" if until else None
        )
        return with_neighbours.withColumnRenamed("row", "after")

    def changes(self) -> "Changes":
        """Convert the log to change events, deriving each before image from the previous record."""
        return Changes.of(self.transitions(), self.key)

    def effective_records(self) -> DataFrame:
        """Return transitions that change the row, with ``change_type`` and ``changed_columns``."""
        payload_columns = [
            name
            for name in self.records.schema["row"].dataType.names
            if name not in self.key
        ]
        diff_exprs = [
            f"IF(before.`{name}` <=> after.`{name}`, NULL, '{name}')"
            for name in payload_columns
        ]
        return (
            self.transitions()
            .where("before IS DISTINCT FROM after")
            .selectExpr(
                "*",
                "CASE WHEN before IS NULL THEN 'insert' WHEN after IS NULL THEN 'delete'"
                " ELSE 'update' END AS change_type",
                f"IF(change_type = 'update', array_compact(array({', '.join(diff_exprs)})), array())"
                " AS changed_columns",
            )
        )

    def versions(self) -> DataFrame:
        """Return each row version with its half-open position range ``[valid_from, valid_to)``."""
        intervals = self.key_order().with_neighbours(self.records, next_at="valid_to")
        return intervals.where("row IS NOT NULL").selectExpr(
            "position AS valid_from", "valid_to", "row.*"
        )


@dataclass(frozen=True)
class Changes:
    """Change events, each with a ``position`` and differing ``before`` and ``after`` structs.

    A null ``before`` is an insert and a null ``after`` a delete. ``key`` is the table's declared
    primary key, if it has one. Each encoding returns ``position``, ``kind`` and the row's columns.
    """

    frame: DataFrame
    key: tuple[str, ...] = ()

    @classmethod
    def of(cls, transitions: DataFrame, key: Sequence[str] = ()) -> "Changes":
        changed = transitions.where("before IS DISTINCT FROM after")
        return cls(changed.select("position", "before", "after"), tuple(key))

    def per_key(self) -> "Changes":
        """Merge changes into at most one per key and position, regardless of their source rows.

        A delete and an insert of the same key become an update, and an update that changes the key
        becomes a delete and an insert.
        """
        row_images = self.frame.selectExpr(
            "position", "stack(2, before, true, after, false) AS (row, is_old)"
        ).where("row IS NOT NULL")
        merged = row_images.groupBy(
            "position", F.struct(*[f"row.`{name}`" for name in self.key])
        ).agg(
            F.expr("first(row) FILTER (WHERE is_old) AS before"),
            F.expr("first(row) FILTER (WHERE NOT is_old) AS after"),
        )
        return Changes.of(merged, self.key)

    def retract(self) -> DataFrame:
        """Encode as a retract stream: updates emit -U (old row) and +U (new row). No key is needed."""
        return self._messages(
            "explode(CASE WHEN before IS NULL THEN array('+I') WHEN after IS NULL THEN array('-D')"
            " ELSE array('-U', '+U') END)"
        )

    def upsert(self) -> DataFrame:
        """Encode as an upsert stream: updates emit one +U, applied downstream by the declared key."""
        if not self.key:
            raise ValueError("the upsert encoding needs a declared output key")
        return self._messages(
            "CASE WHEN before IS NULL THEN '+I' WHEN after IS NULL THEN '-D' ELSE '+U' END"
        )

    def _messages(self, kind_expr: str) -> DataFrame:
        return (
            self.frame.selectExpr("*", f"{kind_expr} AS kind")
            .selectExpr("position", "kind", f"IF({IS_ADDITION}, after, before) AS row")
            .selectExpr("position", "kind", "row.*")
        )

    def as_log(self, key: Sequence[str] | None = None) -> ChangeLog:
        """Convert the changes to an upsert log for use by downstream operators."""
        key = tuple(key or self.key)
        if not key:
            raise ValueError("an upsert log needs a declared output key")
        key_exprs = [f"coalesce(after, before).`{name}` AS `{name}`" for name in key]
        return ChangeLog(
            self.frame.selectExpr(*key_exprs, "position", "after AS row"), key
        )


def compact_through(
    table: DataFrame, key: Sequence[str], order: str, cutoff: int | None
) -> DataFrame:
    """Keep the latest record per key up to and including ``cutoff``, and deduplicate later records."""
    tail_position = F.expr(
        order if cutoff is None else f"IF({order} > {cutoff}, {order}, NULL)"
    )
    return get_latest_per_key(
        table.withColumn("_tail", tail_position), [*key, "_tail"], order
    ).drop("_tail")
