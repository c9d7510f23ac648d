"""Row constraints enforced before writing, and policies for handling violations."""

from collections.abc import Callable, Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.operators.changelog import ChangeLog


class OnViolation(StrEnum):
    ERROR = "error"
    DROP = "drop"
    QUARANTINE = "quarantine"


def enforce_constraint(
    df: DataFrame,
    condition: str,
    error_message: Column,
    mode: OnViolation = OnViolation.ERROR,
    quarantine: Callable[[DataFrame], object] | None = None,
) -> DataFrame:
    """Return the rows that satisfy ``condition``, a SQL predicate that must never be null.

    In error mode, the first invalid row fails the downstream query with ``error_message``, so
    validation needs no extra pass. In quarantine mode, invalid rows are passed to ``quarantine``
    immediately.
    """
    mode = OnViolation(mode)
    if mode is OnViolation.ERROR:
        return df.where(F.assert_true(F.expr(condition), error_message).isNull())
    if mode is OnViolation.QUARANTINE:
        if quarantine is None:
            raise ValueError("quarantine mode needs somewhere to put the refused rows")
        quarantine(df.where(f"NOT ({condition})"))
    return df.where(condition)


def not_null(
    df: DataFrame, columns: Sequence[str], mode: OnViolation = OnViolation.ERROR
) -> DataFrame:
    """Enforce a sink's NOT NULL constraints. The error reports the first null column."""
    if not columns:
        return df
    condition = " AND ".join(f"`{name}` IS NOT NULL" for name in columns)
    first_null_col = F.coalesce(*[F.when(df[name].isNull(), name) for name in columns])
    return enforce_constraint(
        df,
        condition,
        F.concat(F.lit("null in the NOT NULL column "), first_null_col),
        mode,
    )


def mark_appendable(log: ChangeLog) -> DataFrame:
    """Flag every record after a key's first insert as ``refused`` for an append-only stream.

    Deletes before a key's first insert are no-ops and are dropped.
    """
    key_order = log.key_order()
    records = log.records.distinct()
    is_upsert = "CAST(row IS NOT NULL AS INT)"
    running_counts = key_order.with_running_sums(
        records, {"_rows": F.expr(is_upsert)}
    ).where("_rows > 0")
    return running_counts.withColumn("refused", F.expr(f"_rows > {is_upsert}")).drop(
        "_rows"
    )


def append_only(
    marked_records: DataFrame,
    mode: OnViolation = OnViolation.ERROR,
    quarantine: Callable[[DataFrame], object] | None = None,
) -> DataFrame:
    """Encode the result of ``mark_appendable`` as a stream of +I messages."""
    error_message = F.expr(
        "concat('an append-only stream cannot express the ', IF(row IS NULL, 'delete', 'update'),"
        " ' at position ', CAST(position AS STRING))"
    )
    valid_records = enforce_constraint(
        marked_records, "NOT refused", error_message, mode, quarantine
    )
    return valid_records.selectExpr("position", "'+I' AS kind", "row.*")
