"""Heavy hitters: values that account for a large share of a table's rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_frequent_values(
    table: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Find each column's non-null values that occur in about ``min_support`` of the rows or more.

    The first pass finds candidates with a fixed number of counters per column and has no false
    negatives. The second pass counts only those candidates, at most 2 / ``min_support`` per column.
    """
    candidates = table.freqItems(list(columns), support=min_support / 2).first()
    candidate_exprs = [
        F.when(
            table[name].isin([v for v in values if v is not None]),
            table[name].cast("string"),
        )
        for name, values in zip(columns, candidates)
    ]
    min_count = table.select(F.expr(f"count(*) * {min_support}BD")).scalar()
    return (
        table.select([expr.alias(name) for name, expr in zip(columns, candidate_exprs)])
        .unpivot([], list(columns), "key_column", "key_value")
        .where("key_value IS NOT NULL")
        .groupBy("key_column", "key_value")
        .agg(F.expr("count(*) AS est_rows"))
        .where(F.col("est_rows") >= min_count)
    )
