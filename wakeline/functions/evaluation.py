"""Control where an expression is evaluated in the query plan."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown so downstream filters read the value instead of recomputing it.

    Spark pushes a filter down by inlining the expressions that define its columns. This hurts
    performance when they are expensive, or when the filter would run before a cheaper join
    condition. Filters on the output of a generator are not pushed down.
    """
    return F.explode(F.array(value))
