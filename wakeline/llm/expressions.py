"""Column expressions for the operators that run without Python workers."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_TOTALS_PER_GROUP = 256


def literal_integers(values: Iterable[int]) -> Column:
    """Build an array literal, sent to the JVM as one string to avoid a call per element."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def array_indices(values: Column) -> Column:
    """Return the zero-based index of each element of an array."""
    return F.transform(values, lambda _, index: index)


def running_totals(numbers: Column) -> Column:
    """Return the cumulative sums of an array column, with a leading 0.

    Appending to an array copies it, so the sums are accumulated in small groups to avoid
    quadratic cost on very long arrays.
    """

    def get_last(values: Column) -> Column:
        return F.element_at(values, -1)

    def append_group_totals(groups: Column, group_index: Column) -> Column:
        totals = F.aggregate(
            F.slice(numbers, group_index * _TOTALS_PER_GROUP + 1, _TOTALS_PER_GROUP),
            F.array(get_last(get_last(groups))),
            lambda acc, x: F.array_append(acc, get_last(acc) + x),
            lambda acc: F.slice(acc, 2, _TOTALS_PER_GROUP),
        )
        return F.array_append(groups, totals)

    group_indices = F.sequence(
        F.lit(0), (F.size(numbers) / _TOTALS_PER_GROUP).cast("int")
    )
    return F.flatten(
        F.aggregate(group_indices, F.expr("array(array(0L))"), append_group_totals)
    )
