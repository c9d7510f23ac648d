"""Binary search over a sorted list of constants."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from wakeline.functions.evaluation import with_pushdown_barrier


def with_count_below(
    df: DataFrame,
    output_col: str,
    input_col: str,
    sorted_values: Sequence[str],
    data_type: DataType,
) -> DataFrame:
    """Add a column counting the ``sorted_values`` (ascending, as JSON) less than ``input_col``.

    Each binary search step is a projection that computes one bit of the count. Unlike a loop in
    a higher-order function, this supports codegen, and the generated code stays small.
    """
    index = F.col(output_col)
    result_df = df.withColumn(output_col, F.lit(0))
    for bit in reversed(range(len(sorted_values).bit_length())):
        midpoints = sorted_values[(1 << bit) - 1 :: 2 << bit]
        midpoint = F.get(
            F.from_json(F.lit(f"[{','.join(midpoints)}]"), ArrayType(data_type)), index
        )
        is_above = F.when(F.col(input_col) > midpoint, 1).otherwise(0)
        result_df = result_df.withColumn(output_col, 2 * index + is_above)
    return result_df.withColumn(output_col, with_pushdown_barrier(index))
