"""Composite IDs for joined rows, and scalar UDF registration for SQL."""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

ID_SEPARATOR = ":"


def composite_id(parent_id: str, child_id: str) -> Column:
    """Concatenate two ID columns as ``parent:child``, returning null if either is null."""
    return F.concat(parent_id, F.lit(ID_SEPARATOR), child_id)


def make_composite_id_udf(
    separator: str = ID_SEPARATOR,
) -> Callable[[pa.Array, pa.Array], pa.Array]:
    """Build a Python UDF version of ``composite_id`` that renders null parts as ``"null"``."""

    def concat_ids(parent_ids: pa.Array, child_ids: pa.Array) -> pa.Array:
        separator_scalar = pa.scalar(separator, parent_ids.type)
        return pc.binary_join_element_wise(
            parent_ids,
            child_ids,
            separator_scalar,
            null_handling="replace",
            null_replacement="null",
        )

    return concat_ids


def register_scalar_function(
    spark: SparkSession, name: str, function: Callable[..., pa.Array], returns: str
) -> None:
    """Register a Python function over Arrow arrays as the SQL UDF ``name`` in this session."""
    spark.udf.register(name, F.arrow_udf(function, returns))
