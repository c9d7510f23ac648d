"""Type-agnostic string encoding, for code that only compares values and passes them through."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from wakeline.functions.times import epoch_micros

# By default, Spark truncates timestamps to milliseconds when writing JSON.
JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_INTEGER_CONVERTERS = {
    IntegralType: F.col,
    DateType: F.unix_date,
    TimestampType: F.unix_micros,
    TimestampNTZType: epoch_micros,
}


def to_text(value: Column) -> Column:
    """Serialize a value to JSON, preserving nulls. Equal values produce equal strings."""
    return F.when(
        value.isNotNull(), F.to_json(F.struct(value.alias("v")), JSON_TIMESTAMP_OPTIONS)
    )


def json_wrapper_schema(data_type: DataType) -> StructType:
    """Return the schema for parsing ``to_text`` output, which wraps the value in field ``v``."""
    return StructType().add("v", data_type)


def from_text(column: str, data_type: DataType) -> Column:
    """Deserialize a column encoded by ``to_text``, keeping the column name."""
    return F.from_json(
        column, json_wrapper_schema(data_type), JSON_TIMESTAMP_OPTIONS
    ).v.alias(column)


def to_sortable_hex(column: str, data_type: DataType) -> Column:
    """Encode a column as a hex string that preserves its sort order, nulls first."""
    if isinstance(data_type, StructType):
        return F.concat(
            *(
                to_sortable_hex(f"{column}.`{field.name}`", field.dataType)
                for field in data_type
            )
        )
    if isinstance(data_type, StringType | BinaryType):
        return F.concat_ws("", F.hex(column), F.lit("."))
    for type_class, to_integer in _INTEGER_CONVERTERS.items():
        if isinstance(data_type, type_class):
            unsigned = to_integer(column).cast("bigint").bitwiseXOR(-(1 << 63))
            return F.concat_ws("", F.lpad(F.hex(unsigned), 16, "0"), F.lit("."))
    raise TypeError(f"a stream cannot be ordered by {data_type.simpleString()}")
