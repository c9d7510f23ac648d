"""Delimited text encoding, which avoids the overhead of initializing a JSON parser.

A struct is flattened into its fields, followed by a presence marker that distinguishes it from
null. An empty field represents null. Types without a plain text representation are encoded as a
single JSON field. Encoded values never contain a tab or a line feed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
)

from wakeline.functions.encoding import (
    JSON_TIMESTAMP_OPTIONS,
    from_text,
    json_wrapper_schema,
    to_text,
)

_DELIMITER, _PRESENT = "\x1f", "="
_ESCAPES = {"%": "%p", "\t": "%t", "\n": "%n", _DELIMITER: "%d"}
_LOSSLESS_CAST_TYPES = BooleanType | IntegralType | TimestampNTZType


@dataclass(frozen=True)
class TextFormat:
    """Codec for delimited text or JSON. Equal values encode to equal, non-empty strings."""

    delimited: bool = True

    def write(self, value: Column, data_type: DataType) -> Column:
        """Encode a value as a string, preserving nulls."""
        if not self.delimited:
            return to_text(value)
        return F.when(
            value.isNotNull(), F.concat_ws(_DELIMITER, *_fields(value, data_type))
        )

    def read(self, df: DataFrame, column_types: dict[str, DataType]) -> DataFrame:
        """Decode the given columns encoded by ``write``. Empty strings decode to null."""
        df = df.withColumns(
            {name: _null_if_empty(F.col(name)) for name in column_types}
        )
        if not self.delimited:
            return df.withColumns(
                {
                    name: from_text(name, data_type)
                    for name, data_type in column_types.items()
                }
            )
        split_df = df.withColumns(
            {name: F.split(name, _DELIMITER) for name in column_types}
        )
        return split_df.withColumns(
            {
                name: _decode_value(map(F.col(name).getItem, count()), data_type)
                for name, data_type in column_types.items()
            }
        )


def _null_if_empty(text: Column) -> Column:
    return F.when(text != "", text)


def _fields(value: Column, data_type: DataType) -> Iterator[Column]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _fields(value[field.name], field.dataType)
        text = F.when(value.isNotNull(), _PRESENT)
    elif data_type == StringType():
        text = F.make_valid_utf8(value)
        for char, escaped in _ESCAPES.items():
            text = F.replace(text, F.lit(char), F.lit(escaped))
        text = F.concat(F.lit(_PRESENT), text)
    else:
        text = (
            value.cast("string")
            if isinstance(data_type, _LOSSLESS_CAST_TYPES)
            else to_text(value)
        )
    yield F.coalesce(text, F.lit(""))


def _decode_value(tokens: Iterator[Column], data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        decoded_fields = [
            _decode_value(tokens, field.dataType).alias(field.name)
            for field in data_type
        ]
        return F.when(next(tokens) != "", F.struct(*decoded_fields))
    text = _null_if_empty(next(tokens))
    if data_type == StringType():
        unescaped = text
        for char, escaped in reversed(_ESCAPES.items()):
            unescaped = F.replace(unescaped, F.lit(escaped), F.lit(char))
        text = F.when(text.contains("%"), unescaped).otherwise(text)
        return F.substr(text, F.lit(len(_PRESENT) + 1))
    if isinstance(data_type, _LOSSLESS_CAST_TYPES):
        return text.cast(data_type)
    return F.from_json(text, json_wrapper_schema(data_type), JSON_TIMESTAMP_OPTIONS).v
