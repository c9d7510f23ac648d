"""Strict UTF-8 and JSON parsing for binary columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spark accepts these two non-standard JSON extensions by default.
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def try_decode_utf8(column: str) -> Column:
    """Decode a binary column as UTF-8, returning null for invalid input."""
    return F.expr(f"try_validate_utf8(CAST({column} AS STRING))")


def with_json_members(
    df: DataFrame, output_col: str, input_col: str, field_names: Sequence[str]
) -> DataFrame:
    """Parse the given fields of a JSON object in a binary column into a struct of variants.

    A missing field is SQL null, while an explicit JSON null is a variant null. The struct is
    null unless the input is valid UTF-8 containing exactly one standard JSON object.

    Spark stops parsing after the first JSON value and ignores trailing content. To detect it,
    the input is wrapped in an array that ends with its own checksum. The checksum appears in
    the second element only if the input was a single complete value.
    """
    checksum = f"CAST(xxhash64({input_col}) AS STRING)"
    suffix = F.expr(f"""',{{"_seal":' || {checksum} || '}}]}}'""")
    wrapped = F.concat(F.lit('{"pair":['), try_decode_utf8(input_col), suffix)
    fields_ddl = ", ".join(f"`{name}`: VARIANT" for name in field_names)
    schema = f"pair ARRAY<STRUCT<{fields_ddl}, _seal: STRING>>, damage STRING"
    parsed = F.from_json(
        wrapped, schema, _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "damage"}
    )
    is_valid = (
        f"{output_col}.damage IS NULL AND get({output_col}.pair, 1)._seal = {checksum}"
    )
    unwrapped = F.expr(f"IF({is_valid}, get({output_col}.pair, 0), NULL)")
    return df.withColumn(output_col, parsed).withColumn(output_col, unwrapped)
