"""Decode keyed records (raw key, JSON value) into the rows of a declared table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.evaluation import with_pushdown_barrier
from wakeline.functions.text import try_decode_utf8, with_json_members
from wakeline.functions.times import truncate_to_millis, parse_iso_millis
from wakeline.operators.changelog import ChangeLog
from wakeline.operators.constraints import OnViolation, enforce_constraint
from wakeline.sources.topics import LOG_ORDER, RECORD_COLUMNS

# Accepted schema_of_variant type prefixes for the JSON values of each column type.
_JSON_TYPES = {
    "string": ("STRING",),
    "boolean": ("BOOLEAN",),
    "bigint": ("BIGINT",),
    "double": ("BIGINT", "DECIMAL", "DOUBLE"),
    "timestamp_ntz": ("STRING",),
}


@dataclass(frozen=True)
class Field:
    """A column that is stored in the JSON value, under a path such as ``metadata.tableName``.

    A dotted ``column`` is a field of a struct column.
    """

    column: str
    path: str
    type: str = "string"

    def __post_init__(self):
        if self.type not in _JSON_TYPES:
            raise ValueError(
                f"{self.column}: the type must be one of {', '.join(_JSON_TYPES)}"
            )

    def read(self) -> Column:
        if self.type == "timestamp_ntz":
            return parse_iso_millis(
                F.try_variant_get(_value_column_name(self.path), "$", "string")
            )
        return F.try_variant_get(_value_column_name(self.path), "$", self.type)


@dataclass(frozen=True)
class TopicTable:
    """A topic-backed table: the record key is the primary key, and a null value is a tombstone.

    ``log_time`` names a column populated with the record's log timestamp. A ``strict`` table
    requires every field to be present (nulls are allowed) and the key to be repeated in the value.
    """

    name: str
    topic: str
    key: str
    fields: tuple[Field, ...]
    log_time: str | None = None
    strict: bool = True

    @property
    def columns(self) -> list[str]:
        """The top-level columns stored in the record value."""
        return list(
            dict.fromkeys(field.column.partition(".")[0] for field in self.fields)
        )

    @property
    def objects(self) -> list[str]:
        """The paths of the nested JSON objects that contain fields."""
        parts = [field.path.split(".") for field in self.fields]
        return sorted(
            {".".join(path[:end]) for path in parts for end in range(1, len(path))}
        )


def build_nested_struct(values: dict[str, Column]) -> Column:
    """Build a nested struct from columns keyed by dotted path."""
    members = []
    for name in dict.fromkeys(path.partition(".")[0] for path in values):
        prefix = f"{name}."
        nested = {
            p.removeprefix(prefix): v for p, v in values.items() if p.startswith(prefix)
        }
        members.append(
            (build_nested_struct(nested) if nested else values[name]).alias(name)
        )
    return F.struct(*members)


def _value_column_name(path: str) -> str:
    """Return the name of the variant column that holds a field's value."""
    return f"`_value:{path}`"


def _type_column_name(path: str) -> str:
    """Return the name of a field's JSON type column (null if missing, VOID if explicitly null)."""
    return f"`_type:{path}`"


def _with_values_and_types(
    records: DataFrame, tables: Sequence[TopicTable]
) -> DataFrame:
    leaf_paths = sorted({field.path for table in tables for field in table.fields})
    object_paths = sorted({path for table in tables for path in table.objects})

    def variant_expr(path: str) -> str:
        member, _, subpath = path.partition(".")
        member_expr = f"_json.`{member}`"
        return (
            f"try_variant_get({member_expr}, '$.{subpath}')" if subpath else member_expr
        )

    def object_type_expr(path: str) -> str:
        # Inferring an object's schema is expensive, and unnecessary if a nested field is present.
        child_path = next(leaf for leaf in leaf_paths if leaf.startswith(f"{path}."))
        return f"IF({_value_column_name(child_path)} IS NULL, schema_of_variant({variant_expr(path)}), 'OBJECT')"

    members = sorted({path.partition(".")[0] for path in leaf_paths})
    return (
        with_json_members(records, "_json", "record_value", members)
        .selectExpr(
            "*",
            *[
                f"{variant_expr(path)} AS {_value_column_name(path)}"
                for path in leaf_paths
            ],
        )
        .selectExpr(
            "*",
            *[
                f"schema_of_variant({_value_column_name(path)}) AS {_type_column_name(path)}"
                for path in leaf_paths
            ],
            *[
                f"{object_type_expr(path)} AS {_type_column_name(path)}"
                for path in object_paths
            ],
        )
    )


def _missing_field_conditions(table: TopicTable) -> dict[str, str]:
    """Map each required path to a SQL condition that is true when the path is missing."""
    required_paths = (
        [*table.objects, *(field.path for field in table.fields)]
        if table.strict
        else []
    )
    conditions = {}
    for path in sorted(required_paths):
        parent_path = path.rpartition(".")[0]
        parent_is_object = (
            f"{_type_column_name(parent_path)} LIKE 'OBJECT%'"
            if parent_path
            else "true"
        )
        conditions[path] = f"({_type_column_name(path)} IS NULL AND {parent_is_object})"
    return conditions


def _missing_fields(table: TopicTable) -> Column:
    path_exprs = [
        f"IF({is_missing}, '{path}', '')"
        for path, is_missing in _missing_field_conditions(table).items()
    ]
    missing_paths = f"array_remove(array({', '.join(path_exprs)}), '')"
    return F.expr(f"IF(reason = 'missing_field', {missing_paths}, array())")


def _rejection_reason(table: TopicTable) -> Column:
    expected_types = {field.path: _JSON_TYPES[field.type] for field in table.fields}
    expected_types |= dict.fromkeys(table.objects, ("OBJECT",))
    type_mismatches = [
        " AND ".join(
            f"{_type_column_name(path)} NOT LIKE '{prefix}%'"
            for prefix in ("VOID", *prefixes)
        )
        for path, prefixes in expected_types.items()
    ]
    reason = (
        F.when(F.expr("key_text IS NULL"), "bad_key")
        .when(F.expr("record_value IS NULL"), None)
        .when(F.expr("_json IS NULL"), "bad_json")
        .when(
            F.expr(" OR ".join(_missing_field_conditions(table).values()) or "false"),
            "missing_field",
        )
        .when(F.expr(" OR ".join(type_mismatches)), "wrong_type")
    )
    for field in table.fields:
        if field.type == "timestamp_ntz":
            is_string = F.expr(f"{_type_column_name(field.path)} = 'STRING'")
            reason = reason.when(is_string & field.read().isNull(), "bad_timestamp")
        if field.column == table.key and table.strict:
            matches_key = field.read().cast("string").eqNullSafe(F.col("key_text"))
            reason = reason.when(~matches_key, "id_mismatch")
    return reason


def _build_row_struct(table: TopicTable) -> Column:
    values = {field.column: field.read() for field in table.fields}
    values[table.key] = F.col("key_text")
    if table.log_time:
        values[table.log_time] = truncate_to_millis("log_ts")
    return F.when(
        F.expr("reason IS NULL AND record_value IS NOT NULL"),
        build_nested_struct(values),
    )


def decode(records: DataFrame, *tables: TopicTable) -> DataFrame:
    """Validate and parse batch or streaming keyed records in a single pass.

    Adds ``key_text``, ``reason`` (null for valid records), ``missing_fields``, and one struct
    column named after each table (null for tombstones and malformed records). With multiple
    tables, records are routed by topic.
    """

    def build_per_table(build_column: Callable[[TopicTable], Column]) -> list[Column]:
        if len(tables) == 1:
            return [build_column(tables[0])]
        return [
            F.when(records["topic"] == table.topic, build_column(table))
            for table in tables
        ]

    if len(tables) > 1:
        records = records.where(
            records["topic"].isin([table.topic for table in tables])
        )
    checked_df = (
        _with_values_and_types(records, tables)
        .withColumn("key_text", try_decode_utf8("record_key"))
        .withColumn(
            "reason",
            with_pushdown_barrier(F.coalesce(*build_per_table(_rejection_reason))),
        )
        .withColumn("missing_fields", F.coalesce(*build_per_table(_missing_fields)))
    )
    row_structs = [
        row.alias(table.name)
        for table, row in zip(tables, build_per_table(_build_row_struct))
    ]
    return checked_df.select(
        *records.columns, "key_text", "reason", "missing_fields", *row_structs
    )


def mask_valid_record_bytes(decoded_df: DataFrame) -> DataFrame:
    """Null out the raw bytes of valid records, since only quarantined records need them."""
    raw_columns = ("record_key", "record_value")
    return decoded_df.withColumns(
        {name: F.expr(f"IF(reason IS NULL, NULL, {name})") for name in raw_columns}
    )


def get_malformed_records(decoded_df: DataFrame) -> DataFrame:
    """Return the distinct malformed records with their raw bytes and rejection reason."""
    malformed_df = decoded_df.where("reason IS NOT NULL")
    return malformed_df.select(*RECORD_COLUMNS, "reason", "missing_fields").distinct()


def validate_records(
    decoded_df: DataFrame,
    on_bad_record: OnViolation = OnViolation.ERROR,
    quarantine: Callable[[DataFrame], object] | None = None,
) -> DataFrame:
    """Return the valid records. By default, fail on a malformed record and report the reason."""
    error_message = F.expr(
        "format_string('record %s/%d at offset %d is not well-formed: %s %s',"
        " topic, partition_no, log_offset, reason, array_join(missing_fields, ', '))"
    )
    quarantine_handler = quarantine and (
        lambda invalid_df: quarantine(get_malformed_records(invalid_df))
    )
    return enforce_constraint(
        decoded_df, "reason IS NULL", error_message, on_bad_record, quarantine_handler
    )


def to_change_log(
    valid_df: DataFrame,
    table: TopicTable,
    order: Sequence[str] = LOG_ORDER,
    extra_columns: Sequence[str] = (),
) -> ChangeLog:
    """Convert valid records to a change log. All records must come from the table's topic."""
    records = valid_df.selectExpr(
        f"key_text AS `{table.key}`",
        f"struct({', '.join(order)}) AS position",
        f"`{table.name}` AS row",
        *extra_columns,
    )
    return ChangeLog(records, (table.key,))


def to_change_table(valid_df: DataFrame, table: TopicTable) -> DataFrame:
    """Flatten valid records and add a delete flag. All records must come from the table's topic."""
    value_columns = [
        f"`{table.name}`.`{f.column}`" for f in table.fields if f.column != table.key
    ]
    return valid_df.select(
        "partition_no",
        "log_offset",
        F.expr(f"key_text AS `{table.key}`"),
        *value_columns,
        *(
            [truncate_to_millis("log_ts").alias(table.log_time)]
            if table.log_time
            else []
        ),
        F.expr(f"`{table.name}` IS NULL AS is_delete"),
    )
