"""Stateful changelog operators for streaming DataFrames.

Each operator uses ``transformWithState``, so the cost of a micro-batch scales with the number of
keys it touches, regardless of total state size. Records are ordered per key within a micro-batch.
A late record is ignored if an earlier micro-batch contained a higher position for its key.
Keys are hashed into buckets. Neither the ``buckets`` count nor the ``text`` format may change
during the lifetime of a query.
"""

import math
from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor
from pyspark.sql.types import DataType, StructField, StructType

from wakeline.functions.encoding import to_sortable_hex
from wakeline.functions.fields import TextFormat
from wakeline.operators.changelog import ChangeLog
from wakeline.operators.expiry import CLOCK_COLUMN
from wakeline.settings import STATE_BUCKETS
from wakeline.streaming.bundles import BUNDLE_SCHEMA, bundle
from wakeline.streaming.processors import (
    JOIN_GROUP_CHANGE_FIELDS,
    JOIN_STEP_FIELDS,
    RECORD_FIELDS,
    TRANSITION_FIELDS,
    LatestRecordProcessor,
    ParentChildJoinProcessor,
    DistinctValuesProcessor,
)

# A one-character prefix on each serialized key identifies its side of the join.
_CHILD, _PARENT = "c", "p"
_SWEEPS_PER_RETENTION = 16


def transitions(
    log: ChangeLog,
    buckets: int = STATE_BUCKETS.default,
    text: TextFormat = TextFormat(delimited=False),
) -> DataFrame:
    """Return ``position``, ``before`` and ``after`` for each record that changes its key's row."""
    transitions_df = _latest(
        _serialize_log(log, "", "position", F.lit(None), timedelta(0), text), buckets
    )
    position_type, row_type = (
        log.records.schema[name].dataType for name in ("position", "row")
    )
    column_types = {"position": position_type, "before": row_type, "after": row_type}
    return text.read(transitions_df.select(*column_types), column_types)


def pair_steps(
    child: ChangeLog,
    parent: ChangeLog,
    foreign_key: Sequence[str],
    salts: int,
    step: str = "position",
    retention: timedelta = timedelta(0),
    buckets: int = STATE_BUCKETS.default,
    text: TextFormat = TextFormat(delimited=False),
) -> DataFrame:
    """Return the ``position`` and both sides' before and after images for each join step.

    This is the streaming counterpart of ``operators.join.compute_join_steps``. The first stage
    looks up each record's previous row by primary key. The second joins the two sides on the
    foreign key. To mitigate skew from hot parent keys, it distributes each parent's children
    across ``salts`` groups and replicates the parent to each group.

    ``step`` is a SQL expression over the records that must be non-decreasing with position. Only
    the net change per step is emitted, with the step as its position; null steps emit nothing. If
    ``retention`` is set, a row's state is evicted once ``clock`` has advanced by that duration.
    """
    key_types = [parent.records.schema[name].dataType for name in parent.key]
    fk_columns = [
        F.col("row")[name].cast(dtype)
        for name, dtype in zip(foreign_key, key_types, strict=True)
    ]
    has_foreign_key = F.expr(
        " AND ".join(f"row.`{name}` IS NOT NULL" for name in foreign_key)
    )
    join_key = F.when(has_foreign_key, _serialize_key(fk_columns, key_types, text))
    child_df = _serialize_log(child, _CHILD, step, join_key, retention, text)
    parent_df = _serialize_log(parent, _PARENT, step, F.lit(None), retention, text)
    transitions_df = _latest(child_df.union(parent_df), buckets, retention)

    def build_change_sql(
        group_key: str,
        child_key: str = "key",
        before: str = "before",
        after: str = "after",
    ) -> str:
        return f"struct({group_key} AS family, {child_key} AS child, {before} AS before, {after} AS after)"

    old_salted_key, new_salted_key = (
        f"nullif({ref}, '') || pmod(hash(key), {salts})"
        for ref in ("old_ref", "new_ref")
    )
    routing_sql = f"""CASE
        WHEN startswith(key, '{_PARENT}')
        THEN array({", ".join(build_change_sql(f"substr(key, 2) || {salt}", "''") for salt in range(salts))})
        WHEN old_ref = new_ref THEN array({build_change_sql(new_salted_key)})
        ELSE array({build_change_sql(old_salted_key, after="''")}, {build_change_sql(new_salted_key, before="''")})
        END"""
    routed_df = transitions_df.selectExpr(
        "step", "position", f"inline({routing_sql})"
    ).dropna(subset="family")
    steps_df = _apply_stateful_processor(
        _bundle_rows(routed_df, JOIN_GROUP_CHANGE_FIELDS, buckets),
        ParentChildJoinProcessor(),
        JOIN_STEP_FIELDS,
    )

    column_types = {"position": child.records.selectExpr(step).schema[0].dataType}
    row_exprs = []
    for side, log in (("child", child), ("parent", parent)):
        before_col = f"{side}_before"
        after_col = f"{side}_after"
        column_types |= dict.fromkeys(
            (before_col, after_col), log.records.schema["row"].dataType
        )
        steps_df = steps_df.withColumn(f"{side}_stays", F.isnull(after_col))
        row_exprs += [
            before_col,
            f"IF({side}_stays, {before_col}, {after_col}) AS {after_col}",
        ]
    return text.read(steps_df, column_types).selectExpr("position", *row_exprs)


def track_distinct_values(
    df: DataFrame, key: str, value: str, number: str
) -> DataFrame:
    """Emit the cumulative distinct ``values`` and maximum number (``last``) for each updated key.

    Keys and values are strings. Values are sorted by their minimum ``number``, so the result does
    not depend on arrival order.
    """
    input_df = df.selectExpr(
        f"{key} AS key", f"{value} AS value", f"{number} AS number"
    )
    schema = "key STRING, values ARRAY<STRING>, last BIGINT"
    return input_df.groupBy("key").transformWithState(
        DistinctValuesProcessor(), schema, "Append", "None"
    )


def _serialize_key(
    key_columns: Sequence[Column], key_types: Sequence[DataType], text: TextFormat
) -> Column:
    key = F.struct(*(column.alias(str(i)) for i, column in enumerate(key_columns)))
    return text.write(
        key,
        StructType([StructField(str(i), dtype) for i, dtype in enumerate(key_types)]),
    )


def _serialize_log(
    log: ChangeLog,
    key_prefix: str,
    step: str,
    join_key: Column,
    retention: timedelta,
    text: TextFormat,
) -> DataFrame:
    records_df = log.records.withColumn("_step", F.expr(step))
    column_types = {field.name: field.dataType for field in records_df.schema}
    key_types = [field.dataType for field in records_df.select(*log.key).schema]
    key = _serialize_key([records_df[name] for name in log.key], key_types, text)
    return records_df.select(
        F.concat(F.lit(key_prefix), key).alias("key"),
        to_sortable_hex("position", column_types["position"]).alias("order"),
        to_sortable_hex("_step", column_types["_step"]).alias("step"),
        text.write(F.col("_step"), column_types["_step"]).alias("position"),
        text.write(F.col("row"), column_types["row"]).alias("row"),
        join_key.cast("string").alias("ref"),
        *([F.timestamp_micros(CLOCK_COLUMN).alias("written")] if retention else []),
    ).fillna("")


def _latest(
    records_df: DataFrame, buckets: int, retention: timedelta = timedelta(0)
) -> DataFrame:
    if not retention:
        non_expiring_df = records_df.withColumn("expiry", F.lit(0))
        return _apply_stateful_processor(
            _bundle_rows(non_expiring_df, RECORD_FIELDS, buckets),
            LatestRecordProcessor(),
            TRANSITION_FIELDS,
        )
    retention_ms = math.ceil(retention / timedelta(milliseconds=1))
    expiring_df = records_df.withColumn("expiry", F.unix_millis("written") + 1)
    # Spark drops a bundle only if all its records are late; the processor drops other late records.
    lines_df = expiring_df.select("written", *_to_bucketed_line(RECORD_FIELDS, buckets))
    bundled_df = lines_df.mapInArrow(
        partial(bundle, latest="written"), f"{BUNDLE_SCHEMA}, written TIMESTAMP"
    )
    watermarked_df = bundled_df.withWatermark("written", f"{retention_ms} milliseconds")
    processor = LatestRecordProcessor(
        sweep_millis=math.ceil(retention_ms / _SWEEPS_PER_RETENTION)
    )
    return _apply_stateful_processor(
        watermarked_df, processor, TRANSITION_FIELDS, "EventTime"
    )


def _to_bucketed_line(columns: Sequence[str], buckets: int) -> list[Column]:
    """Return the first column's hash bucket and a tab-delimited line. Columns must be non-null."""
    bucket = F.pmod(F.xxhash64(columns[0]), F.lit(buckets))
    return [bucket.alias("bucket"), F.concat_ws("\t", *columns).alias("lines")]


def _bundle_rows(df: DataFrame, columns: Sequence[str], buckets: int) -> DataFrame:
    return df.select(*_to_bucketed_line(columns, buckets)).mapInArrow(
        bundle, BUNDLE_SCHEMA
    )


def _apply_stateful_processor(
    bundled_df: DataFrame,
    processor: StatefulProcessor,
    output_columns: Sequence[str],
    time_mode: str = "None",
) -> DataFrame:
    grouped = bundled_df.groupBy("bucket")
    schema = ", ".join(f"`{name}` STRING" for name in output_columns)
    return grouped.transformWithStateInPandas(processor, schema, "Append", time_mode)
