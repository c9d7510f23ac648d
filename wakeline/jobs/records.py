"""Jobs that convert between raw keyed records and typed tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators.constraints import OnViolation
from wakeline.plans.catalog import (
    DIRECTORS,
    DIRECTORS_MOVIES,
    MOVIE_PUBLICATION,
    MOVIES,
    NOMINATED_MOVIES,
    OUTPUT_COLUMNS,
    read_feed,
)
from wakeline.sinks.keyed_table import KeyedTable
from wakeline.sinks.tables import BatchLog, replace_table
from wakeline.sinks.topics import describe_records, encode, stamped, write_dump
from wakeline.sources.records import (
    TopicTable,
    get_malformed_records,
    to_change_log,
    to_change_table,
    decode,
    validate_records,
    mask_valid_record_bytes,
)
from wakeline.sources.tables import read_table, stream_table
from wakeline.sources.topics import (
    LOG_ORDER,
    RECORD_COLUMNS,
    RECORD_ID_COLUMNS,
    filter_by_topics,
)
from wakeline.storage import Location, materialize, resolve_work_folder
from wakeline.streaming.mirror import mirror
from wakeline.streaming.runner import run_batches


def _decode_and_quarantine(
    records: DataFrame, job_dir: Location, *tables: TopicTable
) -> DataFrame:
    """Decode once, quarantine malformed records under ``job_dir`` and return the valid ones."""
    decoded_df = materialize(
        mask_valid_record_bytes(decode(records.distinct(), *tables))
    )
    write_quarantine = partial(replace_table, table=job_dir / "quarantine")
    return validate_records(decoded_df, OnViolation.QUARANTINE, write_quarantine)


def decode_movies(
    spark: SparkSession, data_dir: str, on_bad_record: OnViolation = OnViolation.DROP
) -> DataFrame:
    """Decode the movie topic into a typed change table, treating tombstones as deletes."""
    records_df = filter_by_topics(
        read_table(spark, data_dir, "topic_records"), [MOVIES.topic]
    ).distinct()
    return to_change_table(
        validate_records(decode(records_df, MOVIES), on_bad_record), MOVIES
    )


def stream_decode_directors(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the director topic into a typed change table, deduplicating redelivered records."""
    job_dir = resolve_work_folder(spark, "decode-directors", work_dir)
    table = BatchLog(job_dir / "changes")
    quarantine = BatchLog(job_dir / "quarantine")

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        valid_df = validate_records(
            batch_df, OnViolation.QUARANTINE, partial(quarantine.append, batch_id)
        )
        table.append(batch_id, to_change_table(valid_df, DIRECTORS))

    records_df = filter_by_topics(
        stream_table(spark, data_dir, "topic_records"), [DIRECTORS.topic]
    )
    decoded_df = decode(records_df.dropDuplicates(list(RECORD_ID_COLUMNS)), DIRECTORS)
    run_batches(mask_valid_record_bytes(decoded_df), process_batch, job_dir)
    return table.read().drop("batch")


def quarantine_bad_records(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Quarantine every input record that would fail the strict job, and return the reasons."""
    decoded_df = decode(read_table(spark, data_dir, "topic_records"), MOVIES, DIRECTORS)
    quarantined_df = replace_table(
        get_malformed_records(decoded_df),
        resolve_work_folder(spark, "quarantine", work_dir),
    )
    return quarantined_df.select(*RECORD_ID_COLUMNS, "reason", "missing_fields")


def quarantine_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed records worth replaying because no newer record exists for their key.

    ``shows_older_row`` indicates whether an earlier row for the key is still live.
    """
    position_expr = f"struct({', '.join(LOG_ORDER)})"
    return (
        decode(read_table(spark, data_dir, "topic_records"), MOVIES, DIRECTORS)
        .where("key_text IS NOT NULL")
        .selectExpr(
            "*", f"{position_expr} AS place", "record_value IS NOT NULL AS live"
        )
        .groupBy("topic", "key_text")
        .agg(
            F.expr("max_by(struct(partition_no, log_offset, reason), place) AS newest"),
            F.expr("max_by(live, place) FILTER (WHERE reason IS NULL) AS live"),
        )
        .where("newest.reason IS NOT NULL")
        .selectExpr("topic", "key_text", "newest.*", "live IS TRUE AS shows_older_row")
    )


def backfill_view_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the query once over a snapshot of the raw topics and write the result as a table."""
    job_dir = resolve_work_folder(spark, "backfill", work_dir)
    valid_df = _decode_and_quarantine(
        read_table(spark, data_dir, "topic_records"), job_dir, MOVIES, DIRECTORS
    )
    metadata_expr = "struct(event_ts, updated_by) AS metadata"
    joined_df = NOMINATED_MOVIES.snapshot(*MOVIE_PUBLICATION.logs(valid_df))
    view_df = joined_df.selectExpr(
        "movie_id", "id", "director", "movie", "nominated", metadata_expr
    )
    return replace_table(view_df, job_dir / "view")


def decode_output_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the output topic into typed upserts and deletes, flagging malformed records."""
    decoded_df = decode(
        read_table(spark, data_dir, "output_records").distinct(), DIRECTORS_MOVIES
    )
    return decoded_df.selectExpr(
        *RECORD_ID_COLUMNS,
        "CASE WHEN reason IS NOT NULL THEN 'bad' WHEN record_value IS NULL THEN 'delete'"
        " ELSE 'upsert' END AS status",
        "IF(reason IS NULL, key_text, NULL) AS id",
        *[f"{DIRECTORS_MOVIES.name}.{name}" for name in OUTPUT_COLUMNS if name != "id"],
    )


def output_topic_to_retract(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Read the output topic as a downstream job's source and rebuild its full retract stream."""
    job_dir = resolve_work_folder(spark, "chained", work_dir)
    valid_df = _decode_and_quarantine(
        read_table(spark, data_dir, "output_records"), job_dir, DIRECTORS_MOVIES
    )
    messages_df = to_change_log(valid_df, DIRECTORS_MOVIES).changes().retract()
    return messages_df.select(
        *[f"position.{name}" for name in RECORD_ID_COLUMNS], "kind", *OUTPUT_COLUMNS
    )


def materialize_output_topic(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Keep a keyed table in sync with the output topic, tolerating out-of-order records."""
    job_dir = resolve_work_folder(spark, "mirror", work_dir)
    table = KeyedTable(job_dir / "table", ["id"])
    quarantine = BatchLog(job_dir / "quarantine")

    def write_quarantine(batch_id: int, invalid_df: DataFrame) -> None:
        quarantine.append(batch_id, get_malformed_records(invalid_df))

    decoded_df = decode(
        stream_table(spark, data_dir, "output_records"), DIRECTORS_MOVIES
    )
    run_batches(
        decoded_df.where("reason IS NOT NULL"),
        write_quarantine,
        job_dir / "screen",
        store=False,
    )
    mirror(
        to_change_log(validate_records(decoded_df, OnViolation.DROP), DIRECTORS_MOVIES),
        table,
        job_dir,
    )
    return table.read().select(*OUTPUT_COLUMNS)


def consume_output_topic(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Dump the output topic as text for inspection, and return each record with its sizes."""
    details_df = describe_records(read_table(spark, data_dir, "output_records"))
    write_dump(details_df, resolve_work_folder(spark, "dump", work_dir))
    return details_df


def encode_upsert_records(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the change feed as the records of a compacted topic, with msg_no as the offset."""
    keyed_df = read_feed(spark, data_dir).messages.where("id IS NOT NULL").distinct()
    with_offsets_df = keyed_df.withColumnRenamed("msg_no", "log_offset")
    records_df = stamped(encode(with_offsets_df, DIRECTORS_MOVIES, keep=["log_offset"]))
    sorted_df = records_df.select(*RECORD_COLUMNS).orderBy("partition_no", "log_offset")
    return replace_table(
        sorted_df, resolve_work_folder(spark, "encoded", work_dir)
    ).selectExpr(
        "log_offset AS msg_no",
        "CAST(record_key AS STRING) AS record_key",
        "record_value IS NULL AS is_tombstone",
        "CAST(record_value AS STRING) AS record_value",
        "get_json_object(CAST(record_value AS STRING), '$.metadata.eventTimestamp') AS time_text",
    )
