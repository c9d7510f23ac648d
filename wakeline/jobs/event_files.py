"""Jobs that ingest producer event files."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.config import JobConfig
from wakeline.operators.changelog import ChangeLog
from wakeline.operators.constraints import OnViolation
from wakeline.plans.catalog import DIRECTORS_MOVIES, INPUT_TOPICS, VIEW_COLUMNS
from wakeline.sinks.keyed_table import KeyedTable
from wakeline.sinks.producer import PRODUCED_SCHEMA, PRODUCE_ORDER, produce
from wakeline.sinks.tables import BatchLog
from wakeline.sources.keyed_text import KeyedTextFormat
from wakeline.sources.records import to_change_log, decode, validate_records
from wakeline.sources.tables import read_table, stream_table
from wakeline.sources.topics import read_topics, stream_topics
from wakeline.storage import resolve_work_folder
from wakeline.streaming.mirror import mirror
from wakeline.streaming.publisher import Publisher
from wakeline.streaming.runner import StopCondition, run_batches


def produce_event_files(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    text: KeyedTextFormat = KeyedTextFormat(),
) -> DataFrame:
    """Produce the files to their topics and return the records with key and value as strings."""
    topics_dir = resolve_work_folder(spark, "producer", work_dir) / "topics"
    return produce(
        read_table(spark, data_dir, "event_files"), topics_dir, text
    ).selectExpr(
        "topic",
        "log_offset",
        "file_no",
        "log_ts",
        "CAST(record_key AS STRING) AS record_key",
        "CAST(record_value AS STRING) AS record_value",
    )


def event_files_to_view(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Produce the files, run the publishing job, and materialize the view from its output topic."""
    job_dir = resolve_work_folder(spark, "end-to-end", work_dir)
    produce(read_table(spark, data_dir, "event_files"), job_dir / "topics")
    config = JobConfig(
        source=(job_dir / "topics").path,
        sink=(job_dir / DIRECTORS_MOVIES.topic).path,
        work_dir=job_dir.path,
        run_until=StopCondition.DRAINED,
        on_bad_record=OnViolation.QUARANTINE,
    )
    records_df = stream_topics(
        spark, config.source, INPUT_TOPICS, schema=PRODUCED_SCHEMA
    )
    Publisher(spark, config, order=PRODUCE_ORDER).run(records_df)
    published_df = read_topics(spark, config.sink, [DIRECTORS_MOVIES.topic])
    valid_df = validate_records(decode(published_df, DIRECTORS_MOVIES))
    return (
        to_change_log(valid_df, DIRECTORS_MOVIES, order=["log_offset"])
        .current()
        .select(*VIEW_COLUMNS)
    )


def stream_event_files(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    text: KeyedTextFormat = KeyedTextFormat(),
) -> DataFrame:
    """Stream files that may arrive out of order and keep the latest value per topic and key."""
    job_dir = resolve_work_folder(spark, "watch-files", work_dir)
    records_df = text.pieces(stream_table(spark, data_dir, "event_files"))
    null_key_log = BatchLog(job_dir / "keyless")
    run_batches(
        records_df.where("record_key IS NULL"),
        null_key_log.append,
        job_dir / "screen",
        store=False,
    )
    changelog = ChangeLog.of(
        records_df.where("record_key IS NOT NULL"),
        key=("record_key", "topic"),
        order=["file_no", "place"],
        payload=["record_value", "file_no"],
        is_delete="record_value IS NULL",
    )
    table = KeyedTable(job_dir / "latest", changelog.key)
    mirror(changelog, table, job_dir)
    return table.read().select("topic", "record_key", "record_value", "file_no")
