"""Write records from producer files to a topics folder and forward them to a broker."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.operators.ordering import with_row_numbers
from wakeline.operators.skew import lookup_join
from wakeline.sinks.tables import BatchLog
from wakeline.sinks.topics import send_to_broker
from wakeline.sources.keyed_text import KeyedTextFormat
from wakeline.sources.topics import RECORD_SCHEMA
from wakeline.storage import (
    Location,
    materialize,
    materialize_if_large,
    get_or_create_json,
)

PRODUCED_SCHEMA = f"{RECORD_SCHEMA}, file_no BIGINT"

# Send timestamps may not increase with file numbers, so order produced records by these columns.
PRODUCE_ORDER = ("file_no", "log_offset")


def produce(
    files_df: DataFrame,
    topics_dir: Location,
    text_format: KeyedTextFormat = KeyedTextFormat(),
) -> DataFrame:
    """Append records from files that have not been sent yet, and return all records."""
    log = BatchLog(topics_dir)
    last_batch_id = log.last_batch_id()
    if last_batch_id is None:
        log.append(0, text_format.records(files_df))
        return log.read()
    sent_files_df = materialize(
        log.read()
        .groupBy("topic", "file_no")
        .agg(F.expr("max(log_offset) + 1 AS end_offset"))
    )
    end_offsets_df = materialize(
        sent_files_df.groupBy("topic").agg(F.expr("max(end_offset) AS end_offset"))
    )
    new_records_df = text_format.records(
        materialize_if_large(files_df.join(sent_files_df, ["topic", "file_no"], "anti"))
    )
    batch_df = lookup_join(
        new_records_df, end_offsets_df, ["topic"], ["log_offset"], "left"
    ).withColumn("log_offset", F.expr("log_offset + coalesce(end_offset, 0)"))
    log.append(last_batch_id + 1, batch_df.drop("end_offset"))
    return log.read()


def produce_by_path(
    files_df: DataFrame,
    topics_dir: Location,
    text_format: KeyedTextFormat = KeyedTextFormat(),
) -> DataFrame:
    """Assign file numbers and call ``produce``. Each path is sent once, even if the file changes.

    New files are numbered after all previously sent files, ordered by timestamp and then path.
    """
    log, max_file_no = BatchLog(topics_dir), 0
    if log.last_batch_id() is not None:
        sent_files_df = materialize(
            log.read().select("topic", "file_path", "file_no").distinct()
        )
        max_file_no = sent_files_df.select(F.max("file_no")).first()[0] or 0
        files_df = files_df.join(sent_files_df, ["topic", "file_path"], "anti")
    numbered_df = with_row_numbers(
        materialize(files_df), "file_no", order=["sent_ts", "file_path"]
    )
    numbered_df = numbered_df.withColumn("file_no", F.col("file_no") + max_file_no)
    return produce(materialize(numbered_df), topics_dir, text_format)


def forward_to_broker(
    topics_dir: Location,
    bootstrap_servers: str,
    settings: Mapping[str, str] | None = None,
) -> None:
    """Send the batches in a topics folder to a broker, skipping those already forwarded."""
    log = BatchLog(topics_dir)
    for batch_id in range(log.last_batch_id() + 1):
        marker_file = topics_dir / "_forwarded" / f"{batch_id}.json"
        if not marker_file.exists():
            send_to_broker(
                log.batch(batch_id), ["log_offset"], bootstrap_servers, settings
            )
            get_or_create_json(marker_file, {"servers": bootstrap_servers})
