"""Input tables, each stored as a Parquet file or folder with a declared schema."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.settings import BYTES_PER_CORE
from wakeline.sources.topics import RECORD_SCHEMA, stream_folder

_VIEW_ROW_SCHEMA = (
    "id STRING, director STRING, movie STRING, nominated BOOLEAN,"
    " metadata STRUCT<event_ts: TIMESTAMP_NTZ, updated_by: STRING>"
)
_LOG_FIELDS = (
    "event_ts TIMESTAMP_NTZ, metadata STRUCT<table_name: STRING>, is_delete BOOLEAN"
)

SCHEMAS = {
    "movie_changes": (
        "seq BIGINT, movie_id STRING, movie_name STRING, nominated BOOLEAN, director_id STRING,"
        f" {_LOG_FIELDS}"
    ),
    "director_changes": f"seq BIGINT, director_id STRING, director_name STRING, {_LOG_FIELDS}",
    "savepoints": "savepoint_id BIGINT, taken_ts TIMESTAMP_NTZ, seq BIGINT",
    "topic_records": RECORD_SCHEMA,
    "output_records": RECORD_SCHEMA,
    "consumer_offsets": (
        "consumer_group STRING, topic STRING, partition_no INT, next_offset BIGINT,"
        " committed_ts TIMESTAMP_NTZ"
    ),
    "event_files": (
        "file_no BIGINT, file_path STRING, topic STRING, sent_ts TIMESTAMP_NTZ, file_text STRING"
    ),
    "retract_feed": f"msg_no BIGINT, change_no BIGINT, kind STRING, {_VIEW_ROW_SCHEMA}",
    "stored_view": f"{_VIEW_ROW_SCHEMA}, applied_no BIGINT",
    "events": "event_id BIGINT, user_id BIGINT, event_type STRING, props STRING",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, bounded: bool = True
) -> DataFrame:
    """Stream a table's files in place, in arrival order.

    ``bounded`` caps the micro-batch size, so a failure loses little progress. Otherwise each
    micro-batch contains all available data, for consumers that sort the records themselves.
    """
    max_bytes = BYTES_PER_CORE.of(spark) * spark.sparkContext.defaultParallelism
    options = {"maxBytesPerTrigger": max_bytes} if bounded else {}
    return stream_folder(spark, table_path(data_dir, name), SCHEMAS[name], **options)
