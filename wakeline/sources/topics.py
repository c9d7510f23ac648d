"""Topics of keyed records, read from a Kafka broker or from a folder of Parquet files."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wakeline.functions.times import to_utc_ntz
from wakeline.storage import Location

RECORD_SCHEMA = (
    "log_offset BIGINT, topic STRING, partition_no INT, log_ts TIMESTAMP_NTZ,"
    " record_key BINARY, record_value BINARY"
)
PARTITION_COLUMNS = ("topic", "partition_no")
RECORD_ID_COLUMNS = (*PARTITION_COLUMNS, "log_offset")
LOG_ORDER = ("log_ts", *RECORD_ID_COLUMNS)
OFFSET_ORDER = ("log_offset", *PARTITION_COLUMNS)
RECORD_COLUMNS = (*RECORD_ID_COLUMNS, "log_ts", "record_key", "record_value")

_BROKER_SCHEME = "kafka://"


def parse_broker_servers(address: str) -> str | None:
    """Return the bootstrap servers in ``kafka://host:port,...``, or None for a folder path."""
    return (
        address.removeprefix(_BROKER_SCHEME)
        if address.startswith(_BROKER_SCHEME)
        else None
    )


def build_broker_options(
    servers: str, topics: Sequence[str], settings: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Build Kafka reader options.

    Reads start at the earliest offset because a compacted topic represents a full table.
    """
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
        **(settings or {}),
    }


def from_broker_rows(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the keyed record schema."""
    return kafka_df.select(
        F.expr("offset AS log_offset"),
        "topic",
        F.expr("partition AS partition_no"),
        to_utc_ntz("timestamp").alias("log_ts"),
        F.expr("key AS record_key"),
        F.expr("value AS record_value"),
    )


def filter_by_topics(records: DataFrame, topics: Sequence[str]) -> DataFrame:
    return records.where(records["topic"].isin(*topics))


def read_topics(
    spark: SparkSession,
    address: str,
    topics: Sequence[str],
    broker_settings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read all records currently in the topics as a batch."""
    if servers := parse_broker_servers(address):
        options = build_broker_options(servers, topics, broker_settings)
        return from_broker_rows(spark.read.load(format="kafka", **options))
    records = spark.read.schema(RECORD_SCHEMA).parquet(
        address, recursiveFileLookup=True
    )
    return filter_by_topics(records, topics)


def stream_topics(
    spark: SparkSession,
    address: str,
    topics: Sequence[str],
    broker_settings: Mapping[str, str] | None = None,
    schema: str = RECORD_SCHEMA,
) -> DataFrame:
    """Stream the topics from the earliest offset; each micro-batch reads all available records."""
    if servers := parse_broker_servers(address):
        options = build_broker_options(servers, topics, broker_settings)
        return from_broker_rows(spark.readStream.load(format="kafka", **options))
    return filter_by_topics(stream_folder(spark, address, schema), topics)


def stream_folder(
    spark: SparkSession, path: str, schema: str | StructType, **options: object
) -> DataFrame:
    """Stream a Parquet file, or a folder recursively, without skipping files based on age."""
    location = Location(spark, path)
    if location.exists() and location.is_file():
        # The file source requires a folder or a glob, so use a glob that matches only this file.
        path = f"{location.parent.path}/{{{location.name}}}"
    reader = spark.readStream.schema(schema).options(maxFileAge="36500d", **options)
    return reader.parquet(path, recursiveFileLookup=True)
