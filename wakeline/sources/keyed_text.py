"""Parse producer files: text files of ``key|value`` records separated by ``~``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.times import to_utc_ntz
from wakeline.operators.ordering import KeyOrder


@dataclass(frozen=True)
class KeyedTextFormat:
    """A delimited key-value format with no escaping or trimming. Empty fields parse as null."""

    key_delimiter: str = "|"
    record_delimiter: str = "~"

    def __post_init__(self):
        if not self.key_delimiter or not self.record_delimiter:
            raise ValueError("delimiters must not be empty")

    def pieces(self, files_df: DataFrame) -> DataFrame:
        """Return one row per record, with its string key and value and file index ``place``."""
        return self._opened(self._split(files_df))

    def records(self, files_df: DataFrame) -> DataFrame:
        """Parse files into keyed records: one partition per topic, offsets from 0 in send order."""
        split_df = self._split(files_df)
        # The running sum is over files, not records; offset = file start offset + record index.
        end_offsets_df = KeyOrder.measure(
            files_df, ["topic"], "file_no"
        ).with_running_sums(split_df, {"_end": F.size("_pieces")})
        start_offsets_df = end_offsets_df.withColumn(
            "_start", F.expr("_end - size(_pieces)")
        )
        return self._opened(start_offsets_df).selectExpr(
            "_start + place AS log_offset",
            "topic",
            "0 AS partition_no",
            "sent_ts AS log_ts",
            "CAST(record_key AS BINARY) AS record_key",
            "CAST(record_value AS BINARY) AS record_value",
            "file_no",
            "file_path",
        )

    def _split(self, files_df: DataFrame) -> DataFrame:
        escaped_delimiter = "".join(
            f"\\x{{{ord(char):x}}}" for char in self.record_delimiter
        )
        raw_records = F.array_remove(F.split("file_text", escaped_delimiter), "")
        return files_df.withColumn("_pieces", raw_records).drop("file_text")

    def _opened(self, split_df: DataFrame) -> DataFrame:
        value_start = f"IF(_at = 0, 1, _at + {len(self.key_delimiter)})"
        return (
            split_df.selectExpr("*", "posexplode(_pieces) AS (place, _piece)")
            .withColumn("_at", F.instr("_piece", self.key_delimiter))
            .selectExpr(
                "* EXCEPT (_pieces, _piece, _at)",
                "nullif(left(_piece, _at - 1), '') AS record_key",
                f"nullif(substring(_piece, {value_start}), '') AS record_value",
            )
        )


def read_text_folder(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    """Recursively read the producer files in a folder, without assigning file numbers."""
    return spark.read.load(
        folder, format="binaryFile", recursiveFileLookup=True
    ).select(
        F.expr("path AS file_path"),
        F.lit(topic).alias("topic"),
        to_utc_ntz("modificationTime").alias("sent_ts"),
        F.expr("CAST(content AS STRING) AS file_text"),
    )
