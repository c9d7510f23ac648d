"""Table loading and DataFrame helpers shared by the text operators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.evaluation import with_pushdown_barrier
from wakeline.session import configured
from wakeline.settings import MEGABYTE
from wakeline.storage import estimate_input_bytes, materialize

_MAX_REPARTITION_BYTES = 24 * MEGABYTE
_STORE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", "coalesce(text, '') AS text"
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small table across all cores, since a single row group is read by one task."""
    input_bytes = estimate_input_bytes(df)
    if input_bytes is None or input_bytes > _MAX_REPARTITION_BYTES:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and clean up its shuffle files immediately."""
    with configured(df.sparkSession, _STORE_SETTINGS):
        return materialize(df)


def join_group_summary(
    df: DataFrame, summary_df: DataFrame, join_key: str
) -> DataFrame:
    """Join rows to their group's aggregate on a key that may be heavily skewed.

    Spark splits a skewed partition only if both sides of a join come directly from a shuffle,
    which an aggregate does not. Recomputing the aggregate's join key forces another shuffle.
    """
    return df.join(
        summary_df.withColumn(join_key, with_pushdown_barrier(F.col(join_key))),
        join_key,
    )


def find_exact_duplicates(texts: DataFrame) -> DataFrame:
    """Return ``digest``, ``doc_id`` and ``first_id`` for each duplicate of a lower-id document."""
    digests = stored(texts.selectExpr("doc_id", "unhex(sha2(text, 256)) AS digest"))
    duplicate_groups = (
        digests.groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .where("first_id < last_id")
        .drop("last_id")
    )
    return stored(
        join_group_summary(digests, duplicate_groups, "digest").where(
            "doc_id > first_id"
        )
    )
