"""Jobs that build the composite output id and detect id collisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.ids import (
    ID_SEPARATOR,
    composite_id,
    make_composite_id_udf,
    register_scalar_function,
)
from wakeline.sources.tables import read_table


def composite_id_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each movie row's id both with a UDF called from SQL and by concatenation."""
    register_scalar_function(
        spark, "join_ids", make_composite_id_udf(), returns="string"
    )
    return (
        read_table(spark, data_dir, "movie_changes")
        .where("NOT is_delete")
        .select("seq", "director_id", "movie_id")
        .distinct()
        .select(
            "seq",
            F.expr("join_ids(director_id, movie_id) AS function_id"),
            composite_id("director_id", "movie_id").alias("plain_id"),
        )
    )


def composite_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find director/movie pairs that share an id and would overwrite each other in keyed output."""
    # An id has one possible split per separator. This bounds the window partition size and
    # lets us filter out pairs whose components contain no separator before the shuffle.
    contains_separator = F.concat("director_id", "movie_id").contains(ID_SEPARATOR)
    return (
        read_table(spark, data_dir, "movie_changes")
        .where(F.expr("NOT is_delete") & contains_separator)
        .select("director_id", "movie_id")
        .distinct()
        .withColumn("id", composite_id("director_id", "movie_id"))
        .withColumn("pairs", F.expr("count(*) OVER (PARTITION BY id)"))
        .where("pairs > 1")
    )
