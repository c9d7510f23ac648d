"""Clean raw documents and pack them into training sequences.

    spark-submit corpus_pipeline.py TABLES OUTPUT

Each stage takes the Spark session, the previous stage's output and the input table directory.
Every stage except the last preserves its input columns. See each stage's underlying operator
for how it handles nulls, duplicate rows and empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.corpus import read_table, stored
from wakeline.llm.decontamination import drop_contaminated
from wakeline.llm.jobs import get_default_tokenizer_path, get_surrogate_secret
from wakeline.llm.language_id import LanguageProfiles, filter_by_language
from wakeline.llm.near_duplicates import drop_near_duplicates
from wakeline.llm.packing import assemble_sequences, pack_documents
from wakeline.llm.pii import replace_personal_data
from wakeline.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages labeled in ``lang``."""
    return filter_by_language(docs, LanguageProfiles.fit(docs))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def disguise_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogates and recompute ``n_chars`` for the modified documents."""
    row = F.col("row")
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("n_replaced") > 0, F.length(row.text)).otherwise(
            row.n_chars
        )
        row = row.withField("n_chars", n_chars)
    pseudonymized_df = replace_personal_data(docs, get_surrogate_secret(spark))
    return pseudonymized_df.select(row.alias("row")).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token IDs and position in a packed sequence."""
    return pack_documents(docs, get_default_tokenizer_path())


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("pii", disguise_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the ``documents`` table, materializing each stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into sequences."
    )
    parser.add_argument(
        "tables", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    assemble_sequences(run(spark, args.tables)).write.parquet(args.output)


if __name__ == "__main__":
    main()
