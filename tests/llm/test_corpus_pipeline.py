"""End-to-end tests that run the pipeline stages in order on synthetic documents."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.made_up import EDGE_CASE_ROWS, documents, edited, generate_text
from tests.support.compare import row_multiset
from wakeline.llm.corpus import stored
from wakeline.llm.jobs import SECRET_CONFIG_KEY
from wakeline.session import configured

ITEM = generate_text("item", 25)
ADDRESS = "kami@example.org"
ROWS = [
    *((n, generate_text(n, 200), "ka") for n in range(10)),
    (10, edited(generate_text(3, 200), 1, edits=1), "ka"),
    (11, generate_text(4, 200), None),
    (12, f"{generate_text(12, 50)} {ITEM}", "ka"),
    (13, f"{generate_text(13, 50)} {ADDRESS} and Mrs. Kitanami", "ka"),
    (14, "τάχιστη αλώπηξ βαφής ψημένη γη δρασκελίζει υπέρ νωθρού κυνός " * 3, None),
    *((doc_id, text, None) for doc_id, text in EDGE_CASE_ROWS),
]
DROPPED_IDS_BY_STAGE = {
    "language_id": [14, 9001, 9002, 9003, 9004, None],
    "near_dedup": [10, 11, 9006],
    "decontamination": [12],
    "pii": [],
}


@pytest.fixture
def tables(spark, tmp_path):
    benchmark_df = spark.createDataFrame([(1, ITEM)], "item_id BIGINT, text STRING")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    with configured(spark, {SECRET_CONFIG_KEY: "made up for the test"}):
        yield str(tmp_path)


def test_stages_clean_documents_and_preserve_schema(spark, tables):
    docs = documents(spark, ROWS, ["lang"]).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in cleaning_stages:
        cleaned_df = stored(stage(spark, docs, tables))
        assert cleaned_df.dtypes == docs.dtypes
        assert row_multiset(docs, "doc_id") == row_multiset(
            cleaned_df, "doc_id"
        ) + Counter((i,) for i in DROPPED_IDS_BY_STAGE[name])
        docs = cleaned_df
    pseudonymized_row = docs.where("doc_id = 13").first()
    assert (
        ADDRESS not in pseudonymized_row.text
        and "Mrs. Kitanami" not in pseudonymized_row.text
    )
    assert pseudonymized_row.n_chars == len(pseudonymized_row.text)
    assert row_multiset(
        pack(spark, docs, tables).where("piece = 0"), "doc_id"
    ) == row_multiset(docs, "doc_id")


def test_run_handles_empty_input(spark, tables):
    documents(spark, [], ["lang"]).write.parquet(f"{tables}/documents.parquet")
    assert corpus_pipeline.run(spark, tables).isEmpty()
