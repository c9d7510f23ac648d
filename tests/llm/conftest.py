import pyarrow.parquet as pq
import pytest

from wakeline.llm.blocks import BLOCK_BYTES
from wakeline.llm.near_duplicates import DOCUMENTS_PER_TILE
from wakeline.llm.repeats import FRAGMENTS_PER_SALT
from wakeline.session import configured


@pytest.fixture
def finely_split(spark):
    """Simulate a large corpus by spreading a few rows across many blocks, tiles and salts."""
    sizes = {
        BLOCK_BYTES.name: 12_000,
        DOCUMENTS_PER_TILE.name: 4,
        FRAGMENTS_PER_SALT.name: 3,
    }
    with configured(spark, sizes | {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    """Return a (doc_id, text) pair for each sample document."""
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )
