import os
from pathlib import Path

import pytest

from tests.support import made_up
from tests.support.sessions import LARGE_INPUT_SETTINGS
from wakeline import build_session
from wakeline.session import configured
from wakeline.storage import Location


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        "spark.wakeline.statePartitions": "2",
        "spark.wakeline.joinSalts": "2",
        "spark.driver.memory": "4g",
        # Disable the optimizing JIT compiler, which only slows down the suite's many short queries.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            " -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
        ),
    }
    session = build_session("wakeline-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory containing the sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def crowded_dir(spark, tmp_path_factory):
    """Write skewed synthetic tables where one hot key or duplicate row is a third of the rows."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("crowded"), made_up.random_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def work(spark, tmp_path):
    return Location(spark, tmp_path / "work")


@pytest.fixture
def as_if_large(spark):
    """Force small test data through the code paths for large, skewed input."""
    with configured(spark, LARGE_INPUT_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request):
    """Run a test with both the small-input and the large-input query plans."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
