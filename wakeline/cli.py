"""The command line of the publishing job: ``python -m wakeline --conf job.properties``."""

import argparse
from collections.abc import Sequence
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import SparkSession

from wakeline.config import JobConfig
from wakeline.session import build_session
from wakeline.storage import Location
from wakeline.streaming.publisher import Publisher


def main(
    argv: Sequence[str] | None = None, spark: SparkSession | None = None
) -> Publisher:
    """Run the configured job and return the publisher so callers can read its outputs."""
    parser = argparse.ArgumentParser(
        prog="wakeline",
        description="Follow two topics and publish every change of their join.",
    )
    parser.add_argument(
        "--conf", required=True, help="properties file: a local path or a URI"
    )
    config_path = parser.parse_args(argv).conf
    try:
        if urlparse(config_path).scheme:
            spark = spark or build_session()
            config = JobConfig.from_properties(Location(spark, config_path).read_text())
        else:
            config = JobConfig.from_properties(
                Path(config_path).read_text(encoding="utf-8")
            )
    except (OSError, ValueError) as error:
        parser.error(str(error))
    publisher = Publisher(spark or build_session(), config)
    publisher.run()
    return publisher
