"""CLI for the built-in jobs: ``python -m wakeline.jobs JOB --tables FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from wakeline.jobs.registry import all_jobs
from wakeline.session import build_session


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wakeline.jobs", description="Run one job over a folder of stored tables."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in all_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--tables", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output", help="new Parquet folder for the result; else it is shown"
        )
        if "work_dir" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--work-dir", help="folder for state and stored tables"
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job, data_dir, output_dir = (
        options.pop(name) for name in ("job", "tables", "output")
    )
    result_df = job(spark or build_session(job.__name__), data_dir, **options)
    if output_dir:
        result_df.write.parquet(output_dir)
    else:
        result_df.show()
