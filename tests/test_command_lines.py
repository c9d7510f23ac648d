"""Test the command-line entry points and properties file validation."""

from dataclasses import replace

import pytest
from tests.support.compare import assert_matches_sql
from tests.support.statements import JOBS, SQL_BY_JOB
from wakeline import cli
from wakeline.jobs import cli as jobs_cli


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("", "sql-output must be set"),
        ("sql-output=sql_table", "not a valid SqlOutput"),
        ("sql-output=SQL_TABLE\nsorce=x", "unknown setting sorce"),
        ("sql-output=SQL_TABLE\nstate-retention=soon", "state-retention"),
        ("sql-output=SQL_TABLE\nmini-batch-size=0", "positive"),
        ("sql-output=SQL_TABLE\nconsole=yes", "neither true nor false"),
        (
            "sql-output=SQL_TABLE\nrecord-order=offset\nmini-batch-size=9",
            "record-order=log-time",
        ),
        ("just words", "not a properties file"),
    ],
)
def test_rejects_invalid_settings(tmp_path, capsys, text, complaint):
    (tmp_path / "job.properties").write_text(text)
    with pytest.raises(SystemExit):
        cli.main(["--conf", str(tmp_path / "job.properties")])
    assert complaint in capsys.readouterr().err


def test_properties_file_is_required(capsys):
    with pytest.raises(SystemExit):
        cli.main([])
    assert "required: --conf" in capsys.readouterr().err


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        jobs_cli.main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_runs_job_by_name(spark, crowded_dir, tmp_path, work):
    output_path = str(tmp_path / "result")
    options = [
        "--tables",
        crowded_dir,
        "--work-dir",
        work.path,
        "--output",
        output_path,
    ]
    jobs_cli.main(["fold_upsert", *options], spark)
    assert_matches_sql(
        spark.read.parquet(output_path), SQL_BY_JOB["fold_upsert"], crowded_dir
    )
    assert work.entries()
