"""Test the command-line interface."""

import pytest

from petrilab import cli
from petrilab.jobs import DATASET_JOBS, FILE_JOBS, STREAMING_JOBS
from petrilab.sources.collection import DatasetCatalog
from tests.support import write_files


def test_every_job_prints_help(capsys):
    for name in [*DATASET_JOBS, *FILE_JOBS, *STREAMING_JOBS]:
        with pytest.raises(SystemExit, match="0"):
            cli.main([name, "--help"])
        assert f"usage: petrilab {name}" in capsys.readouterr().out


def test_job_accepts_options_and_publishes_result(spark, sample, tmp_path):
    cli.main(
        [
            "article_preview",
            sample,
            "--n",
            "3",
            "--output",
            str(tmp_path),
            "--save-as",
            "top",
        ]
    )
    assert DatasetCatalog(spark, tmp_path).load("top").count() == 3


def test_file_job_prints_rows(spark, tmp_path, capsys):
    cli.main(
        [
            "read_text_lines",
            write_files(tmp_path, {"bucket/a.md": b"hello"}),
            "--pattern",
            "*.md",
        ]
    )
    assert "hello" in capsys.readouterr().out


def test_streaming_job_processes_available_data_and_exits(spark, awkward, tmp_path):
    reports_df = DatasetCatalog(spark, awkward).load("case_reports")
    reports_df.write.parquet(str(tmp_path / "landing"))
    cli.main(["ingest_versions", str(tmp_path / "landing"), str(tmp_path)])
    assert (
        DatasetCatalog(spark, tmp_path).load("report_versions").count()
        == reports_df.distinct().count()
    )


def test_missing_dataset_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["bucket_summary", str(tmp_path)])
    assert "no dataset named 'stored_objects'" in capsys.readouterr().err


def test_scheduled_job_requires_output_option(awkward, capsys):
    with pytest.raises(SystemExit):
        cli.main(["refresh_case_reports", awkward, "--every", "3600"])
    assert "--every needs --output" in capsys.readouterr().err


def test_scheduled_job_continues_after_failure():
    outcomes = [OSError("storage is away"), None, KeyboardInterrupt()]

    def run():
        if error := outcomes.pop(0):
            raise error

    with pytest.raises(KeyboardInterrupt):
        cli.repeat(run, seconds=0.01)
    assert not outcomes
