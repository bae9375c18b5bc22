"""Tests for the command-line interface."""

import re
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest

from lodgelens import cli
from lodgelens.plans.mart import dashboard_mart
from lodgelens.sources.tables import read_table
from lodgelens.streaming.runner import Pace
from tests.expected import REFERENCE_SQL_BY_JOB
from tests.support import tuples, utc


def parse(command_line):
    return cli.build_parser().parse_args(command_line.split())


def test_every_job_has_subcommand_with_help():
    assert set(REFERENCE_SQL_BY_JOB) < set(cli.find_jobs().values())
    assert "Rebuild the warehouse" in cli.build_parser().format_help()


def test_options_match_job_parameters():
    options = parse("dashboard_mart --data-dir d --no-rebuild-metrics")
    assert options.job is dashboard_mart
    assert (options.output_dir, options.rebuild_metrics) == (None, False)
    assert parse("stream_best_photo --data-dir d --pace 5minutes").pace == Pace(
        every="5minutes"
    )
    run_at = parse("load_hotels --data-dir d").run_at
    age = datetime.now(timezone.utc) - run_at
    assert timedelta(0) <= age < timedelta(minutes=1)


def test_fetch_requires_access_key(monkeypatch, capsys):
    monkeypatch.delenv(cli.ACCESS_KEY_VARIABLE, raising=False)
    with pytest.raises(SystemExit):
        parse("fetch_open_searches --data-dir d --service https://photos.example")
    assert cli.ACCESS_KEY_VARIABLE in capsys.readouterr().err


def test_runs_job_and_saves_result(spark, given, out, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    data_dir = given(raw_hotels=[{"locationid": "1"}])
    result_dir = str(tmp_path / "result")
    path_args = ["--data-dir", data_dir, "--output-dir", out, "--save-to", result_dir]
    cli.main(["load_hotels", *path_args, "--run-at", "2026-03-01T08:00"])
    hotels_df = read_table(spark, out, "hotels_core")
    assert tuples(hotels_df.select("hotel_id", "created_at")) == [
        ("1", utc(2026, 3, 1, 8))
    ]
    assert spark.read.parquet(result_dir).first().row_no == 1


def test_missing_input_exits_with_error_message(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    with pytest.raises(
        SystemExit, match="review_trend: .* holds no table hotel_reviews"
    ):
        cli.main(["review_trend", "--data-dir", str(tmp_path)])


def test_docs_list_every_job():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert set(re.findall(r"^\| `(\w+)`", jobs_doc, re.MULTILINE)) == set(
        cli.find_jobs()
    )
