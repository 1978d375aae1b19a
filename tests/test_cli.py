"""Tests for the command-line interface."""

from datetime import date

import pytest

from fleetlens.cli import discover_jobs, build_parser, main
from tests.builders import make_archive_row, march_time, make_listing, make_rate, sample
from tests.compare import tuples


def test_every_job_has_a_subcommand_with_help(capsys):
    parser = build_parser()
    for job_name in discover_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job_name, "--help"])
        assert "data_dir" in capsys.readouterr().out


def test_options_are_parsed_as_job_parameter_types():
    parse_args = build_parser().parse_args
    backfill_args = parse_args(
        ["backfill_metrics", "in", "--first-date", "2025-01-02", "--runs-per-step=1"]
    )
    assert (backfill_args.first_date, backfill_args.runs_per_step) == (
        date(2025, 1, 2),
        1,
    )
    assert backfill_args.output_dir is None
    assert parse_args(["p95_report", "in", "--count-overlaps-once"]).count_overlaps_once


def test_explicit_spark_config_overrides_defaults(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "Asia/Kathmandu"
    assert spark.conf.get("spark.sql.files.openCostInBytes") == "512k"


def test_prints_job_result(spark, data, capsys):
    data.add(
        metric_archive=[make_archive_row("i-1", march_time(21), 70)],
        price_list=[make_rate("a", "m5.large", 1.0)],
    )
    main(["max_report", data.path, "--cpu-threshold", "75"])
    assert "i-1" in capsys.readouterr().out


def test_saves_job_result(spark, data, output_dir):
    data.add(
        metric_samples=[sample("i-1", march_time(9), 5)],
        instance_listings=[make_listing("i-1", march_time(9))],
    )
    main(
        [
            "collect_metrics",
            data.path,
            "--run-time",
            "2025-03-10T00:00",
            "--save",
            output_dir,
        ]
    )
    assert tuples(spark.read.parquet(output_dir), "instanceid", "period_time") == [
        ("i-1", march_time(9))
    ]
