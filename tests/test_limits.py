"""Tests for the service limit export, headroom report and exhaustion forecast."""

from datetime import date

import pytest

from fleetlens.plans.limits import jobs
from tests.builders import march_time, make_check, limit
from tests.compare import get_input_files, tuples


def test_export_writes_one_fully_quoted_csv_per_account(spark, data, output_dir):
    special_char_row = ["-", "Store", 'Tier "fast", GiB', "20", "3", "Green"]
    data.add(
        limit_checks=[
            make_check(march_time(20), special_char_row, ["eu-west-1", "Mail"])
        ]
        * 2
    )
    data.add(limit_checks=[make_check(march_time(21), limit(1), account_id="2")])
    jobs.export_service_limits(spark, data.path, output_dir)

    first_file, _ = get_input_files(spark.table("fleet.limits"))
    assert first_file.parts[-3:-1] == ("account_id=1", "created_date=2025-03-20")
    assert first_file.read_text().splitlines() == [
        '"region","serviceName","checkName","limit","usage","status"',
        '"global","Store","Tier ""fast"", GiB","20","3","Green"',
        '"eu-west-1","Mail","","","",""',
    ]
    assert ('Tier "fast", GiB',) in tuples(spark.table("fleet.limits"), "checkName")


@pytest.mark.parametrize("status", ["processing", "abandoned"])
def test_export_skips_run_with_incomplete_requested_check(spark, data, status):
    data.add(
        limit_checks=[
            make_check(march_time(20), limit(1), check_id="a"),
            make_check(march_time(22), limit(2), check_id="a"),
            make_check(march_time(22), limit(3), check_id="b", refresh_status=status),
        ]
    )
    for check_ids, expected_usage in [("a, b", "1"), ("a", "2")]:
        export_df = jobs.export_service_limits(spark, data.path, check_ids=check_ids)
        assert tuples(export_df, "usage_text") == [(expected_usage,)]


def test_export_overwrites_previous_export(spark, data, output_dir):
    for day in (20, 22):
        data.add(limit_checks=[make_check(march_time(day), limit(day))])
        jobs.export_service_limits(spark, data.path, output_dir)
    for df in (
        spark.table("fleet.limits"),
        spark.read.csv(f"{output_dir}/limits", header=True),
    ):
        assert tuples(df, "usage", "created_date") == [("22", date(2025, 3, 22))]


def test_low_headroom_streak_starts_after_usage_was_last_below_threshold(spark, data):
    usage_by_day = {11: 90, 13: 79, 15: 80, 19: 104}
    data.add(
        limit_checks=[
            make_check(march_time(day), limit(usage))
            for day, usage in usage_by_day.items()
        ]
    )
    low_headroom_df = jobs.limit_headroom(spark, data.path)
    assert tuples(
        low_headroom_df, "headroom", "used_share", "tight_since", "n_tight"
    ) == [(-4, 1.04, march_time(15), 2)]


def test_forecast_extrapolates_days_left_from_usage_trend(spark, data):
    rows = [
        make_check(march_time(day), limit(2 * day), limit(50, name="Flat"))
        for day in (10, 12, 20)
    ]
    forecast_df = jobs.limit_exhaustion_forecast(spark, data.add(limit_checks=rows))
    assert tuples(forecast_df, "daily_growth", "days_left") == [pytest.approx((2, 30))]
