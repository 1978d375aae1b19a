"""Tests for column expressions using hand-picked values."""

import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import lit, parse_json, try_variant_get

from fleetlens.functions import clock, machines, numbers, rates, sizes
from fleetlens.functions.documents import json_number, json_string, with_json_object
from fleetlens.functions.run_paths import run_path, parse_run_path
from tests.builders import march_time, make_df
from tests.compare import percentile, records


@pytest.fixture
def check(spark):
    """Return a helper that checks a column function against (input, expected) pairs and null input."""

    def assert_column_results(column_fn, cases, data_type="string", on_null=None):
        cases = [
            *(cases.items() if isinstance(cases, dict) else cases),
            (None, on_null),
        ]
        input_df = make_df(spark, [[value] for value, _ in cases], f"value {data_type}")
        results = records(input_df.select(column_fn("value").alias("result")))
        assert [
            (value, row["result"]) for (value, _), row in zip(cases, results)
        ] == cases

    return assert_column_results


def test_decimal_number_parses_strictly(check):
    valid = {"12.5": 12.5, " -3 ": -3.0, "+1e-05": 1e-05, "2E3": 2000.0}
    invalid = [
        "nan",
        "None",
        "",
        "inf",
        "Infinity",
        "1e999",
        "0x1p3",
        "1d",
        "1,5",
        "1\n",
        "١",
    ]
    check(numbers.decimal_number, valid | dict.fromkeys(invalid))


def test_parse_unsigned_int_accepts_only_digits(check):
    invalid = ["-1", "+1", " 1", "1.0", "", "99999999999"]
    check(
        lambda text: numbers.parse_unsigned_int(text, "int"),
        {"007": 7} | dict.fromkeys(invalid),
    )
    check(
        lambda text: numbers.parse_unsigned_int(text, "int", max_digits=2),
        {"99": 99, "100": None},
    )


def test_finite_maps_nan_and_infinity_to_null(check):
    check(
        numbers.finite,
        {0.0: 0.0, math.inf: None, -math.inf: None, math.nan: None},
        "double",
    )


def test_safe_divide_returns_null_for_non_positive_divisor(check):
    check(
        lambda divisor: numbers.safe_divide(lit(1), divisor),
        {4: 0.25, 0: None, -1: None},
        "int",
    )


def test_nearest_rank_is_exact_for_every_group_size(spark):
    df = spark.range(1, 301).selectExpr("id AS n", "explode(sequence(1, id)) AS value")
    percents = (7, 50, 95, 100)
    percentiles_df = df.groupBy("n").agg(
        *(numbers.nearest_rank_percentile("value", p) for p in percents)
    )
    for n, *actual in percentiles_df.collect():
        assert actual == [percentile(range(1, n + 1), p) for p in percents]


def test_iops_and_throughput_conversions(check):
    check(lambda reads: rates.iops(reads, lit(60)), {120: 3.0}, "int")
    check(lambda reads: rates.iops(reads, lit(0), seconds=300), {600: 2.0}, "int")
    check(lambda n_bytes: rates.mbps(n_bytes, n_bytes), {62_914_560: 16.0}, "int")
    check(rates.gbps, {2_500_000_000: 2.5}, "bigint")


def test_periods_and_dates_use_utc(check):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC)
    period_starts = {
        march_time(3, 0, 29, 59.999): march_time(3),
        march_time(3, 0, 30): march_time(3, 0, 30),
        before_epoch: datetime(1969, 12, 31, 23, 30, tzinfo=UTC),
    }
    check(
        lambda ts: clock.period_start(ts, clock.HALF_HOUR), period_starts, "timestamp"
    )
    dates = {march_time(3, 23, 59): date(2025, 3, 3), before_epoch: date(1969, 12, 31)}
    check(clock.utc_date, dates, "timestamp")
    check(clock.slot_of_day, {march_time(3, 23, 59): 23, march_time(4): 0}, "timestamp")
    check(
        clock.is_weekend,
        {march_time(7, 23): False, march_time(8): True, march_time(10): False},
        "timestamp",
    )


def test_seconds_between_floors_fractional_seconds(check):
    cases = {march_time(3, second=1.9): 1, march_time(3, second=-0.1): -1}
    check(
        lambda end: clock.seconds_between(lit(march_time(3)), end), cases, "timestamp"
    )


def test_parse_date_accepts_only_valid_calendar_dates(check):
    def try_make_date(*parts: int) -> date | None:
        try:
            return date(*parts)
        except ValueError:
            return None

    date_parts = [
        (y, m, d)
        for y in (1900, 2000, 2024, 2025)
        for m in range(14)
        for d in range(33)
    ]
    cases = {f"{y}-{m:02d}-{d:02d}": try_make_date(y, m, d) for y, m, d in date_parts}
    check(clock.parse_date, cases | dict.fromkeys(["2025-3-1", "2025-03-01 ", "2025"]))


def test_timestamp_strings_use_one_canonical_format(check):
    invalid = [
        "2025-03-03 04:05:06",
        "2025-03-03 04:05:06+01:00",
        "2025-03-03 24:00:00+00:00",
        "nan",
    ]
    valid = {"2025-03-03 04:05:06+00:00": march_time(3, 4, 5, 6)}
    check(clock.parse_time_text, valid | dict.fromkeys(invalid))
    check(
        clock.time_text,
        {march_time(3, 4, 5, 6.9): "2025-03-03 04:05:06+00:00"},
        "timestamp",
    )


def test_parses_iso_timestamps(check):
    valid = {
        "2025-03-03T04:05:06.500Z": march_time(3, 4, 5, 6.5),
        "2025-03-03T06:05:00+02:00": march_time(3, 4, 5),
        "20250303T040506Z": march_time(3, 4, 5, 6),
        "2025-03-03T04:05": march_time(3, 4, 5),
        "2025-03-03": march_time(3),
    }
    invalid = [
        "2025",
        "now",
        "03/03/2025",
        "2025-02-30T00:00:00Z",
        "2025-03-03T04:05:06 Europe/Paris",
    ]
    check(clock.parse_iso_time, valid | dict.fromkeys(invalid))


def test_extracts_region_and_instance_family(check):
    check(machines.region_of, {"us-east-1b": "us-east-1", "x": "", "": ""})
    check(machines.family_of, {"m5.large.x": "m5", "bare": "bare"})


def test_tags_are_sanitized_and_concatenated_in_order(check):
    cases = [
        ([("Na,me", "w@eb-1"), ("env", "prod")], "Na me:web-1 | env:prod"),
        ([None, (None, "a | b:c\n"), ("größe", None)], ":a  bc | gre:"),
        ([("*_.", "A-z 9")], "*_.:A-z 9"),
        ([], ""),
    ]
    check(
        machines.tag_text,
        cases,
        "array<struct<tag_key: string, tag_value: string>>",
        on_null="",
    )


def test_volumes_are_concatenated_in_order(check):
    cases = [(["v2", None, "v1"], "v2 | v1"), ([], "")]
    check(machines.volume_text, cases, "array<string>", on_null="")


def test_get_tag_value_uses_first_matching_key(check):
    cases = {
        "App:a | myapp:b | app:c:d | app:e": "c:d",
        "app: | app:x": None,
        "app": None,
    }
    check(lambda text: machines.tag_value(text, "app"), cases)


def test_parses_memory_disk_and_network_specs(check):
    check(
        sizes.memory_gib,
        {"1,952 GiB": 1952.0, "0.5 GiB": 0.5, "NA": None, "8 gib": None},
    )
    check(
        sizes.local_disk_gb,
        {"2 x 1,900 NVMe SSD": 3800, "EBS only": 0, "ebs only": None},
    )
    check(sizes.has_local_disk, {"1 x 4": True, "EBS only": False}, on_null=False)
    check(
        sizes.claimed_gbps,
        {"Up to 12.5 Gigabit": 12.5, "25 Gigabit": 25.0, "High": None},
    )
    check(
        sizes.is_burst, {"Up to 10 Gigabit": True, "10 Gigabit": False}, on_null=False
    )


def test_run_path_round_trips(check):
    path = "metrics/Maximum/2018/10/01/us-east-1-[2018-09-26]-[2018-10-01].parquet"
    check(
        lambda text: run_path(*parse_run_path(text).values()),
        {path: path},
        on_null="metrics",
    )
    regions = {path: "us-east-1", path.replace("09-26", "09-31"): None, path[:-1]: None}
    check(lambda text: parse_run_path(text)["file_region"], regions)


def test_with_json_object_requires_single_complete_object(spark):
    # The malformed inputs are synthetic.
    valid = {'{"a": 1}': 1.0, ' {"a": 1, "a": 2}\n': 2.0}
    invalid = [
        None,
        "",
        "[]",
        "5",
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}]',
        '{"a": 1},2',
        "{a: 1}",
    ]
    input_df = make_df(spark, [[text] for text in [*valid, *invalid]], "text string")
    parsed_df = with_json_object(input_df, "text", "doc").filter("doc IS NOT NULL")
    field_value = json_number(try_variant_get("doc", "$.a", "variant"))
    assert dict(parsed_df.select("text", field_value).collect()) == valid


def test_json_extraction_does_not_coerce_types(check):
    other_types = dict.fromkeys(["true", "null", "[5]", "{}"])
    check(
        lambda text: json_string(parse_json(text)),
        {'"5"': "5", "5": None} | other_types,
    )
    check(
        lambda text: json_number(parse_json(text)),
        {'"5"': None, "5e-1": 0.5} | other_types,
    )
