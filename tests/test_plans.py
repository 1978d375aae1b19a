"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from fleetlens.plans.inputs import (
    read_current_rows,
    read_period_rows,
    read_samples_and_machines,
)
from fleetlens.plans.metrics import jobs as metrics
from fleetlens.plans.metrics.collector import Collection, collect_run
from fleetlens.plans.network import jobs as network
from fleetlens.plans.sizing import jobs as sizing
from fleetlens.plans.usage import jobs as usage
from tests.awkward import generate_edge_case_tables
from tests.builders import make_archive_row, march_time, sample
from tests.compare import assert_matches_sql, get_physical_plan


@pytest.fixture
def plan(spark, data_dirs, settings):
    """Return a function that gets a job's physical plan with auto-broadcast joins disabled."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    return lambda job: get_physical_plan(
        job(spark, data_dirs["realistic"]), "formatted"
    )


def find_scan_nodes(plan_text: str, table: str) -> list[str]:
    return [node for node in plan_text.split("\n\n") if f"/{table}.parquet]" in node]


def get_shuffle_keys(plan_text: str) -> list[str]:
    """Return the partitioning keys of each shuffle, ordered from the scan upwards."""
    matches = re.findall(r"\) Exchange\n.*\nArguments: \w+\((.*), \d+\), ", plan_text)
    return [re.sub(r"#\d+L?", "", keys) for keys in matches]


@pytest.mark.parametrize("job", [sizing.max_report, sizing.p95_report])
def test_report_scans_archive_once_with_pushdown_and_column_pruning(plan, job):
    plan_text = plan(job)
    (archive_scan,), (price_scan,) = find_scan_nodes(
        plan_text, "metric_archive"
    ), find_scan_nodes(plan_text, "price_list")
    assert (
        "IsNotNull(accountid)" in archive_scan
        and "EqualTo(termtype,OnDemand)" in price_scan
    )
    assert not re.search(
        "file_path|period_time|volumeids|cpucreditbalance", archive_scan
    )
    assert not re.search("Cartesian|NestedLoop|Python", plan_text)


def test_network_report_prunes_nested_schema(plan):
    (docs_scan,) = find_scan_nodes(plan(network.network_report), "network_docs")
    assert "intervals:array<struct<sum:struct<bits_per_second:double>>>" in docs_scan


def test_collector_pushes_down_filters_and_pivots_in_one_aggregation(plan):
    plan_text = plan(metrics.collect_metrics_zero_filled)
    (samples_scan,) = find_scan_nodes(plan_text, "metric_samples")
    assert (
        "GreaterThanOrEqual(sampled_at" in samples_scan
        and "EqualTo(unit,Percent)" in samples_scan
    )
    assert (
        len(get_shuffle_keys(plan_text)) == 3
        and "partial_max(sample_value" in plan_text
    )


@pytest.mark.parametrize(
    "job",
    [
        read_current_rows,
        usage.spiky_machines,
        usage.sustained_cpu_peak,
        usage.spike_free_peak,
        usage.cpu_saturation_episodes,
        usage.credit_exhaustion,
        usage.forecast_cpu,
    ],
)
def test_shuffles_by_machine_once_after_deduplication(plan, job):
    assert get_shuffle_keys(plan(job)) == [
        "period_time, instanceid",
        "instanceid",
        "slot",
        "slot",
    ]


@pytest.mark.parametrize("job", [read_period_rows, metrics.period_statistics])
def test_building_plan_triggers_no_spark_jobs(spark, data_dirs, job):
    spark.sparkContext.setJobGroup(job.__name__, "planning")
    job(spark, data_dirs["realistic"])
    spark.sparkContext.setJobGroup("", "")
    assert spark.sparkContext.statusTracker().getJobIdsForGroup(job.__name__) == []


def test_regional_run_filters_machines_before_aggregation(spark, data_dirs):
    inputs = read_samples_and_machines(spark, data_dirs["realistic"], march_time(31))
    plan_text = get_physical_plan(
        collect_run(*inputs, march_time(31), Collection(region="eu-west-1"))
    )
    assert re.search(
        r"partial_max\(sample_value[^\n]*\n(.*Project.*\n)?.*LeftSemi", plan_text
    )


def test_skewed_machine_is_deduplicated_before_shuffle(spark, data):
    archive_rows = generate_edge_case_tables()["metric_archive"]
    data.add(
        metric_archive=archive_rows
        + [make_archive_row("i-1", march_time(10), 5)]
        * (len(archive_rows) // 2 + 10_000)
    )
    plan_text = get_physical_plan(read_period_rows(spark, data.path), "formatted")
    assert "row_number(), 1, Partial" in plan_text
    assert get_shuffle_keys(plan_text) == [
        "period_time, instanceid",
        "instanceid",
        "slot",
        "slot",
    ]
    assert "StringStartsWith(file_path,metrics/Maximum/)" in plan_text
    daily_df = metrics.daily_usage_rollup(spark, data.path)
    assert_matches_sql(daily_df, data.path, "daily_usage_rollup")


def test_period_statistics_partitions_skewed_period_by_sample_value(spark, data):
    data.add(
        metric_samples=[
            sample("clone", march_time(26), n % 1_000) for n in range(20_000)
        ]
    )
    statistics_df = metrics.period_statistics(spark, data.path)
    assert (
        "sample_value"
        in get_shuffle_keys(get_physical_plan(statistics_df, "formatted"))[0]
    )
    assert_matches_sql(statistics_df, data.path, "period_statistics")
