"""Test the peak, percentile and throughput reports against hand-computed results."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetlens.plans.metrics.jobs import collect_metrics, retype_metrics
from fleetlens.plans.network import jobs as network
from fleetlens.plans.prices.jobs import ingest_price_list
from fleetlens.plans.sizing import jobs as sizing
from fleetlens.plans.warehouse.jobs import refresh_catalog
from fleetlens.plans.warehouse.views import create_views
from tests import builders as make
from tests.builders import make_archive_row, march_time, make_rate
from tests.compare import percentile, records, tuples

MEBIBYTE_PER_SECOND = 60 * 1024 * 1024
OFFER = {
    "RateCode": "r1",
    "TermType": "OnDemand",
    "serviceCode": "AmazonEC2",
    "Location": "US East (N. Virginia)",
    "Instance Type": "m5.large",
    "Tenancy": "Shared",
    "Operating System": "Linux",
    "Pre Installed S/W": "NA",
    "Storage": "EBS only",
    "PricePerUnit": "0.096",
}


@pytest.fixture
def fleet(data) -> str:
    return data.add(
        metric_archive=[
            make_archive_row(
                "low", march_time(21), 10, diskreadops=60, networkin=MEBIBYTE_PER_SECOND
            ),
            make_archive_row(
                "low", march_time(22), "9.5", diskreadops=60, diskwriteops=60
            ),
            make_archive_row(
                "low", march_time(23), "nan", diskreadops=6000, diskwriteops="nan"
            ),
            make_archive_row("at-threshold", march_time(21), 60),
            make_archive_row("retagged", march_time(21), 59, instancetags="a"),
            make_archive_row("retagged", march_time(22), 61, instancetags="b"),
            make_archive_row("no-cpu", march_time(21), None),
            make_archive_row("no-account", march_time(21), 5, accountid=None),
            make_archive_row("no-region", march_time(21), 5, az="ap-east-1a"),
            make_archive_row("no-type", march_time(21), 5, instancetype="t9.none"),
            make_archive_row("no-offer", march_time(21), 5, az="eu-west-1a"),
        ],
        price_list=[
            make_rate("r1", "m5.large", 0.096),
            make_rate("r1", "m5.large", 0.096),
            make_rate("r2", "m5.large", 0.05, termtype="Reserved"),
            make_rate(
                "r3",
                "m5.large",
                0.2,
                operating_system="Windows",
                location_name="EU (Ireland)",
            ),
            make_rate("r4", "m5.large", 0.3, location_name="Mars"),
        ],
    )


def test_max_report_keeps_machines_with_all_rows_below_threshold(spark, fleet):
    assert records(sizing.max_report(spark, fleet)) == [
        {
            "az": "us-east-1a",
            "instancetype": "m5.large",
            "vcpu": 2,
            "memory": "8 GiB",
            "storage": "EBS only",
            "network_performance": "Up to 10 Gigabit",
            "processor_architecture": "64-bit",
            "priceperunit": 0.096,
            "instanceid": "low",
            "maxcpu": 10.0,
            "maxiops": 2.0,
            "maxnetwork": 8.0,
            "instancetags": "",
        }
    ]


def test_max_report_accepts_custom_threshold(spark, fleet):
    report_df = sizing.max_report(spark, fleet, cpu_threshold=61)
    assert tuples(report_df, "instanceid") == [("at-threshold",), ("low",)]


def test_max_report_returns_one_row_per_distinct_offer(spark, data, fleet):
    data.add(
        price_list=[make_rate("r5", "m5.large", 0.0), make_rate("r6", "m5.large", None)]
    )
    assert tuples(sizing.max_report(spark, fleet), "priceperunit") == [
        (None,),
        (0.0,),
        (0.096,),
    ]


def test_p95_report_lists_every_priced_machine(spark, fleet):
    columns = ["instanceid", "instancetags", "p95cpu", "p95iops", "p95network"]
    assert tuples(sizing.p95_report(spark, fleet), *columns) == [
        ("at-threshold", "", 60, 0, 0),
        ("low", "", 10, 2, 8),
        ("no-cpu", "", None, 0, 0),
        ("retagged", "a", 59, 0, 0),
        ("retagged", "b", 61, 0, 0),
    ]


def test_unpriced_machines_have_exclusion_reason(spark, fleet):
    assert tuples(sizing.unpriced_machines(spark, fleet), "instanceid", "reason") == [
        ("no-account", "no_account"),
        ("no-offer", "no_standard_offer"),
        ("no-region", "unknown_region"),
        ("no-type", "unknown_type"),
    ]


def test_reports_can_deduplicate_overlapping_runs_and_filter_by_statistic(spark, data):
    data.add(
        metric_archive=[
            *make.make_archive_series("i-1", march_time(21), [50] + [10] * 19),
            make_archive_row("i-1", march_time(21), 50, run_day=22),
            make_archive_row(
                "i-1", march_time(21), 30, file_path=make.make_run_path(25, "Average")
            ),
        ],
        price_list=[make_rate("r1", "m5.large", 0.096)],
    )
    deduped_df = sizing.p95_report(spark, data.path, count_overlaps_once=True)
    assert tuples(deduped_df, "p95cpu") == [(30,)]
    deduped_max_df = sizing.p95_report(
        spark, data.path, "Maximum", count_overlaps_once=True
    )
    assert tuples(deduped_max_df, "p95cpu") == [(10,)]
    assert tuples(sizing.p95_report(spark, data.path), "p95cpu") == [(50,)]
    assert tuples(
        sizing.max_report(spark, data.path, statistic="Average"), "maxcpu"
    ) == [(30,)]


def test_network_report_is_ordered_and_skips_tests_without_intervals(spark, data):
    data.add(
        network_docs=[
            make.make_network_doc(1, [1, 2, 3]),
            make.make_network_doc(2, [], instancetype="c5.large"),
            make.make_network_doc(3, [4], region_code="eu-west-1"),
            make.make_network_doc(4, None, instancetype="z"),
            make.make_network_doc(5, None, instancetype="a1.large", intervals=[None]),
        ]
    )
    assert network.network_report(spark, data.path).collect() == [
        (4, 4, 4, 4, "eu-west-1", "m5.large"),
        (None, None, None, None, "us-east-1", "a1.large"),
        (1, 3, 2, 3, "us-east-1", "m5.large"),
    ]
    full_runs_df = network.network_report_full_runs(spark, data.path, n_intervals=3)
    assert full_runs_df.collect() == [("us-east-1", "m5.large", 1, 1, 3, 2, 3)]


def test_network_p95_rank_error_is_within_one_percent_for_large_group(spark, data):
    values = [n * 7919 % 100_003 for n in range(100_000)]
    for part in range(4):
        data.add(
            network_docs=[
                make.make_network_doc(n, values[n::400]) for n in range(part, 400, 4)
            ]
        )
    (row,) = records(network.network_report(spark, data.path))
    assert percentile(values, 94) <= row["p95"] <= percentile(values, 96)


def test_overlapping_runs_are_deduplicated_per_statistic(spark, data):
    rows = [
        make_archive_row("i-1", march_time(21), cpu, day)
        for day, cpu in [(22, 99), (25, 90)]
    ]
    rows.append(
        make_archive_row(
            "i-1", march_time(21), 2, file_path=make.make_run_path(25, "Minimum")
        )
    )
    data.add(metric_archive=rows, price_list=[make_rate("a", "m5.large", 1.0)])
    report_df = sizing.p95_report(spark, data.path, count_overlaps_once=True)
    assert tuples(report_df, "p95cpu") == [(90,)]


def test_reports_run_on_ingestion_job_output(spark, data, output_dir):
    data.add(
        metric_samples=[
            make.sample("i-1", march_time(30), 12.5),
            make.sample("i-2", march_time(30), 80),
        ],
        instance_listings=[
            make.make_listing("i-1", march_time(30)),
            make.make_listing("i-2", march_time(30)),
        ],
        price_lines=make.make_download(1, OFFER.keys(), OFFER.values()),
        speed_tests=[make.make_upload(1, make.make_network_test_output(1, 3))],
    )
    for job in (collect_metrics, ingest_price_list, network.land_network_tests):
        job(spark, data.path, output_dir)

    columns = ["instanceid", "storage", "priceperunit", "maxcpu"]
    for report in (sizing.max_report, sizing.max_report_latest_run):
        assert tuples(report(spark, output_dir), *columns) == [
            ("i-1", "EBS only", 0.096, 12.5)
        ]
    assert tuples(sizing.top_waste_per_account(spark, output_dir), "hours") == [(0.5,)]
    assert tuples(network.network_report(spark, output_dir), "min", "max") == [(1, 3)]


@pytest.fixture
def collector_files(tmp_path) -> str:
    """Create a directory of single-node collector output with date-based paths and schema drift."""

    def prepare_path(relative_path: str):
        (tmp_path / relative_path).parent.mkdir(parents=True, exist_ok=True)
        return tmp_path / relative_path

    labels = {
        "accountId": "1",
        "az": "us-east-1a",
        "instanceId": "i-1",
        "instanceType": "m5.large",
    }
    runs = {
        22: {"timestamp": str(march_time(21)), "CPUUtilization": "9.5"},
        25: {
            "timestamp": str(march_time(24)),
            "DiskReadOps": "60.0",
            "DiskWriteOps": "60.0",
        },
    }
    for day, metrics in runs.items():
        pq.write_table(
            pa.Table.from_pylist([metrics | labels]),
            prepare_path(make.make_run_path(day)),
        )
    offer = {name.lower().replace(" ", "_"): value for name, value in OFFER.items()}
    pq.write_table(pa.Table.from_pylist([offer]), prepare_path("prices/part-0.parquet"))
    doc = json.loads(
        make.make_network_test_output(2, 4, instanceType="m5.large", region="us-east-1")
    )
    prepare_path("network/2025/03/21/m5.large.json").write_text(json.dumps(doc) + "\n")
    return str(tmp_path)


def test_reports_run_on_existing_collector_files(spark, collector_files):
    input_dir = collector_files
    assert tuples(
        sizing.max_report(spark, input_dir), "maxcpu", "maxiops", "maxnetwork"
    ) == [(9.5, 2.0, None)]
    assert tuples(
        retype_metrics(spark, input_dir), "period_time", "run_date", "file_region"
    ) == [
        (march_time(21), march_time(22).date(), "us-east-1"),
        (march_time(24), march_time(25).date(), "us-east-1"),
    ]
    assert tuples(network.network_report(spark, input_dir)) == [
        (2, 4, 3, 4, "us-east-1", "m5.large")
    ]


def test_refresh_catalog_registers_existing_collector_files(spark, collector_files):
    partitions_df = refresh_catalog(spark, collector_files, collector_files)
    assert tuples(partitions_df, "table_name", "partition_name") == [
        ("metrics", "Maximum/2025/03/22"),
        ("metrics", "Maximum/2025/03/25"),
        ("network", "2025/03/21"),
        ("prices", "all"),
    ]
    throughput_df = spark.sql(
        "SELECT intervals.sum.bits_per_second FROM fleet.network WHERE day = '21'"
    )
    assert tuples(throughput_df) == [([2e9, 4e9],)]


def test_views_support_ad_hoc_sql_queries(spark, collector_files):
    create_views(spark, collector_files)
    query = """
        SELECT max(CPUUtilization) / 2, min(priceperunit), max(size(intervals))
        FROM metrics
        JOIN network USING (instanceType)
        JOIN region_names ON region_code = region
        JOIN prices ON instance_type = instanceType AND location = location_name
        WHERE `pre_installed_s/w` = 'NA'
    """
    assert tuples(spark.sql(query)) == [(4.75, 0.096, 2)]
