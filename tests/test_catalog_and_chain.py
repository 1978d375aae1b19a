"""Tests for the catalog refresh and the end-to-end pipeline from raw input to report."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from fleetlens.plans.warehouse import jobs
from fleetlens.sources.schemas import PRICE_FILE_COLUMN_NAMES
from tests import builders as make
from tests.builders import march_time
from tests.compare import get_input_files, tuples


@pytest.fixture
def landed(spark, data, output_dir) -> Path:
    """Return an output directory with the metrics, network and prices tables loaded and registered."""
    data.add(
        metric_archive=[
            make.make_archive_row("a", march_time(18), 1, 22),
            make.make_archive_row("a", march_time(21), 2, 25),
        ],
        network_docs=[make.make_network_doc(1, [1], test_start=None)],
        price_list=[make.make_rate("a", "m5.large", 1.0)],
    )
    jobs.refresh_catalog(spark, data.path, output_dir)
    return Path(output_dir)


def test_refresh_adds_new_partitions_and_columns(spark, data, landed):
    partition_dir = landed / "metrics/Average/2025/03/28"
    partition_dir.mkdir(parents=True)
    pq.write_table(
        pa.table({"instanceid": ["b"], "gpu": ["7"]}), partition_dir / "part-0.parquet"
    )
    partitions = tuples(jobs.refresh_catalog(spark, data.path, str(landed)))
    assert partitions[0] == ("metrics", "Average/2025/03/28", 1, ["gpu", "instanceid"])
    assert tuples(spark.table("fleet.metrics"), "cpuutilization", "gpu") == [
        (None, "7"),
        ("1", None),
        ("2", None),
    ]


def test_refresh_drops_partitions_without_files(spark, data, landed):
    for file in (
        landed / "metrics/statistic=Maximum/year=2025/month=03/day=22"
    ).iterdir():
        file.unlink()
    partitions_df = jobs.refresh_catalog(spark, data.path, str(landed))
    assert tuples(partitions_df, "table_name", "partition_name", "n_rows") == [
        ("metrics", "Maximum/2025/03/25", 1),
        ("network", "unknown", 1),
        ("prices", "all", 1),
    ]
    assert spark.sql("SHOW PARTITIONS fleet.metrics").count() == 1


def test_refresh_rejects_duplicate_partition_directories(spark, data, landed):
    partition_dir = landed / "metrics/Maximum/2025/03/22"
    partition_dir.mkdir(parents=True)
    pq.write_table(pa.table({"instanceid": ["b"]}), partition_dir / "part-0.parquet")
    with pytest.raises(ValueError, match="two folders"):
        jobs.refresh_catalog(spark, data.path, str(landed))


def test_saved_views_reflect_new_data_in_another_session(spark, data, landed):
    jobs.save_report_views(spark, data.path, str(landed), cpu_threshold=1)
    jobs.save_report_views(spark, data.path, str(landed))
    assert tuples(spark.table("fleet.max_report"), "instanceid", "maxcpu") == [("a", 2)]
    new_rows = [
        make.make_archive_row("a", march_time(24), 60, 28),
        make.make_archive_row("b", march_time(21), 59, 25),
    ]
    jobs.refresh_catalog(spark, data.add(metric_archive=new_rows), str(landed))
    new_session = spark.newSession()
    assert tuples(new_session.table("fleet.max_report"), "instanceid", "maxcpu") == [
        ("b", 59)
    ]
    assert tuples(new_session.table("fleet.p95_report"), "p95cpu") == [(59,), (60,)]
    assert tuples(new_session.table("fleet.network_report")) == [
        (1, 1, 1, 1, "us-east-1", "m5.large")
    ]
    assert new_session.table("fleet.metrics").count() == 4


def test_catalog_and_views_read_collector_output_directory(spark, data, output_dir):
    price_row = make.make_rate("r", "m5.large", 0.5)
    header = [PRICE_FILE_COLUMN_NAMES.get(name, name) for name in price_row]
    data.add(
        metric_archive=[
            make.make_archive_row("old", march_time(21), 70),
            make.make_archive_row("gone", march_time(29), 1, 31),
        ],
        metric_samples=[make.sample("a", march_time(30), 10)],
        instance_listings=[make.make_listing("a", march_time(30))],
        speed_tests=[make.make_upload(1, make.make_network_test_output(2, 3))],
        price_lines=make.make_download(1, header, price_row.values()),
    )
    for _ in range(2):
        stored_partitions = tuples(
            jobs.collect_and_refresh_catalog(spark, data.path, output_dir)
        )
        assert stored_partitions == [
            ("metrics", "Maximum/2025/03/25", 1, 1, 70),
            ("metrics", "Maximum/2025/03/31", 1, 1, 10),
            ("network", "2025/03/26", 1, 1, 3e9),
            ("prices", "all", 1, 1, 0.5),
        ]
    for table_name, file_format in [
        ("metrics", "parquet"),
        ("network", "json"),
        ("prices", "parquet"),
    ]:
        direct_df = spark.read.load(f"{output_dir}/{table_name}", file_format)
        assert direct_df.count() == spark.table(f"fleet.{table_name}").count()
    refreshed_partitions = tuples(jobs.refresh_catalog(spark, data.path, output_dir))
    assert [row[:3] for row in refreshed_partitions] == [
        row[:3] for row in stored_partitions
    ]
    reports_df = jobs.save_report_views(spark, data.path, output_dir)
    assert tuples(reports_df, "report_name", "instanceid", "priceperunit", "max") == [
        ("max_report", "a", 0.5, None),
        ("network_report", None, None, 3),
        ("p95_report", "a", 0.5, None),
        ("p95_report", "old", 0.5, None),
    ]


def test_restarted_pipeline_skips_completed_stages(spark, data, warehouse, output_dir):
    data.add(
        metric_samples=[make.sample("a", march_time(30), 10)],
        instance_listings=[make.make_listing("a", march_time(30))],
        price_list=[make.make_rate("r1", "m5.large", 1.0)],
    )
    with pytest.raises(AnalysisException, match="price_lines"):
        jobs.collect_and_report(spark, data.path, output_dir)
    metric_files = get_input_files(warehouse.table("metrics").read())
    assert not warehouse.table("current_prices").exists()

    report_df = jobs.collect_and_report(spark, data.add(price_lines=[]), output_dir)
    assert tuples(report_df, "instanceid", "priceperunit", "maxcpu") == [
        ("a", 1.0, 10.0)
    ]
    assert get_input_files(warehouse.table("metrics").read()) == metric_files
    assert (
        spark.table("fleet.metrics").count()
        == spark.table("fleet.current_prices").count()
        == 1
    )
    assert get_input_files(
        jobs.collect_and_report(spark, data.path, output_dir)
    ) == get_input_files(report_df)
