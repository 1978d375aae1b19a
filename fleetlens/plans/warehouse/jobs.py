"""Entry points for jobs that span multiple warehouse tables."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetlens.functions.documents import allow_duplicate_json_keys
from fleetlens.plans.inputs import read_downloads, read_samples_and_machines
from fleetlens.plans.metrics import collector, history
from fleetlens.plans.metrics.collector import DEFAULT_RUN_TIME
from fleetlens.plans.network import uploads
from fleetlens.plans.prices import downloads
from fleetlens.plans.thresholds import UNDERUSED_CPU
from fleetlens.plans.warehouse import chain, landing, views
from fleetlens.sources.tables import read_table
from fleetlens.sources.warehouse import Warehouse


def refresh_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register the `metrics`, `network` and `prices` directories in `output_dir` as SQL tables.

    New input rows are first loaded into any directory not populated by a collector. External tools
    may add or remove files; each rerun picks up new columns and partitions and drops those that no
    longer exist. Returns row counts and populated columns for every registered partition.
    """
    return landing.describe_columns(_prepare_warehouse(spark, data_dir, output_dir))


def collect_and_refresh_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Run routine ingestion: write all three collectors to one warehouse and refresh its catalog.

    Historical runs from the archive are backfilled into `metrics` first. Returns the row count,
    instance types and maximum CPU, throughput or price for each partition of the registered tables.
    """
    allow_duplicate_json_keys(spark)
    warehouse = Warehouse.for_job(spark, output_dir)
    history.store_archive_as_runs(
        warehouse, read_table(spark, data_dir, "metric_archive")
    )
    collector.store_run(
        warehouse, *read_samples_and_machines(spark, data_dir, run_time), run_time
    )
    uploads.land_documents(warehouse, read_table(spark, data_dir, "speed_tests"))
    downloads.ingest_downloads(warehouse, read_downloads(spark, data_dir))
    landing.refresh_tables(warehouse)
    return landing.summarize_partitions(warehouse)


def save_report_views(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cpu_threshold: float = UNDERUSED_CPU,
) -> DataFrame:
    """Save `max_report`, `p95_report` and `network_report` as SQL views.

    The views query the tables registered by `refresh_catalog` and are not materialized, so they
    reflect new data after each refresh. Returns the union of all three, labeled by `report_name`.
    """
    warehouse = _prepare_warehouse(spark, data_dir, output_dir)
    warehouse.table("region_names").write(read_table(spark, data_dir, "region_names"))
    views.save_reports(warehouse, cpu_threshold)
    return views.read_reports(warehouse)


def collect_and_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    cpu_threshold: float = UNDERUSED_CPU,
) -> DataFrame:
    """Run the nightly job: collect metrics, update prices and build the peak report from both.

    If a stage fails, no report is produced. A restart with the same `output_dir` and `run_time`
    skips completed stages.
    """
    warehouse = Warehouse.for_job(spark, output_dir)
    read_input = partial(read_table, spark, data_dir)
    return chain.run_nightly_pipeline(warehouse, read_input, run_time, cpu_threshold)


def _prepare_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Warehouse:
    warehouse = Warehouse.for_job(spark, output_dir)
    read_input = partial(read_table, spark, data_dir)
    landing.land_tables(warehouse, read_input)
    landing.refresh_tables(warehouse)
    return warehouse
