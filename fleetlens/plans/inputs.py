"""Shared readers that load and prepare job inputs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetlens.functions.clock import as_utc
from fleetlens.plans.inventory.listings import running_machines
from fleetlens.plans.limits.readings import limit_readings
from fleetlens.plans.metrics.archive import (
    filter_to_latest_type,
    aggregate_machine_usage,
    period_rows,
    with_tag_digests,
    restore_long_tags,
)
from fleetlens.plans.metrics.collector import get_running_machines_as_of
from fleetlens.plans.prices.downloads import Downloads
from fleetlens.plans.prices.offers import list_offers
from fleetlens.sources.tables import read_table


def read_samples_and_listings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the raw metric samples and the inventory listings that describe their machines."""
    samples = read_table(spark, data_dir, "metric_samples")
    return samples, read_table(spark, data_dir, "instance_listings")


def read_samples_and_machines(
    spark: SparkSession, data_dir: str, run_time: datetime
) -> tuple[DataFrame, DataFrame]:
    """Read the raw metric samples and the machines in scope for a collector run at `run_time`."""
    samples, listings = read_samples_and_listings(spark, data_dir)
    return samples, get_running_machines_as_of(listings, as_utc(run_time))


def read_running_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest listing for each machine whose last known state is running."""
    return running_machines(read_table(spark, data_dir, "instance_listings"))


def read_limit_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the value and usage of each service limit at each check."""
    return limit_readings(read_table(spark, data_dir, "limit_checks"))


def read_period_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the metric archive as one row per machine and half-hour period."""
    return period_rows(read_table(spark, data_dir, "metric_archive"))


def read_current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the half-hour periods for each machine's latest instance type."""
    return filter_to_latest_type(read_period_rows(spark, data_dir))


def read_machine_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each machine's hours, peak metrics and p95 CPU for its latest instance type."""
    archive = read_table(spark, data_dir, "metric_archive")
    usage = aggregate_machine_usage(
        filter_to_latest_type(period_rows(with_tag_digests(archive)))
    )
    return restore_long_tags(usage, archive)


def read_prices_and_regions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the price list and the location-to-region lookup table."""
    return read_table(spark, data_dir, "price_list"), read_table(
        spark, data_dir, "region_names"
    )


def read_list_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the list price offers, one per instance type and region."""
    return list_offers(*read_prices_and_regions(spark, data_dir))


def read_downloads(spark: SparkSession, data_dir: str) -> Downloads:
    """Read the downloaded price files, split into headers and records."""
    return Downloads.from_lines(read_table(spark, data_dir, "price_lines"))
