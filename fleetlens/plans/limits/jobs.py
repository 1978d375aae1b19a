"""Entry points for service limit jobs."""

from pyspark.sql import DataFrame, SparkSession

from fleetlens.plans.inputs import read_limit_readings
from fleetlens.plans.limits import export, readings
from fleetlens.sources.scratch import materialize
from fleetlens.sources.tables import read_table
from fleetlens.sources.warehouse import Warehouse


def export_service_limits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    check_ids: str = ",".join(readings.SERVICE_LIMIT_CHECKS),
) -> DataFrame:
    """Write each account's service limits and their usage as one fully quoted CSV file.

    `check_ids` is a comma-separated list. Each account is exported from its latest run in which all
    of these checks finished refreshing, so a file never mixes stale and fresh values. Overwrites
    the previous export in the `limits` table and returns the exported resources.
    """
    checks = read_table(spark, data_dir, "limit_checks")
    requested_ids = [check_id.strip() for check_id in check_ids.split(",")]
    resources = materialize(
        export.get_latest_completed_resources(checks, requested_ids)
    )
    export.write_export(Warehouse.for_job(spark, output_dir), resources)
    return resources


def limit_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """List limits at 80% utilization or higher, with their headroom and when high usage began.

    Raise these limits before replacing machines, since old and new machines briefly run together.
    """
    return readings.find_high_usage_limits(read_limit_readings(spark, data_dir))


def limit_exhaustion_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast days to exhaustion for limits with growing usage, to request increases in time.

    The growth rate is the linear regression slope of usage and requires at least three readings.
    """
    return readings.forecast_exhaustion(read_limit_readings(spark, data_dir))
