"""CSV export of each account's service limits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, expr

from fleetlens.functions.clock import utc_date
from fleetlens.operators.partitioning import repartition_fixed
from fleetlens.plans.limits.readings import (
    IS_REFRESHED,
    METADATA_COLUMNS,
    explode_flagged_resources,
)
from fleetlens.sources.layout import LOSSLESS_CSV_OPTIONS, Layout
from fleetlens.sources.warehouse import StoredTable, Warehouse

# Exported column names, in the same order as METADATA_COLUMNS.
CSV_HEADER = ["region", "serviceName", "checkName", "limit", "usage", "status"]


def get_export_table(warehouse: Warehouse) -> StoredTable:
    """Return the export table: one CSV file per account, partitioned by account and check date."""
    schema = (
        f"{' string, '.join(CSV_HEADER)} string, account_id string, created_date date"
    )
    options = {**LOSSLESS_CSV_OPTIONS, "quoteAll": "true"}
    layout = Layout(
        ["account_id", "created_date"], "csv", options, schema, list_partitions=False
    )
    return warehouse.table("limits", layout)


def get_latest_completed_resources(
    checks: DataFrame, check_ids: Sequence[str]
) -> DataFrame:
    """Return flagged resources from each account's latest run with all given checks completed."""
    requested_checks = checks.filter(col("check_id").isin(*check_ids))
    latest_completed_runs = (
        requested_checks.groupBy("account_id", "checked_at")
        .agg(every(expr(IS_REFRESHED)).alias("ready"))
        .filter("ready")
        .groupBy("account_id")
        .agg(F.max("checked_at").alias("checked_at"))
    )
    latest_checks = requested_checks.join(
        latest_completed_runs, ["account_id", "checked_at"], "semi"
    )
    return (
        explode_flagged_resources(latest_checks)
        .distinct()
        .withColumn("created_date", utc_date("checked_at"))
        .drop("checked_at")
    )


def write_export(warehouse: Warehouse, resources: DataFrame) -> None:
    """Overwrite the previous export with the given flagged resources."""
    export_cols = (
        col(name).alias(header) for name, header in zip(METADATA_COLUMNS, CSV_HEADER)
    )
    sorted_resources = repartition_fixed(
        resources, ["account_id"]
    ).sortWithinPartitions("account_id", "created_date", "check_id", "item_no")
    get_export_table(warehouse).write(
        sorted_resources.select(*export_cols, "account_id", "created_date")
    )
