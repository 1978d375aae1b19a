"""Land the metrics, network and price tables as files and keep their catalog entries in sync.

Partition columns are inferred from directory depth, so the collector path
'metrics/Maximum/2025/03/31' maps to 'metrics/statistic=Maximum/year=2025/month=03/day=31'.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    col,
    count,
    count_distinct,
    expr,
    lit,
    split,
    timestamp_seconds,
    when,
)

from fleetlens.functions.clock import utc_date
from fleetlens.functions.numbers import is_finite
from fleetlens.functions.run_paths import parse_run_path
from fleetlens.plans.metrics.collector import metrics_table
from fleetlens.plans.network.uploads import network_table
from fleetlens.sources.catalog import quote_name
from fleetlens.sources.deliveries import copy_new_partitions
from fleetlens.sources.layout import Layout
from fleetlens.sources.warehouse import Warehouse

_DATE_PARTS = ["year", "month", "day"]
LAYOUTS = {
    "metrics": Layout(["statistic", *_DATE_PARTS]),
    "network": Layout(_DATE_PARTS),
    "prices": Layout(),
}

# Glob patterns that identify each collector job's output, and the table that the job writes.
_COLLECTOR_TABLES = {
    "metrics": ("statistic=*/run_date=*", metrics_table),
    "network": ("account_id=*", network_table),
}

# Marks a table directory as owned by `land_tables`.
_LANDING_STARTED_MARKER = "landing-begun"


def land_tables(warehouse: Warehouse, read_input: Callable[[str], DataFrame]) -> None:
    """Incrementally load the three tables, writing only partitions affected by new input files.

    `read_input` returns an input table by name. Directories created by a collector or another
    tool are skipped.
    """

    def add_metric_partitions(df: DataFrame) -> DataFrame:
        path = parse_run_path("file_path")
        return df.withColumns(
            {
                "statistic": path["statistic"],
                **_date_partition_columns(path["run_date"]),
            }
        )

    def add_network_partitions(df: DataFrame) -> DataFrame:
        return df.withColumns(
            _date_partition_columns(utc_date(timestamp_seconds("test_start.timesecs")))
        )

    for name, input_name, add_partitions in [
        ("metrics", "metric_archive", add_metric_partitions),
        ("network", "network_docs", add_network_partitions),
        ("prices", "price_list", lambda df: df),
    ]:
        table = warehouse.table(name, LAYOUTS[name])
        if table.exists() and not table.has_finished(_LANDING_STARTED_MARKER):
            continue
        table.mark_finished(_LANDING_STARTED_MARKER)
        copy_new_partitions(table, read_input(input_name), add_partitions)


def refresh_tables(warehouse: Warehouse) -> None:
    """Sync the catalog schema and partitions of the three tables with their files."""
    for name, layout in LAYOUTS.items():
        table_location = warehouse.location / name
        pattern, get_collector_table = _COLLECTOR_TABLES.get(name, (None, None))
        if pattern and table_location.holds(pattern):
            get_collector_table(warehouse).register()
        elif warehouse.table(name).exists() or warehouse.table(name).has_finished(
            _LANDING_STARTED_MARKER
        ):
            warehouse.catalog_table(name).discover(table_location, layout.partition_by)


def describe_columns(warehouse: Warehouse) -> DataFrame:
    """Return the row count and populated columns for each registered table and partition."""

    def build_populated_column_aggs(name: str, df: DataFrame) -> list[Column]:
        columns = sorted(set(df.columns) - set(LAYOUTS[name].partition_by))
        populated = [when(count(quote_name(column)) > 0, column) for column in columns]
        return [array_compact(array(*populated)).alias("column_names")]

    return _aggregate_by_partition(warehouse, build_populated_column_aggs)


def summarize_partitions(warehouse: Warehouse) -> DataFrame:
    """Return the row count, instance type count and maximum value per collector table partition."""

    def build_summary_aggs(name: str, df: DataFrame) -> list[Column]:
        def column_or_null(column: str) -> Column:
            return col(column) if column in df.columns else lit(None).cast("double")

        max_throughput = array_max(F.filter("intervals.sum.bits_per_second", is_finite))
        type_col, value_col = {
            "metrics": ("instancetype", "cpuutilization"),
            "network": ("instanceType", max_throughput),
            "prices": (column_or_null("instance_type"), column_or_null("priceperunit")),
        }[name]
        return [
            count_distinct(type_col).alias("n_types"),
            F.max(value_col).alias("max_value"),
        ]

    return _aggregate_by_partition(warehouse, build_summary_aggs)


def _date_partition_columns(date_col: Column) -> dict[str, Column]:
    parts = split(date_col.cast("string"), "-")
    return {name: parts[index] for index, name in enumerate(_DATE_PARTS)}


def _aggregate_by_partition(
    warehouse: Warehouse, build_aggs: Callable[[str, DataFrame], list[Column]]
) -> DataFrame:
    summary_dfs = []
    for name, layout in LAYOUTS.items():
        df = warehouse.catalog_table(name).read()
        partition_cols = list(layout.partition_by)
        for date_col in (
            {"run_date", "upload_date"}.intersection(df.columns)
            if partition_cols
            else []
        ):
            partition_cols[-len(_DATE_PARTS) :] = [
                f"translate(string({date_col}), '-', '/')"
            ]
        partition_expr = " || '/' || ".join(partition_cols) or "'all'"
        group_keys = [
            f"'{name}' AS table_name",
            f"coalesce({partition_expr}, 'unknown') AS partition_name",
        ]
        grouped = df.groupBy(*map(expr, group_keys))
        summary_dfs.append(
            grouped.agg(count("*").alias("n_rows"), *build_aggs(name, df))
        )
    return reduce(lambda left, right: left.union(right), summary_dfs)
