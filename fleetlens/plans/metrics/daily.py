"""Daily usage per machine, refreshed incrementally as overlapping runs revise earlier days."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, max_by

from fleetlens.functions.clock import parse_date, utc_date
from fleetlens.functions.numbers import nearest_rank_percentile
from fleetlens.plans.metrics.archive import (
    period_date_string,
    filter_by_statistic,
    period_rows,
)
from fleetlens.sources.deliveries import iter_pending_deliveries
from fleetlens.sources.layout import Layout
from fleetlens.sources.warehouse import Warehouse


def aggregate_daily_usage(periods: DataFrame) -> DataFrame:
    """Aggregate CPU, disk and network metrics per machine and day."""
    # Repartitioning first is cheaper: map-side aggregation would build a percentile buffer per row.
    repartitioned = periods.repartition("instanceid")
    return repartitioned.groupBy(
        "instanceid", utc_date("period_time").alias("usage_date")
    ).agg(
        max_by("instancetype", "period_time").alias("instancetype"),
        count("*").cast("int").alias("n_periods"),
        count("cpu").cast("int").alias("n_cpu"),
        F.max("cpu").alias("max_cpu"),
        avg("cpu").alias("avg_cpu"),
        nearest_rank_percentile("cpu", 95).alias("p95_cpu"),
        F.max("iops").alias("max_iops"),
        F.max("mbps").alias("max_mbps"),
    )


def refresh_daily_usage(warehouse: Warehouse, archive: DataFrame) -> DataFrame:
    """Incrementally refresh `daily_usage` from the archive and return the full table.

    Only days with rows in new or rewritten files are recomputed, regardless of their age. Days no
    longer in the archive are left unchanged.
    """
    table = warehouse.table("daily_usage", Layout(["usage_date"]))
    for _, incoming in iter_pending_deliveries(table, archive):
        distinct_days = (
            filter_by_statistic(incoming, "Maximum")
            .select(period_date_string().alias("day"))
            .distinct()
        )
        days = sorted(
            str(day)
            for (day,) in distinct_days.select(parse_date("day")).dropna().collect()
        )
        # The lower bound lets the scan skip the files of older runs.
        is_affected = (
            col("period_time") >= min(days, default="")
        ) & period_date_string().isin(days)
        usage = aggregate_daily_usage(period_rows(archive.filter(is_affected)))
        table.write(usage.hint("rebalance", "usage_date"), [(day,) for day in days])
    table.register()
    return table.read(schema=aggregate_daily_usage(period_rows(archive)).schema)
