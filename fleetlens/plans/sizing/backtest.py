"""Backtesting of downsizing recommendations against subsequent CPU load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, struct

from fleetlens.functions.clock import utc_date
from fleetlens.functions.machines import region_of
from fleetlens.functions.numbers import nearest_rank_percentile
from fleetlens.functions.run_paths import is_run_path, parse_run_path
from fleetlens.plans.metrics.archive import (
    repartition_by_machine,
    filter_by_statistic,
    period_rows,
    with_load_metrics,
)
from fleetlens.plans.sizing.recommendations import with_downsize_target
from fleetlens.plans.thresholds import HOURS_PER_MONTH, UNDERUSED_CPU

_RECOMMENDATION_KEY = ["instanceid", "run_date", "instancetype", "region_code"]


def backtest_recommendations(
    archive: DataFrame, offers: DataFrame, target_cpu: float = UNDERUSED_CPU
) -> DataFrame:
    """Project later CPU readings onto the type recommended for each machine, run and basis.

    Readings are joined as one array per machine rather than row by row. The array's size is bounded
    by the number of periods in the date range.
    """
    recommendations = with_downsize_target(
        _compute_sizing_cpu(archive), offers, "sizing_cpu", target_cpu
    )
    reading = struct(utc_date("period_time").alias("day"), "cpu")
    readings = (
        period_rows(archive)
        .filter("cpu IS NOT NULL")
        .groupBy("instanceid", "instancetype")
        .agg(collect_list(reading).alias("readings"))
    )
    loads_expr = (
        "transform(filter(readings, r -> r.day >= run_date), r -> r.cpu * vcpu)"
    )
    return (
        recommendations.join(readings, ["instanceid", "instancetype"], "left")
        .withColumn("loads", expr(f"coalesce({loads_expr}, array())"))
        .selectExpr(
            *_RECOMMENDATION_KEY,
            "basis",
            "sizing_cpu",
            "target.instancetype AS target_type",
            f"{HOURS_PER_MONTH} * (price - target.price) AS monthly_saving",
            "bigint(size(loads)) AS n_later",
            f"bigint(size(filter(loads, load -> load >= {target_cpu}D * target.vcpu))) AS n_tight",
            "bigint(size(filter(loads, load -> load >= 100D * target.vcpu))) AS n_overloaded",
            "array_max(loads) / target.vcpu AS later_peak_cpu",
        )
    )


def _compute_sizing_cpu(archive: DataFrame) -> DataFrame:
    """Compute `sizing_cpu` per machine and run, with one row for each `basis` (peak and p95)."""
    runs = filter_by_statistic(archive, "Maximum").filter("accountid IS NOT NULL")

    def select_cpu_readings(df: DataFrame) -> DataFrame:
        load_metrics = with_load_metrics(df.filter(is_run_path("file_path")))
        return load_metrics.select(
            "instanceid", "file_path", "period_time", "instancetype", "az", "cpu"
        )

    return (
        repartition_by_machine(
            runs, select_cpu_readings, lambda hot_key_rows: hot_key_rows.distinct()
        )
        .distinct()
        .withColumn("run_date", parse_run_path("file_path")["run_date"])
        .withColumn("region_code", region_of("az"))
        .groupBy(*_RECOMMENDATION_KEY)
        .agg(
            F.max("cpu").alias("peak"), nearest_rank_percentile("cpu", 95).alias("p95")
        )
        .unpivot(_RECOMMENDATION_KEY, ["peak", "p95"], "basis", "sizing_cpu")
    )
