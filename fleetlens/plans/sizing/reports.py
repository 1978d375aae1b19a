"""Right-sizing reports based on peak and 95th percentile utilization.

Both reports accept string or numeric metrics, scan them once, and aggregate to one row per
machine, tag string, instance type and availability zone before joining prices.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, percentile_approx

from fleetlens.functions.machines import region_of
from fleetlens.functions.rates import COUNTER_SECONDS
from fleetlens.functions.run_paths import is_run_path, parse_run_path
from fleetlens.plans.metrics.archive import filter_by_statistic, with_load_metrics
from fleetlens.plans.prices.offers import (
    OFFER_KEY,
    VARIANT_COLUMNS,
    get_standard_offers,
)
from fleetlens.plans.thresholds import PERCENTILE_ACCURACY, UNDERUSED_CPU
from fleetlens.sources.scratch import materialize

REPORT_KEY = ["instanceid", "instancetags", "instancetype", "az"]

# Maps each report column suffix to its source metric column.
REPORT_METRICS = {"cpu": "cpu", "iops": "iops", "network": "mbps"}


def max_report(
    metrics: DataFrame,
    standard_offers: DataFrame,
    cpu_threshold: float = UNDERUSED_CPU,
    counter_seconds: int = COUNTER_SECONDS,
) -> DataFrame:
    """Return peak metrics and standard offers for machines with peak CPU below the threshold."""
    load_metrics = with_load_metrics(
        metrics.filter("accountid IS NOT NULL"), counter_seconds
    )
    peaks = load_metrics.groupBy(*REPORT_KEY).agg(*_peak_aggs())
    return _join_standard_offers(
        _filter_underused(peaks, cpu_threshold), standard_offers, "max"
    )


def build_latest_run_report(
    archive: DataFrame, standard_offers: DataFrame, cpu_threshold: float = UNDERUSED_CPU
) -> DataFrame:
    """Build the peak report from the latest run of Maximum statistics per account and region."""
    load_metrics = with_load_metrics(
        filter_by_statistic(archive, "Maximum").filter("accountid IS NOT NULL")
    )
    file_peaks = materialize(
        load_metrics.groupBy(*REPORT_KEY, "accountid", "file_path").agg(*_peak_aggs())
    )
    run_peaks = file_peaks.filter(is_run_path("file_path")).withColumns(
        {
            "run_date": parse_run_path("file_path")["run_date"],
            "region_code": region_of("az"),
        }
    )
    latest_runs = run_peaks.groupBy("accountid", "region_code").agg(
        F.max("run_date").alias("run_date")
    )
    peaks = (
        run_peaks.join(latest_runs, latest_runs.columns, "semi")
        .groupBy(*REPORT_KEY, "run_date")
        .agg(*_peak_aggs())
    )
    return _join_standard_offers(
        _filter_underused(peaks, cpu_threshold), standard_offers, "max", "run_date"
    )


def p95_report(
    metrics: DataFrame,
    standard_offers: DataFrame,
    accuracy: int = PERCENTILE_ACCURACY,
    counter_seconds: int = COUNTER_SECONDS,
) -> DataFrame:
    """Return p95 metrics and standard offers for every priced machine.

    Percentiles are approximated with a bounded-size sketch. The relative rank error is at most
    1 / accuracy, and results are exact for groups with fewer than accuracy / 2 rows.
    """
    load_metrics = with_load_metrics(
        metrics.filter("accountid IS NOT NULL"), counter_seconds
    )
    p95_aggs = (
        percentile_approx(name, 0.95, accuracy).alias(name)
        for name in REPORT_METRICS.values()
    )
    return _join_standard_offers(
        load_metrics.groupBy(*REPORT_KEY).agg(*p95_aggs), standard_offers, "p95"
    )


def find_unpriced_machines(
    metrics: DataFrame, prices: DataFrame, regions: DataFrame
) -> DataFrame:
    """Return machines excluded from the reports for a missing account or price, with the reason."""

    def flag_distinct_keys(df: DataFrame, flag_col: str, *keys: str) -> DataFrame:
        return df.selectExpr(*keys, f"true AS {flag_col}").distinct()

    reason_expr = """
        CASE WHEN NOT has_account THEN 'no_account'
             WHEN has_region IS NULL THEN 'unknown_region'
             WHEN has_type IS NULL THEN 'unknown_type'
             WHEN has_offer IS NULL THEN 'no_standard_offer' END AS reason
    """
    return (
        with_load_metrics(metrics)
        .groupBy("instanceid", "instancetype", "az")
        .agg(
            expr("bool_or(accountid IS NOT NULL) AS has_account"),
            count("*").alias("n_rows"),
            F.max("cpu").alias("maxcpu"),
        )
        .withColumn("region_code", region_of("az"))
        .join(
            flag_distinct_keys(regions, "has_region", "region_code"),
            "region_code",
            "left",
        )
        .join(
            flag_distinct_keys(prices, "has_type", "instance_type AS instancetype"),
            "instancetype",
            "left",
        )
        .join(
            flag_distinct_keys(
                get_standard_offers(prices, regions), "has_offer", *OFFER_KEY
            ),
            OFFER_KEY,
            "left",
        )
        .selectExpr("instanceid", "instancetype", "az", reason_expr, "n_rows", "maxcpu")
        .filter("reason IS NOT NULL")
    )


def _peak_aggs() -> list[Column]:
    return [F.max(name).alias(name) for name in REPORT_METRICS.values()]


def _filter_underused(peaks: DataFrame, cpu_threshold: float) -> DataFrame:
    """Keep a machine's rows only if its peak CPU across all of them is below the threshold."""
    machine_peak = F.max("cpu").over(Window.partitionBy("instanceid"))
    return peaks.withColumn("underused", machine_peak < cpu_threshold).filter(
        "underused AND instanceid IS NOT NULL"
    )


def _join_standard_offers(
    aggregates: DataFrame, standard_offers: DataFrame, prefix: str, *extra_cols: str
) -> DataFrame:
    variants = standard_offers.select(*OFFER_KEY, *VARIANT_COLUMNS).distinct()
    return (
        aggregates.withColumn("region_code", region_of("az"))
        .join(variants, OFFER_KEY)
        .select(
            "az",
            "instancetype",
            *VARIANT_COLUMNS,
            "instanceid",
            *(
                col(name).alias(prefix + suffix)
                for suffix, name in REPORT_METRICS.items()
            ),
            "instancetags",
            *extra_cols,
        )
        .withColumnRenamed("storage_text", "storage")
    )
