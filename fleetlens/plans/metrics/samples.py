"""Filter raw monitoring samples and aggregate them by period."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, create_map, expr, lit, when

from fleetlens.functions.clock import MINUTE, period_start
from fleetlens.functions.numbers import is_finite
from fleetlens.operators.partitioning import (
    estimate_rows,
    reduce_within_keys,
    tasks_for_rows,
)
from fleetlens.sources.schemas import (
    MEMORY_SAMPLE_FILTERS,
    METRIC_NAMESPACE,
    METRIC_UNITS,
)

CPU_METRIC = "CPUUtilization"
PERIOD_MINUTES = (1, 5, 10, 30, 60)
STATISTICS = {
    "Minimum": "min",
    "Maximum": "max",
    "Average": "avg",
    "Sum": "sum",
    "SampleCount": "count",
}

# Deduplication key: rows that match on these columns are deliveries of the same sample.
SAMPLE_KEY = ["instance_id", "metric_name", "sampled_at", "sample_value"]

_STORED_BYTES_PER_ROW = 4


def expected_unit() -> Column:
    """Return the required unit for a sample's metric, or null if the metric is not collected."""
    units = create_map(*(lit(text) for pair in METRIC_UNITS.items() for text in pair))
    return units[col("metric_name")]


def is_usable(*metrics: str) -> Column:
    """Check that a sample is one of `metrics` with the right namespace, unit and a finite value.

    Defaults to all seven metrics. The predicate uses equality comparisons so that it can be pushed
    down to the scan.
    """
    has_expected_unit = " OR ".join(
        f"(metric_name = '{metric}' AND unit = '{METRIC_UNITS[metric]}')"
        for metric in metrics or METRIC_UNITS
    )
    in_namespace = col("metric_namespace") == METRIC_NAMESPACE
    return in_namespace & expr(has_expected_unit) & is_finite("sample_value")


def unusable_reason() -> Column:
    """Return the first `is_usable` check that a sample fails, or null if it is usable."""
    return (
        when(col("metric_namespace") != METRIC_NAMESPACE, "foreign_namespace")
        .when(~col("metric_name").isin(*METRIC_UNITS), "unknown_metric")
        .when(~expected_unit().eqNullSafe(col("unit")), "wrong_unit")
        .when(~is_finite("sample_value").eqNullSafe(True), "no_value")
    )


def usable_samples(samples: DataFrame, *metrics: str) -> DataFrame:
    """Return the usable samples for `metrics` (all seven by default), without deduplicating."""
    return samples.filter(is_usable(*metrics)).select(*SAMPLE_KEY)


def compute_cpu_and_memory_peaks(samples: DataFrame) -> DataFrame:
    """Compute `peak_cpu` and `peak_memory`, in percent, for machines that report both."""
    memory_filter = " AND ".join(
        f"{name} = '{value}'" for name, value in MEMORY_SAMPLE_FILTERS.items()
    )
    is_memory = expr(f"{memory_filter} AND sample_value BETWEEN 0 AND 100")
    value = col("sample_value")
    return (
        samples.filter(is_usable(CPU_METRIC) | is_memory)
        .groupBy("instance_id")
        .agg(
            F.max(when(~is_memory, value)).alias("peak_cpu"),
            F.max(when(is_memory, value)).alias("peak_memory"),
        )
        .dropna()
    )


def period_statistics(samples: DataFrame, period_minutes: int = 60) -> DataFrame:
    """Compute all five statistics per machine, metric and period over deduplicated samples.

    Samples are shuffled once by machine. Hot keys are deduplicated in a shuffle on the full sample
    key, which spreads even a skewed period across tasks.
    """

    def aggregate_periods(usable: DataFrame) -> DataFrame:
        return (
            usable.distinct()
            .groupBy("instance_id", "metric_name", _period_time_column(period_minutes))
            .agg(
                F.min("sample_value").alias("minimum"),
                F.max("sample_value").alias("maximum"),
                avg("sample_value").alias("average"),
                F.sum("sample_value").alias("total"),
                count("*").alias("sample_count"),
            )
        )

    n_tasks = tasks_for_rows(estimate_rows(samples, _STORED_BYTES_PER_ROW))
    return reduce_within_keys(
        usable_samples(samples), "instance_id", n_tasks, aggregate_periods
    )


def pivot_metrics_by_period(
    samples: DataFrame, statistic: str = "Maximum", period_minutes: int = 30
) -> DataFrame:
    """Pivot to one row per machine and non-empty period, with a column per metric (null if absent).

    A single aggregation computes both the statistic and the pivot. Including the period in the
    grouping key mitigates skew from high-volume machines.
    """
    if statistic not in STATISTICS:
        raise ValueError(
            f"statistic must be one of {list(STATISTICS)}, not {statistic!r}"
        )
    usable = usable_samples(samples)
    if statistic not in ("Minimum", "Maximum"):
        usable = usable.distinct()

    def aggregate_metric(metric: str) -> Column:
        agg_expr = f"{STATISTICS[statistic]}(sample_value) FILTER (WHERE metric_name = '{metric}')"
        if statistic == "SampleCount":
            agg_expr = f"double(nullif({agg_expr}, 0))"
        return expr(f"{agg_expr} AS {metric.lower()}")

    return usable.groupBy("instance_id", _period_time_column(period_minutes)).agg(
        *map(aggregate_metric, METRIC_UNITS)
    )


def _period_time_column(minutes: int) -> Column:
    if minutes not in PERIOD_MINUTES:
        raise ValueError(
            f"the period must be one of {PERIOD_MINUTES} minutes, not {minutes}"
        )
    return period_start("sampled_at", minutes * MINUTE).alias("period_time")
