"""Approximate aggregates over all raw samples, using mergeable sketches.

Each task pre-aggregates its samples into bounded-size sketches, so hot keys add no extra cost.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    expr,
    hll_sketch_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    xxhash64,
)

from fleetlens.functions.clock import DAY, HOUR, period_start, utc_date
from fleetlens.plans.inventory.listings import latest_listings
from fleetlens.plans.metrics.samples import CPU_METRIC, usable_samples
from fleetlens.sources.deliveries import iter_pending_deliveries
from fleetlens.sources.layout import Layout
from fleetlens.sources.warehouse import Warehouse

# A KLL sketch of this size takes under 25 KB and has a rank error of about 0.1 percent.
QUANTILE_SKETCH_SIZE = 1_000
# 2 ** 14 HyperLogLog registers give a distinct count error of about 0.8 percent.
DISTINCT_SKETCH_BITS = 14
# Frequent-item sketches are merged in this many groups before the final merge.
MERGE_GROUPS = 256


def estimate_fleet_percentiles(samples: DataFrame, listings: DataFrame) -> DataFrame:
    """Estimate percentiles per metric and latest machine type (null for unlisted machines).

    Samples are aggregated per machine before the join to machine types, which avoids join skew.
    """
    machine_sketches = _build_sketches(
        usable_samples(samples), "instance_id", "metric_name"
    )
    instance_types = latest_listings(listings).select("instance_id", "instance_type")
    joined = machine_sketches.join(instance_types, "instance_id", "left")
    estimates = {
        f"approx_p{percent}": _sketch_percentile(percent) for percent in (50, 95, 99)
    }
    return (
        _merge_sketches(joined, "instance_type", "metric_name")
        .withColumns(estimates)
        .drop("sketch")
    )


def store_daily_cpu_summaries(warehouse: Warehouse, samples: DataFrame) -> DataFrame:
    """Maintain a bounded-size CPU summary per machine and day, and return all stored summaries.

    Samples from new files are merged into their day's summary exactly once, however late they are.
    """
    table = warehouse.table("daily_cpu_summaries", Layout(["usage_date"]))

    def build_summaries(df: DataFrame) -> DataFrame:
        usage_date = utc_date("sampled_at").alias("usage_date")
        return _build_sketches(
            usable_samples(df, CPU_METRIC), "instance_id", usage_date
        )

    def merge_summaries(df: DataFrame) -> DataFrame:
        return _merge_sketches(df, "instance_id", "usage_date").hint(
            "rebalance", "usage_date"
        )

    for delivery, new_samples in iter_pending_deliveries(table, samples):
        table.merge(build_summaries(new_samples), merge_summaries, delivery)
    table.register()
    return table.read(schema=build_summaries(samples).schema)


def estimate_rolling_p95(summaries: DataFrame, days: int = 5) -> DataFrame:
    """Compute rolling CPU statistics over the `days` calendar days ending on each summary date."""
    # Explode each summary into its windows only after the shuffle.
    exploded = (
        summaries.repartition("instance_id")
        .withColumn("age", expr(f"explode(sequence(0, {days - 1}))"))
        .withColumn("usage_date", date_add("usage_date", "age"))
    )
    windows = _merge_sketches(
        exploded, "instance_id", "usage_date", youngest=F.min("age")
    )
    return windows.filter("youngest = 0").select(
        "instance_id",
        "usage_date",
        "n_samples",
        col("max_value").alias("peak_cpu"),
        _sketch_percentile(95).alias("approx_p95_cpu"),
    )


def estimate_active_machines(samples: DataFrame) -> DataFrame:
    """Estimate distinct reporting machines per hour, per day and overall from hourly sketches."""
    hourly_sketches = (
        usable_samples(samples)
        .groupBy(period_start("sampled_at", HOUR).alias("hour"))
        .agg(
            count("*").alias("n_samples"),
            hll_sketch_agg(xxhash64("instance_id"), DISTINCT_SKETCH_BITS).alias(
                "sketch"
            ),
        )
    )

    def roll_up(grain: str, *span_start: Column) -> DataFrame:
        return hourly_sketches.groupBy(
            *(start.alias("span_start") for start in span_start)
        ).agg(
            lit(grain).alias("grain"),
            expr("coalesce(sum(n_samples), 0) AS n_samples"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS approx_machines"),
        )

    return (
        roll_up("hour", col("hour"))
        .unionByName(roll_up("day", period_start("hour", DAY)))
        .unionByName(roll_up("all"), allowMissingColumns=True)
        .select("grain", "span_start", "n_samples", "approx_machines")
    )


def find_heavy_hitters(samples: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return every instance ID with at least `min_share` of all rows, and none below half that."""
    # With m counters, the error is at most 3.5 / m of the rows: here, one eighth of `min_share`.
    n_counters = int(28 / min_share)
    max_ids = int(2 / min_share)
    partial_sketches = samples.groupBy(spark_partition_id() % MERGE_GROUPS).agg(
        expr(f"approx_top_k_accumulate(instance_id, {n_counters}) AS sketch"),
        count("*").alias("n_rows"),
    )
    merged = partial_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {n_counters}) AS sketch"),
        F.sum("n_rows").alias("total_rows"),
    )
    return merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {max_ids})) AS (instance_id, approx_rows)",
        "total_rows",
    ).filter(col("approx_rows") >= col("total_rows") * (0.75 * min_share))


def _build_sketches(samples: DataFrame, *keys: Column | str) -> DataFrame:
    return samples.groupBy(*keys).agg(
        count("*").alias("n_samples"),
        F.max("sample_value").alias("max_value"),
        kll_sketch_agg_double("sample_value", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )


def _merge_sketches(
    summaries: DataFrame, *keys: str, **extra_aggregates: Column
) -> DataFrame:
    return summaries.groupBy(*keys).agg(
        F.sum("n_samples").alias("n_samples"),
        F.max("max_value").alias("max_value"),
        kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
        *(aggregate.alias(name) for name, aggregate in extra_aggregates.items()),
    )


def _sketch_percentile(percent: int) -> Column:
    return kll_sketch_get_quantile_double("sketch", lit(percent / 100))
