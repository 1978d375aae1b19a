"""CPU utilization by point-in-time instance type, as recorded in the inventory."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, lag

from fleetlens.functions.clock import HOUR, MICROS_PER_SECOND, utc_date
from fleetlens.functions.numbers import nearest_rank_percentile
from fleetlens.operators.joins import range_join
from fleetlens.plans.inventory.listings import in_effect
from fleetlens.plans.metrics.archive import period_rows
from fleetlens.plans.metrics.samples import CPU_METRIC, usable_samples
from fleetlens.sources.scratch import materialize

_BLOCK_SECONDS = 6 * HOUR


def compute_resize_effects(
    listings: DataFrame, archive: DataFrame, hours: int = 48
) -> DataFrame:
    """Compute CPU statistics before and after each instance type change.

    Covers the `hours` before the old type was last listed and after the new type was first listed.
    """
    change_key = ["instance_id", "changed_by"]
    machine_window = Window.partitionBy("instance_id").orderBy("listed_at")
    changes = materialize(
        listings.select("instance_id", "listed_at", "instance_type")
        .distinct()
        .select(
            "instance_id",
            col("listed_at").alias("changed_by"),
            lag("listed_at").over(machine_window).alias("last_old_at"),
            lag("instance_type").over(machine_window).alias("old_type"),
            col("instance_type").alias("new_type"),
        )
        .filter("old_type != new_type")
    )
    resized_machine_metrics = archive.join(
        changes, col("instanceid") == col("instance_id"), "semi"
    )
    readings = period_rows(resized_machine_metrics).selectExpr(
        "instanceid AS instance_id", "period_time", "cpu"
    )

    duration_micros = hours * HOUR * MICROS_PER_SECOND
    intervals = changes.selectExpr(
        *change_key,
        f"stack(2, true, unix_micros(last_old_at) - {duration_micros}, false, unix_micros(changed_by))"
        " AS (is_before, span_start)",
    ).withColumn("span_end", col("span_start") + duration_micros)
    phases = ("before", "after")
    cpu_stats = (
        range_join(readings, intervals, "instance_id", "period_time", _BLOCK_SECONDS)
        .selectExpr(
            "*",
            "if(is_before, cpu, NULL) AS before",
            "if(is_before, NULL, cpu) AS after",
        )
        .groupBy(*change_key)
        .agg(
            *(count(phase).alias(f"n_{phase}") for phase in phases),
            *(
                nearest_rank_percentile(phase, 95).alias(f"p95_{phase}")
                for phase in phases
            ),
            *(F.max(phase).alias(f"peak_{phase}") for phase in phases),
        )
    )
    return changes.join(cpu_stats, change_key, "left").fillna(
        0, ["n_before", "n_after"]
    )


def aggregate_usage_by_effective_type(
    samples: DataFrame, listings: DataFrame
) -> DataFrame:
    """Aggregate CPU by day, account and instance type, using a point-in-time join to listings."""
    validity_intervals = in_effect(listings, "account_id", "instance_type")
    cpu_samples = usable_samples(samples, CPU_METRIC).drop("metric_name").distinct()
    return (
        range_join(
            cpu_samples,
            validity_intervals,
            "instance_id",
            "sampled_at",
            _BLOCK_SECONDS,
            "left",
        )
        .groupBy(
            utc_date("sampled_at").alias("sample_date"), "account_id", "instance_type"
        )
        .agg(
            count("*").alias("n_samples"),
            count_distinct("instance_id").alias("n_machines"),
            avg("sample_value").alias("avg_cpu"),
            F.max("sample_value").alias("max_cpu"),
        )
    )
