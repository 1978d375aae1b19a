"""Unused capacity and wasted spend, computed from the output of `aggregate_machine_usage`."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, count, desc, explode, expr, lit

from fleetlens.operators.packing import pack
from fleetlens.operators.rows import first_per_key, top_per_key
from fleetlens.plans.prices.offers import with_price
from fleetlens.plans.sizing.recommendations import (
    find_cheapest_fitting_type,
    recommend_downsizing,
)
from fleetlens.plans.thresholds import HOURS_PER_MONTH, UNDERUSED_CPU
from fleetlens.sources.scratch import materialize

# A machine is idle if it has at least a day's worth of readings, all below these thresholds.
IS_IDLE = """
    n_periods >= 48 AND peak_cpu < 5 AND coalesce(peak_iops, 0) < 1 AND coalesce(peak_mbps, 0) < 1
"""


def find_idle_machines(usage: DataFrame, offers: DataFrame) -> DataFrame:
    """Return machines with negligible CPU, disk and network usage, with monthly cost if priced."""
    dimension_cols = ["instanceid", "accountid", "az", "instancetype", "instancetags"]
    metric_cols = ["n_periods", "peak_cpu", "peak_iops", "peak_mbps"]
    return with_price(usage.filter(IS_IDLE), offers, how="left").selectExpr(
        *dimension_cols, *metric_cols, f"{HOURS_PER_MONTH} * price AS monthly_cost"
    )


def sweep_thresholds(
    usage: DataFrame, offers: DataFrame, thresholds: Sequence[int] = range(10, 101, 10)
) -> DataFrame:
    """Compute the machine count and monthly cost below each threshold, for peak and p95 CPU.

    Each machine is bucketed at the lowest threshold above its load, and a cumulative sum over the
    buckets gives the totals.
    """
    threshold_array = lit(list(thresholds))
    measures = [col("peak_cpu").alias("peak"), col("p95_cpu").alias("p95")]
    machines = (
        with_price(usage, offers, how="left")
        .unpivot(["instanceid", "price"], measures, "measure", "load")
        .withColumn(
            "threshold", array_min(F.filter(threshold_array, lambda x: x > col("load")))
        )
    )
    threshold_grid = (
        usage.sparkSession.range(1)
        .selectExpr("explode(array('peak', 'p95')) AS measure")
        .withColumn("threshold", explode(threshold_array))
    )
    aggs = {
        "n_machines": count("instanceid"),
        "n_priced": count("price"),
        "monthly_cost": expr(f"{HOURS_PER_MONTH} * coalesce(sum(price), 0)"),
    }
    cumulative_window = Window.partitionBy("measure").orderBy("threshold")
    return (
        machines.unionByName(threshold_grid, allowMissingColumns=True)
        .filter("threshold IS NOT NULL")
        .groupBy("measure", "threshold")
        .agg(
            *(
                F.sum(agg).over(cumulative_window).alias(name)
                for name, agg in aggs.items()
            )
        )
    )


def rank_by_unused_cost(
    usage: DataFrame,
    offers: DataFrame,
    limit: int = 10,
    cpu_threshold: float = UNDERUSED_CPU,
) -> DataFrame:
    """Return each account's top underused machines by the cost of CPU capacity above their peak."""
    output_cols = ["instanceid", "instancetype", "peak_cpu", "hours", "unused_cost"]
    unused_costs = materialize(
        with_price(usage.filter(col("peak_cpu") < cpu_threshold), offers)
        .withColumn("unused_cost", expr("price * hours * (1 - peak_cpu / 100)"))
        .select("accountid", *output_cols)
    )
    account_totals = unused_costs.groupBy("accountid").agg(
        F.sum("unused_cost").alias("account_unused_cost")
    )
    sort_order = [desc("unused_cost"), "instanceid"]
    return (
        top_per_key(unused_costs, ["accountid"], sort_order, limit, "position")
        .join(account_totals, "accountid")
        .select("accountid", "position", *output_cols, "account_unused_cost")
    )


def summarize_best_savings(
    usage: DataFrame,
    offers: DataFrame,
    bandwidths: DataFrame,
    target_cpu: float = UNDERUSED_CPU,
) -> DataFrame:
    """Select each priced machine's highest-saving action and aggregate by account and action.

    Ties are broken in favor of the less disruptive action.
    """
    usage = materialize(usage)
    offers = materialize(offers)
    idle_machines = find_idle_machines(usage, offers).withColumnRenamed(
        "monthly_cost", "monthly_saving"
    )
    recommendations = {
        "downsize": recommend_downsizing(usage, offers, target_cpu),
        "change_type": find_cheapest_fitting_type(
            usage, offers, bandwidths, target_cpu
        ),
        "switch_off": idle_machines.filter("monthly_saving IS NOT NULL"),
    }
    candidate_dfs = (
        df.selectExpr(
            "instanceid",
            "monthly_saving",
            f"'{action}' AS action",
            f"{effort} AS effort",
        )
        for effort, (action, df) in enumerate(recommendations.items())
    )
    candidates = reduce(lambda acc, df: acc.union(df), candidate_dfs)
    return (
        first_per_key(candidates, ["instanceid"], desc("monthly_saving"), "effort")
        .join(usage.select("instanceid", "accountid"), "instanceid")
        .groupBy("accountid", "action")
        .agg(
            count("*").alias("n_machines"),
            F.sum("monthly_saving").alias("monthly_saving"),
        )
    )


def consolidate_machines(
    usage: DataFrame,
    offers: DataFrame,
    host_vcpu: int = 16,
    target_cpu: float = UNDERUSED_CPU,
) -> DataFrame:
    """Bin-pack underused machines onto hosts per account and region, up to the target CPU load."""
    group_keys = ["accountid", "region_code"]
    demands = (
        with_price(usage.filter(col("peak_cpu") < target_cpu), offers, "vcpu")
        .filter("peak_cpu >= 0 AND vcpu > 0")
        .withColumn("demand", expr("peak_cpu * vcpu / 100"))
    )
    assignments = pack(
        demands,
        group_keys,
        "instanceid",
        "demand",
        capacity=host_vcpu * target_cpu / 100,
    )
    return assignments.select(
        "instanceid", *group_keys, "demand", col("bin_no").alias("host_no")
    )
