"""Reserved instance sizing based on the number of concurrently running machines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, when

from fleetlens.functions.clock import HALF_HOUR, period_number
from fleetlens.plans.metrics.archive import HOURS_PER_PERIOD
from fleetlens.plans.prices.offers import OFFER_KEY
from fleetlens.sources.scratch import materialize

# Compare prices as decimals so that floating-point error cannot break an exact tie.
_DECIMAL_TYPE = "decimal(24, 12)"


def count_running(periods: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Count running machines per group and `half_hour`, given one row per machine and half hour."""
    return periods.groupBy(*group_keys, "half_hour").agg(count("*").alias("running"))


def count_half_hours_spanned(periods: DataFrame) -> int:
    """Return the number of half hours from the earliest to the latest `half_hour`, inclusive."""
    return periods.selectExpr("max(half_hour) - min(half_hour) + 1").first()[0] or 0


def size_reservations(
    running_counts: DataFrame,
    prices: DataFrame,
    group_keys: Sequence[str],
    join_keys: Sequence[str],
    n_periods: int,
) -> DataFrame:
    """Find each group's smallest `reserve_count` that minimizes cost over `n_periods` half hours.

    `prices` provides `price` and `reserved_price`, keyed by `join_keys`. The r-th reservation saves
    money if the fraction of periods with at least r machines running exceeds
    `reserved_price / price`, so the optimum can be derived from a histogram of running counts.
    """
    histogram = running_counts.groupBy(*group_keys, "running").agg(
        count("*").alias("n")
    )
    cumulative_window = Window.partitionBy(*group_keys).orderBy(desc("running"))
    avoided_cost = col("price").try_cast(_DECIMAL_TYPE) * col("n_at_least")
    reservation_cost = col("reserved_price").try_cast(_DECIMAL_TYPE) * n_periods
    candidate_count = when(avoided_cost > reservation_cost, col("running")).otherwise(0)
    hourly_charges = expr(
        f"reserve_count * {n_periods} * coalesce(reserved_price, 0)"
        " + price * sum(greatest(running - reserve_count, 0) * n)"
    )
    return (
        histogram.join(
            prices.select(*join_keys, "price", "reserved_price"), list(join_keys)
        )
        .withColumn("n_at_least", F.sum("n").over(cumulative_window).cast("int"))
        .withColumn(
            "reserve_count",
            F.max(candidate_count).over(Window.partitionBy(*group_keys)),
        )
        .groupBy(*group_keys, "price", "reserved_price", "reserve_count")
        .agg(
            F.max("running").alias("peak_machines"),
            (expr("sum(running * n)") * HOURS_PER_PERIOD).alias("machine_hours"),
            (hourly_charges * HOURS_PER_PERIOD).alias("planned_cost"),
        )
        .selectExpr(
            *group_keys,
            "peak_machines",
            "reserve_count",
            "price * machine_hours AS on_demand_cost",
            "planned_cost",
            "machine_hours",
        )
    )


def reservation_plan(
    periods: DataFrame, offers: DataFrame, reserved_prices: DataFrame
) -> DataFrame:
    """Compute the optimal reservation count per account, region and reservable instance type."""
    group_keys = ["accountid", "region_code", "instancetype"]
    numbered_periods = periods.withColumn(
        "half_hour", period_number("period_time", HALF_HOUR)
    )
    running_counts = materialize(count_running(numbered_periods, group_keys))
    prices = offers.join(reserved_prices, OFFER_KEY)
    plan = size_reservations(
        running_counts,
        prices,
        group_keys,
        OFFER_KEY,
        count_half_hours_spanned(running_counts),
    )
    return plan.drop("machine_hours")
