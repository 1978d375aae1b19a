"""Daily and weekly CPU seasonality: off-hours, anomaly detection, clustering and forecasting."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    lit,
    map_from_entries,
    row_number,
    size,
    timestamp_seconds,
)

from fleetlens.functions.clock import HALF_HOUR, is_weekend, start_of_day, slot_of_day
from fleetlens.functions.numbers import nearest_rank_percentile
from fleetlens.operators.kmeans import kmeans
from fleetlens.plans.prices.offers import OFFER_KEY, with_price

SLOT_KEY = ["instanceid", "weekend", "hour"]
HOURS_PER_DAY = 24
PERIODS_PER_DAY = 48


def assign_time_slots(periods: DataFrame) -> DataFrame:
    """Drop rows with null CPU and add the time slot columns: `hour` of day and a `weekend` flag."""
    return periods.filter("cpu IS NOT NULL").withColumns(
        {"weekend": is_weekend("period_time"), "hour": slot_of_day("period_time")}
    )


def find_off_hours(
    current_periods: DataFrame,
    offers: DataFrame,
    quiet_cpu: float = 10.0,
    min_readings: int = 4,
) -> DataFrame:
    """Return the consistently low-CPU hours of otherwise busy machines, and their weekly cost."""
    is_busy = F.max("cpu") >= quiet_cpu
    has_enough_readings = count("*") >= min_readings
    slots = (
        assign_time_slots(current_periods)
        .groupBy(*SLOT_KEY, *OFFER_KEY)
        .agg(is_busy.alias("busy"), has_enough_readings.alias("known"))
    )
    off_hours_template = (
        "sort_array(collect_list(hour) FILTER (WHERE known AND NOT busy AND {}))"
    )
    machines = (
        slots.groupBy("instanceid", *OFFER_KEY)
        .agg(
            expr(off_hours_template.format("NOT weekend")).alias("weekday_hours"),
            expr(off_hours_template.format("weekend")).alias("weekend_hours"),
            bool_or("busy").alias("ever_busy"),
        )
        .withColumn(
            "weekly_hours", expr("5 * size(weekday_hours) + 2 * size(weekend_hours)")
        )
        .filter("ever_busy AND weekly_hours > 0")
    )
    return with_price(machines, offers, how="left").selectExpr(
        "instanceid",
        "instancetype",
        "weekday_hours",
        "weekend_hours",
        "weekly_hours",
        "weekly_hours * price AS weekly_saving",
    )


def detect_anomalies(
    periods: DataFrame,
    min_readings: int = 8,
    min_deviation: float = 20.0,
    mad_multiplier: float = 6.0,
) -> DataFrame:
    """Return CPU readings that are outliers relative to their time slot's median.

    The deviation must exceed both `min_deviation` percentage points and `mad_multiplier` times the
    slot's median absolute deviation (MAD).
    """
    slot_window = Window.partitionBy(*SLOT_KEY)
    threshold = greatest(lit(min_deviation), F.round(col("spread") * mad_multiplier, 6))
    median_cpu = nearest_rank_percentile("cpu", 50).over(slot_window)
    return (
        assign_time_slots(periods)
        .withColumns({"n": count("*").over(slot_window), "usual_cpu": median_cpu})
        .filter(col("n") >= min_readings)
        .withColumn("deviation", expr("abs(cpu - usual_cpu)"))
        .withColumn(
            "spread", nearest_rank_percentile("deviation", 50).over(slot_window)
        )
        .filter(
            (col("deviation") >= min_deviation) & (F.round("deviation", 6) > threshold)
        )
        .selectExpr(
            "instanceid",
            "period_time",
            "cpu",
            "usual_cpu",
            "spread",
            "if(cpu > usual_cpu, 'high', 'low') AS direction",
        )
    )


def compute_daily_curves(periods: DataFrame) -> DataFrame:
    """Compute `curve`, the mean CPU by hour of day, for machines with readings in all 24 hours."""
    # Round to nine decimals so identical readings give identical curves in any summation order.
    hourly_means = (
        assign_time_slots(periods)
        .groupBy("instanceid", "hour")
        .agg(F.round(avg("cpu"), 9).alias("mean"))
    )
    return (
        hourly_means.groupBy("instanceid")
        .agg(expr("sort_array(collect_list(struct(hour, mean))).mean AS curve"))
        .filter(size("curve") == HOURS_PER_DAY)
    )


def cluster_daily_curves(periods: DataFrame, k: int = 6) -> DataFrame:
    """Return each machine's daily curve, k-means cluster and distance from the cluster centroid."""
    return kmeans(compute_daily_curves(periods), "instanceid", "curve", k)


def forecast_cpu_by_slot(
    periods: DataFrame, day: date, min_readings: int = 96
) -> DataFrame:
    """Forecast each machine's CPU for every half hour of `day`, using only earlier readings.

    The forecast is the median for the same hour and day type (weekday or weekend), which is robust
    to spikes. To track growth and level shifts, it adds the median residual of the last 48 readings
    from their slot medians. Hours with no history fall back to the other day type, then the mean.
    """
    forecast_start = start_of_day(day)
    slot_window = Window.partitionBy(*SLOT_KEY, "is_past")
    recency_window = Window.partitionBy("instanceid", "is_past").orderBy(
        desc("period_time")
    )
    readings = (
        assign_time_slots(periods)
        .filter(col("period_time") < forecast_start + timedelta(days=1))
        .repartition("instanceid")
        .withColumn("is_past", col("period_time") < forecast_start)
        .withColumn("usual", nearest_rank_percentile("cpu", 50).over(slot_window))
        .withColumn("age", row_number().over(recency_window))
        .withColumns(
            {
                "excess": expr(
                    f"if(is_past AND age <= {PERIODS_PER_DAY}, cpu - usual, NULL)"
                ),
                "alike": col("weekend") == (day.weekday() >= 5),
            }
        )
    )

    def collect_map(key_col: str, value_col: str, condition: str) -> Column:
        entries = expr(
            f"collect_set(struct({key_col}, {value_col})) FILTER (WHERE {condition})"
        )
        return map_from_entries(entries)

    models = readings.groupBy("instanceid").agg(
        count_if("is_past").alias("n_past"),
        expr("avg(cpu) FILTER (WHERE is_past) AS baseline_cpu"),
        nearest_rank_percentile("excess", 50).alias("excess"),
        collect_map("hour", "usual", "is_past AND alike").alias("on_like_days"),
        collect_map("hour", "usual", "is_past AND NOT alike").alias("on_other_days"),
        collect_map("period_time", "cpu", "NOT is_past").alias("actual"),
    )
    period_time = timestamp_seconds(
        col("step") * HALF_HOUR + int(forecast_start.timestamp())
    )
    forecast_expr = "coalesce(on_like_days[hour] + excess, on_other_days[hour] + excess, baseline_cpu)"
    return (
        models.filter(col("n_past") >= min_readings)
        .withColumn("step", expr(f"explode(sequence(0L, {PERIODS_PER_DAY - 1}))"))
        .withColumn("period_time", period_time)
        .withColumn("hour", slot_of_day("period_time"))
        .selectExpr(
            "instanceid",
            "period_time",
            f"least(greatest({forecast_expr}, 0), 100) AS forecast_cpu",
            "baseline_cpu",
            "actual[period_time] AS actual_cpu",
        )
    )
