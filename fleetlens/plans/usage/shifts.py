"""Detection of each machine's current regime: the interval since its last persistent load shift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    expr,
    size,
    sort_array,
    struct,
    try_divide,
    unix_seconds,
)

from fleetlens.functions.numbers import array_sum
from fleetlens.operators.change_points import detect_last_shift
from fleetlens.plans.usage.cycles import (
    HOURS_PER_DAY,
    PERIODS_PER_DAY,
    assign_time_slots,
)


def detect_current_regimes(periods: DataFrame, min_shift: float = 5.0) -> DataFrame:
    """Return the current regime's start time and CPU statistics for each machine with readings.

    `change_kind` is 'step' for an abrupt shift, 'drift' for a gradual one, and 'none' if the load
    never shifted by `min_shift` percentage points for at least a day. In that case, the regime
    covers all of the machine's readings.
    """
    point = struct(
        unix_seconds("period_time").alias("time"),
        expr(f"hour + if(weekend, {HOURS_PER_DAY}, 0) AS slot"),
        "cpu",
    )
    cpu_series = (
        assign_time_slots(periods)
        .repartition("instanceid")
        .groupBy("instanceid")
        .agg(sort_array(collect_list(point)).alias("points"))
        .select("instanceid", "points.time", "points.slot", "points.cpu")
    )
    last_shift = detect_last_shift(
        col("time"), col("slot"), col("cpu"), min_shift, PERIODS_PER_DAY
    )
    regimes = cpu_series.withColumn("shift", last_shift).selectExpr(
        "*",
        "timestamp_seconds(time[shift.start]) AS regime_start",
        "slice(cpu, 1, shift.start) AS earlier",
        "slice(cpu, shift.start + 1, size(cpu)) AS present",
    )
    return regimes.select(
        "instanceid",
        col("shift.n_shifts").alias("n_changes"),
        col("shift.kind").alias("change_kind"),
        expr("if(shift.n_shifts > 0, regime_start, NULL) AS change_time"),
        col("shift.size").alias("shift_cpu"),
        "regime_start",
        size("present").cast("bigint").alias("regime_periods"),
        _array_mean("present").alias("regime_avg_cpu"),
        _array_p95("present").alias("regime_p95_cpu"),
        array_max("present").alias("regime_peak_cpu"),
        _array_mean("earlier").alias("earlier_avg_cpu"),
        _array_p95("cpu").alias("overall_p95_cpu"),
    )


def _array_mean(array_col: str) -> Column:
    return try_divide(array_sum(array_col), size(array_col))


def _array_p95(array_col: str) -> Column:
    return expr(
        f"element_at(sort_array({array_col}), int((size({array_col}) * 95 + 99) DIV 100))"
    )
