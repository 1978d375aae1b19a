"""Peak CPU metrics that are more robust than a machine's single highest reading.

All functions take period rows (at most 48 per machine per day) and compute results per machine.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_if,
    expr,
    lit,
    max_by,
    pmod,
    size,
    stddev_pop,
    timestamp_seconds,
    unix_seconds,
    when,
)

from fleetlens.functions.clock import HALF_HOUR, seconds_between, utc_date
from fleetlens.functions.numbers import nearest_rank_percentile
from fleetlens.operators.sequences import number_streaks
from fleetlens.plans.thresholds import SATURATED_CPU, UNDERUSED_CPU


def spiky_machines(
    current_periods: DataFrame, cpu_threshold: float = UNDERUSED_CPU
) -> DataFrame:
    """Return machines whose peak CPU reaches the threshold but whose p95 is below it."""
    is_high = col("cpu") >= cpu_threshold
    return (
        current_periods.filter("cpu IS NOT NULL")
        .groupBy("instanceid", "instancetype")
        .agg(
            count("*").alias("n_periods"),
            F.max("cpu").alias("peak_cpu"),
            nearest_rank_percentile("cpu", 95).alias("p95_cpu"),
            count_if(is_high).alias("n_high"),
            size(collect_set(when(is_high, utc_date("period_time")))).alias(
                "n_high_days"
            ),
            expr("min(struct(-cpu, period_time)).period_time AS peak_time"),
        )
        .filter((col("peak_cpu") >= cpu_threshold) & (col("p95_cpu") < cpu_threshold))
    )


def find_saturation_episodes(periods: DataFrame, min_periods: int = 4) -> DataFrame:
    """Return episodes of CPU saturation lasting at least `min_periods` consecutive half hours."""
    saturated_periods = number_streaks(
        periods.filter(col("cpu") >= SATURATED_CPU),
        ["instanceid"],
        "period_time",
        lambda lag: seconds_between(lag("period_time"), "period_time") == HALF_HOUR,
        "episode_no",
    )
    episode_end = timestamp_seconds(unix_seconds(F.max("period_time")) + HALF_HOUR)
    return (
        saturated_periods.groupBy("instanceid", "episode_no")
        .agg(
            F.min("period_time").alias("episode_start"),
            episode_end.alias("episode_end"),
            count("*").cast("int").alias("n_periods"),
            F.max("cpu").alias("peak_cpu"),
            avg("cpu").alias("avg_cpu"),
        )
        .filter(col("n_periods") >= min_periods)
        .drop("episode_no")
    )


def compute_sustained_peak(current_periods: DataFrame, n_periods: int = 6) -> DataFrame:
    """Compute the highest load each machine sustained for `n_periods` consecutive half hours."""
    epoch_seconds = unix_seconds("period_time")
    rolling_window = (
        Window.partitionBy("instanceid", "offset")
        .orderBy("second")
        .rangeBetween(0, (n_periods - 1) * HALF_HOUR)
    )
    return (
        current_periods.filter("cpu IS NOT NULL")
        .withColumns(
            {"second": epoch_seconds, "offset": pmod(epoch_seconds, lit(HALF_HOUR))}
        )
        .withColumns(
            {
                "unbroken": count("*").over(rolling_window) == n_periods,
                "low": F.min("cpu").over(rolling_window),
                "mean": avg("cpu").over(rolling_window),
            }
        )
        .groupBy("instanceid")
        .agg(
            expr("count_if(unbroken) AS n_stretches"),
            expr("max(low) FILTER (WHERE unbroken) AS held_cpu"),
            expr(
                "min(if(unbroken, struct(-low, period_time), NULL)).period_time AS held_from"
            ),
            expr("max(mean) FILTER (WHERE unbroken) AS best_mean_cpu"),
            F.max("cpu").alias("peak_cpu"),
        )
        .filter("n_stretches > 0")
    )


def compute_sigma_clipped_peak(
    current_periods: DataFrame, n_sigma: float = 3.0
) -> DataFrame:
    """Compute each machine's peak CPU after iterative sigma clipping of high outliers.

    Only high readings are removed, so the remainder is always a prefix of the sorted readings, and
    each removal lowers the cutoff. A single sort therefore gives the cutoff for every prefix and
    avoids repeated scans. Clipping converges at the longest prefix within its own cutoff.
    """
    machine_window = Window.partitionBy("instanceid")
    cumulative_window = machine_window.orderBy("cpu")
    cutoff = (
        avg("cpu").over(cumulative_window)
        + n_sigma * stddev_pop("cpu").over(cumulative_window)
        + 1e-6
    )
    # Scan the removed readings in descending order. A reading at or below the previous iteration's
    # cutoff starts a new iteration.
    iteration_count_expr = """
        aggregate(
            sort_array(spikes, false),
            struct(0 AS n, double('inf') AS cutoff),
            (pass, r) -> if(r.cpu > pass.cutoff, pass, struct(pass.n + 1 AS n, r.cutoff AS cutoff))
        ).n
    """
    return (
        current_periods.filter("cpu IS NOT NULL")
        .withColumn("cutoff", cutoff)
        .withColumn(
            "regular_peak",
            F.max(expr("if(cpu <= cutoff, cpu, NULL)")).over(machine_window),
        )
        .groupBy("instanceid", "regular_peak")
        .agg(
            count("*").alias("n_readings"),
            expr(
                "collect_list(struct(cpu, cutoff)) FILTER (WHERE cpu > regular_peak) AS spikes"
            ),
            F.max("cpu").alias("raw_peak"),
            expr("avg(cpu) FILTER (WHERE cpu <= regular_peak) AS regular_mean"),
        )
        .selectExpr(
            "instanceid",
            "n_readings",
            "bigint(size(spikes)) AS n_removed",
            f"{iteration_count_expr} AS n_rounds",
            "raw_peak",
            "regular_peak",
            "regular_mean",
        )
    )


def summarize_credit_exhaustion(periods: DataFrame) -> DataFrame:
    """Summarize the frequency and CPU of credit exhaustion (balance < 1) per burstable machine."""
    machine_window = Window.partitionBy("instanceid").orderBy("period_time")
    return (
        periods.filter("cpucreditbalance IS NOT NULL")
        .withColumn("exhausted", col("cpucreditbalance") < 1)
        .withColumn(
            "was_exhausted", F.lag("exhausted", default=False).over(machine_window)
        )
        .groupBy("instanceid")
        .agg(
            max_by("instancetype", "period_time").alias("instancetype"),
            count("*").alias("n_periods"),
            F.min("cpucreditbalance").alias("min_balance"),
            expr("count_if(exhausted) AS n_exhausted"),
            expr("count_if(exhausted AND NOT was_exhausted) AS n_exhaustions"),
            expr("min(period_time) FILTER (WHERE exhausted) AS first_exhausted"),
            expr("avg(cpu) FILTER (WHERE exhausted) AS exhausted_avg_cpu"),
            F.max("cpusurpluscreditbalance").alias("max_surplus"),
        )
    )
