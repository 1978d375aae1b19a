"""Data quality checks for invalid, late, missing and conflicting samples and collected metrics."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    lag,
    lit,
    row_number,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
)

from fleetlens.functions.clock import (
    DAY,
    HALF_HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    period_number,
    seconds_between,
    parse_utc_timestamp,
    utc_date,
    within,
)
from fleetlens.operators.joins import prepare_for_skew_join
from fleetlens.operators.partitioning import (
    repartition_if_large,
    split_hot_keys,
    tasks_for_rows,
)
from fleetlens.operators.percentiles import exact_percentiles
from fleetlens.operators.rows import repeat_rows
from fleetlens.plans.metrics.archive import (
    filter_by_statistic,
    filter_well_formed,
    parse_metric_columns,
)
from fleetlens.plans.metrics.collector import with_completeness
from fleetlens.plans.metrics.samples import (
    CPU_METRIC,
    SAMPLE_KEY,
    expected_unit,
    usable_samples,
    unusable_reason,
    pivot_metrics_by_period,
)
from fleetlens.sources.layout import Layout
from fleetlens.sources.schemas import METRIC_NAMESPACE, METRIC_UNITS
from fleetlens.sources.warehouse import Warehouse


def validate_samples(warehouse: Warehouse, samples: DataFrame) -> DataFrame:
    """Write samples to the accepted or quarantine table and return counts per metric and verdict.

    A single shuffle by machine identifies both the accepted samples and their duplicates. Rows
    that fail row-level validation need no shuffle.
    """
    validated = samples.withColumn("verdict", _rejection_reason())
    n_tasks = tasks_for_rows(samples.count())
    valid = validated.filter("verdict IS NULL").select(*SAMPLE_KEY, "received_at")
    hot_key_rows, other_rows = split_hot_keys(valid, "instance_id", n_tasks)
    deliveries = _count_duplicates(hot_key_rows).union(
        _mark_duplicates(other_rows, n_tasks)
    )
    labels = {"metric_namespace": lit(METRIC_NAMESPACE), "unit": expected_unit()}
    accepted = warehouse.table(
        "accepted_samples", Layout(options={"compression": "zstd"})
    )
    duplicates = accepted.write_except(deliveries.withColumns(labels), "is_repeat")

    duplicates = repeat_rows(duplicates, "n_deliveries").withColumn(
        "verdict", lit("repeat")
    )
    quarantine = warehouse.table("quarantined_samples")
    quarantine.write(validated.filter("verdict IS NOT NULL").unionByName(duplicates))

    return (
        accepted.read()
        .selectExpr("metric_name", "'ok' AS verdict", "instance_id")
        .union(quarantine.read().select("metric_name", "verdict", "instance_id"))
        .groupBy("metric_name", "verdict")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("instance_id").alias("n_machines"),
        )
    )


def _mark_duplicates(valid: DataFrame, n_tasks: int) -> DataFrame:
    """Flag every delivery of a sample after the first as a duplicate.

    `n_deliveries` is the total delivery count on the first row and 1 on each duplicate.
    """
    arrival_window = Window.partitionBy(*SAMPLE_KEY).orderBy(
        asc_nulls_last("received_at")
    )
    full_window = arrival_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    dedup_columns = {
        "n": count("*").over(full_window),
        "is_repeat": row_number().over(arrival_window) > 1,
    }
    # Shuffle the arrival time as a delay, which compresses much better than a second timestamp.
    sampled_micros = coalesce(unix_micros("sampled_at"), lit(0))
    delays = valid.select(
        *SAMPLE_KEY, (unix_micros("received_at") - sampled_micros).alias("delay")
    )
    return (
        repartition_if_large(delays, ["instance_id"], n_tasks)
        .select(
            *SAMPLE_KEY,
            timestamp_micros(sampled_micros + col("delay")).alias("received_at"),
        )
        .withColumns(dedup_columns)
        .selectExpr(*valid.columns, "if(is_repeat, 1, n) AS n_deliveries", "is_repeat")
    )


def _count_duplicates(valid: DataFrame) -> DataFrame:
    """Flag duplicates for hot keys like `_mark_duplicates`, with identical duplicates in one row.

    Aggregating instead of using `row_number` avoids sorting a heavily duplicated sample in a
    single task.
    """
    first_deliveries = valid.groupBy(*SAMPLE_KEY).agg(
        F.min("received_at").alias("received_at"), count("*").alias("n_deliveries")
    )
    duplicate_keys = first_deliveries.filter("n_deliveries > 1").selectExpr(
        *SAMPLE_KEY, "received_at AS earliest"
    )
    duplicates = (
        valid.join(prepare_for_skew_join(duplicate_keys), SAMPLE_KEY)
        .groupBy(*valid.columns)
        .agg(expr("count(*) - max(int(received_at = earliest)) AS n_deliveries"))
        .filter("n_deliveries > 0")
    )
    return first_deliveries.selectExpr("*", "false AS is_repeat").union(
        duplicates.selectExpr("*", "true")
    )


def _rejection_reason() -> Column:
    out_of_range = expr(
        f"sample_value < 0 OR (metric_name = '{CPU_METRIC}' AND sample_value > 100)"
    )
    return unusable_reason().when(out_of_range, "out_of_range")


def find_reporting_gaps(samples: DataFrame, longer_than_minutes: int = 60) -> DataFrame:
    """Find gaps between a machine's consecutive CPU samples that exceed `longer_than_minutes`.

    Such a gap cannot fit inside a time bucket of that length, so each bucket is first reduced to
    its first and last sample. The window then processes only a few rows per machine and day,
    regardless of sample volume.
    """
    threshold_seconds = longer_than_minutes * MINUTE
    first_sample_order = struct(
        -unix_micros("sampled_at"), "sample_value", "sampled_at"
    )
    buckets = (
        usable_samples(samples, CPU_METRIC)
        .groupBy(
            "instance_id", period_number("sampled_at", threshold_seconds).alias("slice")
        )
        .agg(
            F.max(first_sample_order).alias("first"),
            F.max(struct("sampled_at", "sample_value")).alias("last"),
        )
    )
    previous_sample = lag("last").over(
        Window.partitionBy("instance_id").orderBy("slice")
    )
    return (
        buckets.withColumn("before", previous_sample)
        .filter(
            micros_between("before.sampled_at", "first.sampled_at")
            > threshold_seconds * MICROS_PER_SECOND
        )
        .select(
            "instance_id",
            col("before.sampled_at").alias("gap_start"),
            col("first.sampled_at").alias("gap_end"),
            seconds_between("before.sampled_at", "first.sampled_at").alias(
                "gap_seconds"
            ),
            col("before.sample_value").alias("cpu_before"),
            col("first.sample_value").alias("cpu_after"),
        )
    )


def summarize_dropped_periods(
    samples: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Summarize per machine the periods and CPU peaks lost when a run drops incomplete periods."""
    periods = with_completeness(
        pivot_metrics_by_period(samples.filter(within("sampled_at", start, end)))
    )
    metric_counts = ", ".join(
        f"struct(count({m.lower()}) AS n, '{m}' AS metric)" for m in METRIC_UNITS
    )
    return (
        periods.groupBy("instance_id")
        .agg(
            expr(f"filter(array({metric_counts}), m -> m.n > 0) AS metrics"),
            expr("int(count(*)) AS n_periods"),
            expr("int(count_if(NOT complete)) AS n_dropped"),
            expr("max(cpuutilization) FILTER (WHERE complete) AS kept_peak_cpu"),
            expr("max(cpuutilization) FILTER (WHERE NOT complete) AS dropped_peak_cpu"),
        )
        .filter("n_dropped > 0")
        .selectExpr(
            "instance_id",
            "size(metrics) AS n_metrics",
            "n_periods",
            "n_dropped",
            "array_min(metrics).metric AS worst_metric",
            "kept_peak_cpu",
            "dropped_peak_cpu",
        )
    )


def find_overlap_conflicts(archive: DataFrame) -> DataFrame:
    """Find periods where overlapping runs report different CPU values or machine types.

    Partial aggregation removes duplicates before the shuffle, leaving each period with one version
    per run whose lookback covers it.
    """
    version = struct("file_path", col("cpuutilization").alias("cpu"), "instancetype")
    differs_from_first = (
        "NOT run.cpu <=> runs[0].cpu OR run.instancetype != runs[0].instancetype"
    )
    return (
        parse_metric_columns(
            filter_well_formed(filter_by_statistic(archive, "Maximum"))
        )
        .groupBy("instanceid", parse_utc_timestamp("period_time").alias("period_time"))
        .agg(sort_array(collect_set(version)).alias("runs"))
        .filter(f"exists(runs, run -> {differs_from_first})")
        .selectExpr(
            "instanceid",
            "period_time",
            "size(array_distinct(runs.file_path)) AS n_runs",
            "runs[0].cpu AS first_cpu",
            "element_at(runs, -1).cpu AS last_cpu",
            "runs[0].instancetype AS first_type",
            "element_at(runs, -1).instancetype AS last_type",
        )
    )


def compute_arrival_delays(samples: DataFrame) -> DataFrame:
    """Summarize the delay from event time to arrival per day and metric, in whole seconds."""
    delays = samples.select(
        utc_date("sampled_at").alias("sample_date"),
        "metric_name",
        seconds_between("sampled_at", "received_at").alias("delay"),
    )
    count_conditions = {
        "n_rows": "true",
        "n_early": "delay < 0",
        "n_over_period": f"delay > {HALF_HOUR}",
        "n_over_day": f"delay > {DAY}",
    }
    keys = ["sample_date", "metric_name"]
    percentiles = {"p50_delay": 50, "p99_delay": 99, "max_delay": 100}
    counts = (
        expr(f"sum(if({condition}, weight, 0)) AS {name}")
        for name, condition in count_conditions.items()
    )
    stats = exact_percentiles(delays, keys, "delay", percentiles, *counts)
    return stats.select(*keys, *count_conditions, *percentiles)
