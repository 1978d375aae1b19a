"""Track CPU saturation episodes, extending or merging them as late samples arrive."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from fleetlens.functions.clock import (
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    period_number,
    utc_date,
)
from fleetlens.plans.metrics.samples import CPU_METRIC, usable_samples
from fleetlens.plans.thresholds import SATURATED_CPU
from fleetlens.sources.scratch import materialize
from fleetlens.sources.warehouse import Partitions, Warehouse
from fleetlens.streaming import runner

# Maximum gap between saturated samples in one episode, and minimum episode duration for an alert.
MAX_GAP_SECONDS = 20 * MINUTE
MIN_ALERT_SECONDS = 60 * MINUTE


def maintain_cpu_alerts(warehouse: Warehouse, samples: DataFrame) -> DataFrame:
    """Update `cpu_spells` and return the episodes long enough to raise an alert.

    Short episodes are stored too, since they may grow. `hot_times` is an append-only record of the
    timestamps already counted. A batch rewrites only the partitions with changed episodes.
    """
    episodes_table = runner.get_streaming_table(
        warehouse, "cpu_spells", "end_date", "bucket"
    )
    seen_times_table = runner.get_streaming_table(
        warehouse, "hot_times", "sample_date", "batch_id"
    )
    bucket = runner.machine_bucket(episodes_table)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        sample_times = batch_df.drop("sample_value")
        dates = sample_times.select("sample_date").distinct().collect()
        seen_times = seen_times_table.read(dates, sample_times.schema)

        def merge_episodes() -> tuple[DataFrame, Partitions]:
            new_df = _merge_adjacent_episodes(
                _build_partial_episodes(batch_df, seen_times)
            ).withColumn("bucket", bucket)
            lookback_date = min(dates, default=[date.max])[0] - timedelta(days=1)
            existing_df = episodes_table.read(
                runner.partitions_since(episodes_table, lookback_date), new_df.schema
            )
            merged_df = _merge_adjacent_episodes(
                existing_df.unionByName(new_df)
            ).withColumn("bucket", bucket)
            return runner.find_changed_partitions(
                episodes_table, existing_df, merged_df
            )

        episodes_table.update(
            merge_episodes, runner.get_batch_idempotency_key(batch_id)
        )
        runner.append_batch(
            seen_times_table, sample_times.subtract(seen_times), batch_id
        )

    saturated_df = usable_samples(samples, CPU_METRIC).filter(
        col("sample_value") >= SATURATED_CPU
    )
    stream_df = saturated_df.drop("metric_name").withColumn(
        "sample_date", utc_date("sampled_at")
    )
    runner.run_stream(stream_df, episodes_table, write_batch)
    return (
        episodes_table.read().filter("is_alert").drop("is_alert", "end_date", "bucket")
    )


def _build_partial_episodes(
    saturated_df: DataFrame, seen_times: DataFrame
) -> DataFrame:
    """Pre-aggregate a batch into one partial episode per instance and `MAX_GAP_SECONDS` window.

    A window is too short to span two episodes, and this leaves at most 72 rows per instance per
    day. A previously seen timestamp contributes to the peak but is not counted again.
    """
    deduplicated_df = (
        seen_times.withColumn("is_new", lit(False))
        .unionByName(
            saturated_df.withColumn("is_new", lit(True)), allowMissingColumns=True
        )
        .groupBy("instance_id", "sampled_at")
        .agg(
            expr("int(every(is_new)) AS n_times"),
            F.max("sample_value").alias("peak_cpu"),
        )
        .filter("peak_cpu IS NOT NULL")
        .selectExpr("*", "sampled_at AS spell_start", "sampled_at AS spell_end")
    )
    return _aggregate_episodes(
        deduplicated_df, period_number("sampled_at", MAX_GAP_SECONDS)
    )


def _merge_adjacent_episodes(episodes: DataFrame) -> DataFrame:
    """Merge each instance's episodes that overlap or are at most `MAX_GAP_SECONDS` apart."""
    window = Window.partitionBy("instance_id").orderBy("spell_start")
    max_prior_end = F.max("spell_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = (
        micros_between(max_prior_end, "spell_start")
        > MAX_GAP_SECONDS * MICROS_PER_SECOND
    )
    merged_df = _aggregate_episodes(
        episodes.withColumn("apart", exceeds_gap), count_if("apart").over(window)
    )
    return merged_df.withColumns(
        {
            "is_alert": micros_between("spell_start", "spell_end")
            >= MIN_ALERT_SECONDS * MICROS_PER_SECOND,
            "end_date": utc_date("spell_end"),
        }
    )


def _aggregate_episodes(episodes: DataFrame, group_key: Column) -> DataFrame:
    return (
        episodes.withColumn("group", group_key)
        .groupBy("instance_id", "group")
        .agg(
            F.min("spell_start").alias("spell_start"),
            F.max("spell_end").alias("spell_end"),
            F.sum("n_times").alias("n_times"),
            F.max("peak_cpu").alias("peak_cpu"),
        )
        .drop("group")
    )
