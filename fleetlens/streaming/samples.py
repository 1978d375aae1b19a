"""Tables updated incrementally from the stream of monitoring samples."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, expr, lit

from fleetlens.functions.clock import utc_date
from fleetlens.functions.rates import mbps
from fleetlens.operators.joins import broadcast_if_small
from fleetlens.operators.partitioning import reduce_within_keys, tasks_for_rows
from fleetlens.plans.metrics.samples import (
    CPU_METRIC,
    SAMPLE_KEY,
    is_usable,
    unusable_reason,
    pivot_metrics_by_period,
)
from fleetlens.plans.prices.offers import with_price
from fleetlens.sources.schemas import METRIC_COLUMNS
from fleetlens.sources.scratch import materialize
from fleetlens.sources.warehouse import WHOLE_TABLE, Partitions, StoredTable, Warehouse
from fleetlens.streaming import runner
from fleetlens.streaming.runner import HOURLY_PARTITION_COLUMNS


def upsert_period_maxima(warehouse: Warehouse, samples: DataFrame) -> DataFrame:
    """Upsert into `period_maxima`, the wide half-hourly table; late samples update their period."""
    table = runner.get_streaming_table(
        warehouse, "period_maxima", *HOURLY_PARTITION_COLUMNS
    )
    partition_exprs = runner.hourly_partition_expressions(table, "period_time")
    aggregate_max = _max_by_keys(
        ["instance_id", "period_time", *HOURLY_PARTITION_COLUMNS], METRIC_COLUMNS
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        runner.upsert_batch(
            table,
            pivot_metrics_by_period(batch_df).withColumns(partition_exprs),
            aggregate_max,
            batch_id,
        )

    runner.run_stream(
        samples.filter(is_usable()).drop("received_at"), table, process_batch
    )
    return table.read().drop(*HOURLY_PARTITION_COLUMNS)


def upsert_network_rates(warehouse: Warehouse, samples: DataFrame) -> DataFrame:
    """Upsert into `network_rates` and return the rows that have a rate.

    A rate requires both NetworkIn and NetworkOut. An unmatched sample is retained in the table
    until the other direction arrives, with no timeout.
    """
    table = runner.get_streaming_table(
        warehouse, "network_rates", *HOURLY_PARTITION_COLUMNS
    )
    partition_exprs = runner.hourly_partition_expressions(table, "sampled_at")
    key_columns = ["instance_id", "sampled_at"]
    direction_columns = ["networkin", "networkout"]
    network_samples = samples.filter(is_usable("NetworkIn", "NetworkOut")).selectExpr(
        "instance_id",
        "sampled_at",
        "if(metric_name = 'NetworkIn', sample_value, NULL) AS networkin",
        "if(metric_name = 'NetworkOut', sample_value, NULL) AS networkout",
    )

    def compute_rates(df: DataFrame) -> DataFrame:
        maxima = _max_by_keys(
            [*key_columns, *HOURLY_PARTITION_COLUMNS], direction_columns
        )(df)
        return maxima.select(
            *key_columns,
            *direction_columns,
            mbps(*direction_columns).alias("mbps"),
            *HOURLY_PARTITION_COLUMNS
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = _max_by_keys(key_columns, direction_columns)(batch_df).withColumns(
            partition_exprs
        )
        runner.upsert_batch(table, updates, compute_rates, batch_id)

    runner.run_stream(network_samples, table, process_batch)
    return table.read().filter("mbps IS NOT NULL").drop(*HOURLY_PARTITION_COLUMNS)


def land_samples(warehouse: Warehouse, samples: DataFrame) -> DataFrame:
    """Deduplicate usable samples into `landed_samples`; quarantine the rest in `unusable_samples`.

    Each batch appends only the samples missing from its date partitions, so existing data is never
    rewritten.
    """
    table = runner.get_streaming_table(
        warehouse, "landed_samples", "sample_date", "batch_id"
    )
    quarantine_table = runner.get_streaming_table(
        warehouse, "unusable_samples", "batch_id"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        runner.append_batch(
            quarantine_table, batch_df.filter("verdict IS NOT NULL"), batch_id
        )
        usable_samples = batch_df.filter("verdict IS NULL").select(
            *SAMPLE_KEY, "sample_date"
        )
        runner.append_batch(
            table, _deduplicate_new_samples(table, usable_samples), batch_id
        )

    classified_samples = samples.withColumns(
        {"sample_date": utc_date("sampled_at"), "verdict": unusable_reason()}
    )
    runner.run_stream(classified_samples, table, process_batch)
    return table.read().drop("batch_id")


def update_low_cpu_watchlist(
    warehouse: Warehouse,
    samples: DataFrame,
    running_instances: DataFrame,
    offers: DataFrame,
    cpu_threshold: float,
) -> DataFrame:
    """Update `low_cpu_watchlist`: priced, running instances whose peak CPU is below the threshold.

    `cpu_peaks` stores each instance's all-time peak, so an instance that reaches the threshold
    stays off the watchlist. Each batch recomputes only the buckets containing its instances. The
    watchlist is fully refreshed on startup to pick up inventory and price changes.
    """
    table = runner.get_streaming_table(warehouse, "low_cpu_watchlist", "bucket")
    peaks_table = runner.get_streaming_table(warehouse, "cpu_peaks", "bucket")
    priced_instances = with_price(
        running_instances.withColumn("instancetype", col("instance_type")), offers
    )
    instances = priced_instances.select(
        "instance_id", "account_id", "az", "instance_type", "price"
    )
    instances = materialize(instances)
    aggregate_max = _max_by_keys(["instance_id", "bucket"], ["peak_cpu", "last_sample"])
    cpu_samples = samples.filter(is_usable(CPU_METRIC)).select(
        "instance_id",
        col("sample_value").alias("peak_cpu"),
        col("sampled_at").alias("last_sample"),
        runner.machine_bucket(peaks_table).alias("bucket"),
    )

    def refresh_watchlist(buckets: Partitions) -> None:
        low_cpu_peaks = peaks_table.read(buckets, cpu_samples.schema).filter(
            col("peak_cpu") < cpu_threshold
        )
        table.write(instances.join(low_cpu_peaks, "instance_id"), buckets)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = materialize(aggregate_max(batch_df))
        runner.upsert_batch(peaks_table, updates, aggregate_max, batch_id)
        refresh_watchlist(peaks_table.partitions_of(updates))

    refresh_watchlist(WHOLE_TABLE)
    runner.run_stream(cpu_samples, table, process_batch)
    return table.read().drop("bucket")


def _deduplicate_new_samples(table: StoredTable, samples: DataFrame) -> DataFrame:
    """Return the distinct samples that are not already in the table.

    The batch is compared only with existing samples that fall within its time range for the same
    instance.
    """
    counts_by_date = dict(samples.groupBy("sample_date").count().collect())
    existing_df = table.read([(day,) for day in counts_by_date], samples.schema)
    n_rows = sum(counts_by_date.values())
    if not existing_df.isEmpty():
        time_ranges = samples.groupBy(col("instance_id").alias("machine")).agg(
            F.min("sampled_at").alias("earliest"), F.max("sampled_at").alias("latest")
        )
        in_time_range = expr(
            "instance_id = machine AND sampled_at BETWEEN earliest AND latest"
        )
        existing_df = existing_df.join(
            broadcast_if_small(materialize(time_ranges)), in_time_range, "semi"
        )
        n_rows += existing_df.count()

    def select_new_samples(df: DataFrame) -> DataFrame:
        deduplicated_df = df.groupBy(*samples.columns).agg(
            every("is_new").alias("is_new")
        )
        return deduplicated_df.filter("is_new").drop("is_new")

    combined_df = samples.withColumn("is_new", lit(True)).union(
        existing_df.withColumn("is_new", lit(False))
    )
    return reduce_within_keys(
        combined_df, "instance_id", tasks_for_rows(n_rows), select_new_samples
    )


def _max_by_keys(
    key_columns: Sequence[str], value_columns: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    return lambda df: df.groupBy(*key_columns).agg(
        *(F.max(name).alias(name) for name in value_columns)
    )
