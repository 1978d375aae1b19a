"""Run streaming queries and write their micro-batches to stored tables."""

import math
from collections import Counter
from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, expr, lit, pmod

from fleetlens.functions.clock import slot_of_day, utc_date
from fleetlens.operators.joins import broadcast_if_small
from fleetlens.operators.partitioning import (
    repartition_fixed,
    repartition_if_large,
    tasks_for_rows,
)
from fleetlens.sources.layout import Layout, unsorted_writes
from fleetlens.sources.scratch import materialize
from fleetlens.sources.warehouse import Partitions, StoredTable, Warehouse

# Trigger interval, such as '5 minutes'. When set, a job keeps running and polls for new files.
INTERVAL_SETTING = "spark.fleetlens.stream.interval"

# Number of instance hash buckets for a new table. One task writes each partition, and a change to
# one instance rewrites its whole partition, so this should scale with fleet size.
BUCKETS_SETTING = "spark.fleetlens.stream.buckets"
DEFAULT_BUCKETS = "2"

# Partition columns for tables that are rewritten at hourly granularity.
HOURLY_PARTITION_COLUMNS = ["day", "hour", "bucket"]

_BEFORE_FIRST_BATCH = -1

# A merge holds two copies of each row, so this many columns use the memory of one narrow row.
_COLUMNS_PER_WIDTH = 3


def run_stream(
    stream_df: DataFrame,
    table: StoredTable,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Process all available input in micro-batches with `write_batch`, which writes to `table`.

    The checkpoint is stored next to the table, so the next call resumes where this one ended. An
    interrupted batch is replayed.
    """
    spark = stream_df.sparkSession
    interval = spark.conf.get(INTERVAL_SETTING, None)
    query = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", (table.progress / "stream").path)
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()

    if table.exists():
        table.register()
    else:
        write_batch(spark.createDataFrame([], stream_df.schema), _BEFORE_FIRST_BATCH)


def get_streaming_table(
    warehouse: Warehouse, name: str, *partition_by: str
) -> StoredTable:
    """Return a table registered in the catalog by root path only, since every batch changes it."""
    return warehouse.table(name, Layout(partition_by, list_partitions=False))


def get_batch_idempotency_key(batch_id: int) -> str | None:
    """Return the step ID that ensures a batch is applied to a table exactly once."""
    return None if batch_id == _BEFORE_FIRST_BATCH else f"batch-{batch_id}"


def machine_bucket(table: StoredTable) -> Column:
    """Return the hash bucket of `instance_id`, using the bucket count fixed at table creation."""
    if not table.progress.holds("buckets=*"):
        n_buckets = table.warehouse.spark.conf.get(BUCKETS_SETTING, DEFAULT_BUCKETS)
        (table.progress / f"buckets={int(n_buckets)}").create_folder()
    (bucket_marker,) = table.progress.glob("buckets=*")
    return pmod(F.hash("instance_id"), lit(int(bucket_marker.removeprefix("buckets="))))


def hourly_partition_expressions(
    table: StoredTable, time_column: str
) -> dict[str, Column]:
    """Return an expression for each of `HOURLY_PARTITION_COLUMNS`, given a timestamp column."""
    return dict(
        zip(
            HOURLY_PARTITION_COLUMNS,
            [utc_date(time_column), slot_of_day(time_column), machine_bucket(table)],
        )
    )


def upsert_batch(
    table: StoredTable,
    batch_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    batch_id: int,
) -> None:
    """Upsert a batch using `merge_fn`, rewriting only the partitions whose rows change.

    A duplicate, or a late sample that sets no new maximum, causes no rewrite. `merge_fn` must group
    by at least instance and partition, and `batch_df` must have one row per group. Only instances
    in the batch are merged; the other rows of a changed partition are copied.
    """
    # Consume the batch even on replay, or a stateful stream would not commit its state.
    new_df = materialize(batch_df)

    def compute_update() -> tuple[DataFrame, Partitions]:
        new_counts = _count_rows_per_partition(table, new_df)
        schema = merge_fn(new_df).schema
        if table.read(new_counts, schema).isEmpty():
            return merge_fn(
                _repartition_for_write(table, new_df, new_counts.total())
            ), list(new_counts)
        instance_ids = broadcast_if_small(
            materialize(new_df.selectExpr("instance_id AS id").distinct())
        )

        def read_existing(partitions: Partitions, how: str) -> DataFrame:
            return table.read(partitions, schema).join(
                instance_ids, expr("instance_id <=> id"), how
            )

        def merge_with_batch(
            existing_df: DataFrame, partitions: Partitions
        ) -> DataFrame:
            df = existing_df.select(*new_df.columns).union(
                new_df.filter(_partition_filter(table, partitions))
            )
            return merge_fn(
                _repartition_for_write(
                    table,
                    df,
                    sum(new_counts[p] + existing_counts[p] for p in partitions),
                )
            )

        # A partition must change if it receives more rows than it stores for the batch's instances.
        existing_counts = _count_rows_per_partition(
            table, read_existing(new_counts, "semi")
        )
        changed_partitions = list(new_counts - existing_counts)
        if candidate_partitions := new_counts.keys() - changed_partitions:
            existing_df = read_existing(candidate_partitions, "semi")
            changed_partitions += table.partitions_of(
                _changed_rows(
                    existing_df, merge_with_batch(existing_df, candidate_partitions)
                )
            )
        rewrite_df = table.read(changed_partitions, schema)
        if tasks_for_rows(rewrite_df.count()) <= 1:
            # Shuffling this few rows is cheap and produces a single file per partition.
            return merge_with_batch(rewrite_df, changed_partitions), changed_partitions
        merged_df = merge_with_batch(
            read_existing(changed_partitions, "semi"), changed_partitions
        )
        return (
            merged_df.unionByName(read_existing(changed_partitions, "anti")),
            changed_partitions,
        )

    with unsorted_writes(new_df.sparkSession), unsorted_writes(table.warehouse.spark):
        table.update(compute_update, get_batch_idempotency_key(batch_id))


def find_changed_partitions(
    table: StoredTable, existing_df: DataFrame, merged_df: DataFrame
) -> tuple[DataFrame, Partitions]:
    """Return the merged rows and partition values of the partitions where the two inputs differ.

    Neither input may contain duplicate rows.
    """
    columns = existing_df.columns
    partition_columns = list(table.layout.partition_by)
    merged_df = materialize(merged_df.select(*columns))
    partitions_df = materialize(
        _changed_rows(existing_df, merged_df).select(*partition_columns).distinct()
    )
    df = merged_df.join(
        broadcast_if_small(partitions_df), partition_columns, "semi"
    ).select(*columns)
    return repartition_fixed(df, partition_columns), table.partitions_of(partitions_df)


def partitions_since(table: StoredTable, start_date: date) -> Partitions:
    """List partitions on or after `start_date`. The first partition column must be a date."""
    dates = (subdir.partition("=")[2] for subdir in table.location.glob("*=*"))
    return [(day,) for day in dates if day >= start_date.isoformat()]


def append_batch(table: StoredTable, batch_df: DataFrame, batch_id: int) -> None:
    """Append a batch to a table whose last partition column is `batch_id`."""
    output_df = batch_df.withColumn("batch_id", lit(batch_id))
    table.update(lambda: (output_df, []), get_batch_idempotency_key(batch_id))


def _changed_rows(existing_df: DataFrame, merged_df: DataFrame) -> DataFrame:
    return (
        merged_df.unionByName(existing_df)
        .groupBy(*existing_df.columns)
        .count()
        .filter("count = 1")
    )


def _count_rows_per_partition(table: StoredTable, df: DataFrame) -> Counter:
    counts = df.groupBy(*table.layout.partition_by).count().collect()
    return Counter({tuple(partition): n_rows for *partition, n_rows in counts})


def _partition_filter(table: StoredTable, partitions: Partitions) -> Column:
    """Build a predicate matching the given partitions, whose values must be dates or numbers."""
    string_cols = (
        expr(f"coalesce(string({name}), 'None')") for name in table.layout.partition_by
    )
    return concat_ws("/", *string_cols).isin(
        ["/".join(map(str, values)) for values in partitions]
    )


def _repartition_for_write(table: StoredTable, df: DataFrame, n_rows: int) -> DataFrame:
    """Colocate each table partition in one task.

    File creation is slow, so even small inputs use all cores.
    """
    width = math.ceil(len(df.columns) / _COLUMNS_PER_WIDTH)
    return repartition_if_large(
        df, table.layout.partition_by, max(2, tasks_for_rows(n_rows, width))
    )
