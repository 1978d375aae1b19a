"""Operators on rows that are ordered within a key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lag, lit, spark_partition_id

from fleetlens.functions import ColumnOrName, to_column
from fleetlens.operators.joins import null_safe_join
from fleetlens.sources.scratch import materialize


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    amount: ColumnOrName,
) -> DataFrame:
    """Add the cumulative sum (`running`) and overall sum (`total`) of `amount` per key.

    A plain window would sort each key in a single task. Range partitioning first spreads a hot key
    across many tasks, so only the per-partition subtotals are combined in a single task.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumns(
            {"_range": spark_partition_id(), "_amount": to_column(amount)}
        )
    )
    key_window = Window.partitionBy(*keys).orderBy("_range")
    total_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(F.sum("_amount").alias("_subtotal"))
        .select(
            *keys,
            "_range",
            (F.sum("_subtotal").over(key_window) - col("_subtotal")).alias("_before"),
            F.sum("_subtotal").over(total_window).alias("total"),
        )
    )
    partition_window = Window.partitionBy(*keys, "_range").orderBy(*order_by)
    local_cumsum = F.sum("_amount").over(
        partition_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        null_safe_join(
            partitioned.withColumn("running", local_cumsum), offsets, [*keys, "_range"]
        )
        .withColumn("running", col("running") + col("_before"))
        .drop("_range", "_amount", "_before")
    )


def number_streaks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    continues_streak: Callable[[Callable[[ColumnOrName], Column]], Column],
    output_col: str,
) -> DataFrame:
    """Number streaks of consecutive rows per key from 1, in `output_col` (gaps and islands).

    `continues_streak(lag)` returns whether a row extends the current streak, where `lag(column)`
    is the previous row's value. Each key is sorted in a single task, so the input must already be
    aggregated to a calendar-bounded row count: one row per day, listing or half hour.
    """
    window = Window.partitionBy(*keys).orderBy(order_by)
    same_streak = continues_streak(lambda column: lag(column).over(window))
    with_start_flags = df.withColumn(output_col, ~coalesce(same_streak, lit(False)))
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return with_start_flags.withColumn(
        output_col, count_if(output_col).over(running_window).cast("int")
    )
