"""Helpers for broadcast, skew, null-safe and range joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    octet_length,
    struct,
    to_json,
    unix_micros,
)

from fleetlens.functions.clock import MICROS_PER_SECOND
from fleetlens.sources.scratch import materialize

MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its estimated size fits `max_bytes`.

    Without a hint, Spark only learns the size after it starts shuffling the large side. DataFrames
    over the limit use a sort-merge join, where adaptive query execution (AQE) splits hot keys.
    """
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return df.hint("broadcast" if size_bytes <= max_bytes else "merge")


def prepare_for_skew_join(agg_df: DataFrame) -> DataFrame:
    """Prepare an aggregate to be joined back to a DataFrame with skewed keys.

    AQE splits a hot key only if both sides of the join read directly from a shuffle. An aggregate
    is already partitioned by its keys, so this hides its partitioning from the planner.
    """
    return agg_df.select(inline(array(struct("*"))))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join that treats null keys as equal, as `groupBy` does."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def range_join(
    events: DataFrame,
    intervals: DataFrame,
    key: str,
    time_col: str,
    block_seconds: int,
    how: str = "inner",
) -> DataFrame:
    """Join each event to the intervals that share its key and contain its timestamp.

    Intervals are [`span_start`, `span_end`) in epoch microseconds. Each is replicated to every time
    bucket it touches, and the bucket is added to the join key. This limits the intervals checked
    per event and spreads hot keys across buckets.
    """
    bucket_micros = block_seconds * MICROS_PER_SECOND
    event_micros = unix_micros(time_col)
    buckets = expr(
        f"explode(sequence(span_start DIV {bucket_micros}, span_end DIV {bucket_micros}))"
    )
    exploded = intervals.withColumnRenamed(key, "_key").withColumn("_block", buckets)
    conditions = [
        col(key) == col("_key"),
        expr(f"unix_micros({time_col}) DIV {bucket_micros} = _block"),
        event_micros >= col("span_start"),
        event_micros < col("span_end"),
    ]
    # Spark's size estimate ignores the explode, so it could broadcast far more data than expected.
    joined = events.join(broadcast_if_small(materialize(exploded)), conditions, how)
    return joined.drop("_key", "_block", "span_start", "span_end")
