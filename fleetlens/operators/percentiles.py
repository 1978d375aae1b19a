"""Exact percentiles for arbitrarily large groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from fleetlens.operators.sequences import running_total


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute nearest-rank percentiles per key, with one column per entry in `percentiles`.

    Percentile p is the value at rank ceil(p * n / 100) among n non-null values. Value counts are
    aggregated before the shuffle and ranked across tasks, so no task holds an entire group.
    `extra_aggs` are additional aggregates over the distinct values (including null) and their row
    counts, available as `weight`.
    """
    histogram = df.groupBy(*keys, value_col).agg(count("*").alias("weight"))
    n_non_null = when(col(value_col).isNotNull(), col("weight")).otherwise(0)
    aggs = (
        F.min(when(expr(f"running * 100 >= total * {percent}"), col(value_col))).alias(
            name
        )
        for name, percent in percentiles.items()
    )
    return (
        running_total(histogram, keys, [value_col], n_non_null)
        .groupBy(*keys)
        .agg(*aggs, *extra_aggs)
    )
