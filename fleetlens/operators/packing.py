"""Distributed bin packing within arbitrarily large groups.

Each group is split into shards, which are packed using best-fit decreasing. This leaves at most one
half-empty bin per shard. Those bins are then repacked as items until no two bins in a group can be
merged. Each iteration reduces the work by a factor of roughly the shard size.
"""

from bisect import bisect_left, insort
from collections.abc import Sequence
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    greatest,
    lit,
    pandas_udf,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from fleetlens.operators.rows import top_per_key
from fleetlens.operators.sequences import running_total
from fleetlens.sources.scratch import materialize, materialize_as_table

ITEMS_PER_SHARD = 2_000


def pack(
    items: DataFrame,
    keys: Sequence[str],
    id_col: str,
    size_col: str,
    capacity: float,
    items_per_shard: int = ITEMS_PER_SHARD,
) -> DataFrame:
    """Return each item's keys, ID, size and assigned `bin_no` (1-based within each group).

    IDs must be unique within a group, keys non-null, and sizes non-negative. An item larger than
    `capacity` gets its own bin.
    """
    item_sizes = materialize(
        items.select(*keys, col(id_col).alias("item"), col(size_col).alias("size"))
    )
    assignments = materialize(
        _pack_shards(item_sizes, keys, capacity, items_per_shard, seed=0)
    )
    for seed in count(1):
        bins = assignments.groupBy(*keys, col("bin").alias("item")).agg(
            F.sum("size").alias("size")
        )
        underfilled = materialize(_find_underfilled_bins(bins, keys, capacity))
        if underfilled.isEmpty():
            break
        merged = _pack_shards(underfilled, keys, capacity, items_per_shard, seed)
        bin_map = merged.select(
            *keys, col("item").alias("bin"), col("bin").alias("new_bin")
        )
        assignments = materialize_as_table(
            assignments.join(bin_map, [*keys, "bin"], "left").select(
                *keys, "item", "size", coalesce("new_bin", "bin").alias("bin")
            )
        )
    used_bins = assignments.where("item = bin").select(*keys, "bin")
    bin_numbers = running_total(used_bins, keys, ["bin"], lit(1))
    return assignments.join(bin_numbers, [*keys, "bin"]).select(
        *keys,
        col("item").alias(id_col),
        col("size").alias(size_col),
        col("running").cast("int").alias("bin_no"),
    )


def best_fit(sizes: Sequence[float], capacity: float) -> list[int]:
    """Assign each item in order to the fullest bin it fits. A bin ID is its first item's index."""
    open_bins: list[tuple[float, int]] = []
    assignments = []
    for index, size in enumerate(sizes):
        best_pos = bisect_left(open_bins, (size, 0))
        remaining, bin_id = (
            open_bins.pop(best_pos) if best_pos < len(open_bins) else (capacity, index)
        )
        insort(open_bins, (remaining - size, bin_id))
        assignments.append(bin_id)
    return assignments


def _pack_shards(
    items: DataFrame,
    keys: Sequence[str],
    capacity: float,
    items_per_shard: int,
    seed: int,
) -> DataFrame:
    """Pack each shard and add `bin`, the ID of the largest item in the assigned bin."""

    @pandas_udf("array<int>")
    def best_fit_udf(shards: pd.Series) -> pd.Series:
        return shards.map(lambda sizes: best_fit(sizes.tolist(), capacity))

    shard_counts = items.groupBy(*keys).agg(
        ceil(F.count("*") / items_per_shard).alias("n_shards")
    )
    return (
        items.join(shard_counts, list(keys))
        .groupBy(*keys, pmod(xxhash64("item", lit(seed)), "n_shards"))
        .agg(sort_array(collect_list(struct("size", "item")), asc=False).alias("shard"))
        .withColumn("bins", best_fit_udf("shard.size"))
        .selectExpr(
            *keys,
            "inline(zip_with(shard, bins, (x, b) -> struct(x.item, x.size, shard[b].item)))"
            " AS (item, size, bin)",
        )
    )


def _find_underfilled_bins(
    bins: DataFrame, keys: Sequence[str], capacity: float
) -> DataFrame:
    """For groups whose two emptiest bins can merge, return those two and any at most half full."""
    # The tolerance prevents looping on sums that differ from capacity only by floating-point error.
    mergeable_groups = (
        top_per_key(bins, keys, ["size"], 2, "position")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n"),
            F.sum("size").alias("both"),
            F.max("size").alias("second"),
        )
        .where((col("n") == 2) & (col("both") < capacity * (1 - 1e-9)))
    )
    is_underfilled = col("size") <= greatest("second", lit(capacity / 2)) * (1 + 1e-12)
    return (
        bins.join(mergeable_groups, list(keys))
        .where(is_underfilled)
        .select(*keys, "item", "size")
    )
