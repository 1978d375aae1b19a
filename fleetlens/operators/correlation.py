"""Exact pairwise correlation of time series without a row-level self-join.

Each series is one row. Groups are partitioned into tiles by series start time. Each task compares
two tiles using matrix products and emits only the pairs that meet the thresholds. A series is
replicated to another tile only if enough of its timestamps fall within that tile's time range,
which never drops a qualifying pair.

Correlation is computed over each pair's common timestamps, which can be any subset, so pairs cannot
be pruned using summary statistics. For overlapping series, compute and shuffle costs are therefore
quadratic in the group size, while memory per task is independent of it.
"""

from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    collect_list,
    expr,
    greatest,
    lit,
    size,
    struct,
)

from fleetlens.operators.joins import prepare_for_skew_join
from fleetlens.operators.partitioning import repartition_fixed
from fleetlens.operators.sequences import running_total
from fleetlens.sources.scratch import materialize

# Approximate number of series per tile; tiles of long series hold fewer.
SERIES_PER_TILE = 20_000
POINTS_PER_TILE = 8_000_000
_SERIES_PER_STEP = 1_000
_PAIRS_PER_STEP = 2_000


def find_correlated_pairs(
    series: DataFrame,
    keys: Sequence[str],
    min_overlap: int,
    min_correlation: float,
    series_per_tile: int = SERIES_PER_TILE,
) -> DataFrame:
    """Return correlated pairs as (keys, name_a, name_b, n_common, correlation).

    The input schema is (keys, name, time, value). Keys and names are strings, `time` is an array of
    distinct integer timestamps, and `value` holds the corresponding values. A pair qualifies if
    name_a < name_b, they share at least `min_overlap` timestamps, neither is constant over those
    timestamps, and their Pearson correlation over them is at least `min_correlation`.
    """
    is_eligible = f"size(time) >= {min_overlap} AND array_min(value) < array_max(value)"
    series = series.select(*keys, "name", "time", "value").filter(is_eligible)
    tiled = replicate_to_tiles(series, keys, min_overlap, series_per_tile)

    def correlate_tiles(tiles: pa.Table) -> pa.Table:
        tiles = tiles.sort_by("name")
        pair_batches = _iter_correlated_pairs(tiles, min_overlap, min_correlation)
        idx_a, idx_b, n_common, correlation = map(np.concatenate, zip(*pair_batches))
        return pa.table(
            {key: tiles[key].take(idx_a) for key in keys}
            | {"name_a": tiles["name"].take(idx_a), "name_b": tiles["name"].take(idx_b)}
            | {"n_common": n_common, "correlation": correlation}
        )

    string_fields = ", ".join(f"{name} string" for name in [*keys, "name_a", "name_b"])
    grouped = repartition_fixed(tiled, [*keys, "low", "high"]).groupBy(
        *keys, "low", "high"
    )
    return grouped.applyInArrow(
        correlate_tiles, f"{string_fields}, n_common bigint, correlation double"
    )


def replicate_to_tiles(
    series: DataFrame, keys: Sequence[str], min_overlap: int, series_per_tile: int
) -> DataFrame:
    """Replicate each series to every tile pair (`low`, `high`) that could contain a match."""
    weight = greatest(size("time"), lit(POINTS_PER_TILE // series_per_tile))
    by_start = running_total(
        materialize(series), keys, [array_min("time"), "name"], weight
    )
    tile = expr(f"(running - 1) DIV {POINTS_PER_TILE} AS tile")
    tiled = materialize(by_start.select(*series.columns, tile))
    tile_ranges = (
        tiled.groupBy(*keys, "tile")
        .agg(
            F.min(array_min("time")).alias("first"),
            F.max(array_max("time")).alias("last"),
        )
        .groupBy(*keys)
        .agg(collect_list(struct("tile", "first", "last")).alias("spans"))
    )
    overlaps = (
        f"size(filter(time, t -> t BETWEEN span.first AND span.last)) >= {min_overlap}"
    )
    return (
        tiled.join(prepare_for_skew_join(tile_ranges), list(keys))
        .withColumn("other", expr(f"explode(filter(spans, span -> {overlaps}).tile)"))
        .selectExpr(
            *tiled.columns, "least(tile, other) AS low", "greatest(tile, other) AS high"
        )
    )


def _iter_correlated_pairs(
    tiles: pa.Table, min_overlap: int, min_correlation: float
) -> Iterator[tuple]:
    """Yield batches of qualifying pairs: (lower index, higher index, n_common, correlation)."""
    values = _to_matrix(tiles)
    tile_ids = tiles["tile"].to_numpy()
    low = tiles["low"][0].as_py()
    high = tiles["high"][0].as_py()
    tile_rows = (np.flatnonzero(tile_ids == tile_id) for tile_id in (low, high))
    batches = (
        np.array_split(rows, 1 + len(rows) // _SERIES_PER_STEP) for rows in tile_rows
    )
    for left, right in product(*batches):
        pair_mask = (left[:, None] < right) | (low != high)
        n_common, correlation, unstable = _correlate_all_pairs(
            values[left], values[right]
        )
        eligible = pair_mask & (n_common >= min_overlap)
        to_recompute = np.argwhere(eligible & unstable)
        for start in range(0, len(to_recompute), _PAIRS_PER_STEP):
            i, j = to_recompute[start : start + _PAIRS_PER_STEP].T
            correlation[i, j] = _correlate_rows(values[left[i]], values[right[j]])

        i, j = np.nonzero(eligible & (correlation >= min_correlation))
        idx_a, idx_b = np.sort([left[i], right[j]], axis=0)
        yield idx_a, idx_b, n_common[i, j].astype(np.int64), np.minimum(
            correlation[i, j], 1.0
        )


def _to_matrix(tiles: pa.Table) -> np.ndarray:
    """Pivot to one row per series and one column per timestamp, with NaN for missing values."""
    times = tiles["time"].combine_chunks()
    unique_times, columns = np.unique(times.flatten().to_numpy(), return_inverse=True)
    rows = np.repeat(np.arange(len(times)), times.value_lengths().to_numpy())
    matrix = np.full((len(times), len(unique_times)), np.nan)
    matrix[rows, columns] = tiles["value"].combine_chunks().flatten().to_numpy()
    return matrix


def _correlate_all_pairs(
    x: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Correlate all rows of x with all rows of y, flagging possible catastrophic cancellation."""
    has_x = (~np.isnan(x)).astype(float)
    has_y = (~np.isnan(y)).astype(float)
    x, y = (
        np.nan_to_num(matrix - np.nanmean(matrix, axis=1, keepdims=True))
        for matrix in (x, y)
    )
    n = has_x @ has_y.T
    sum_x, sum_y = x @ has_y.T, has_x @ y.T
    sum_sq_x = (x * x) @ has_y.T
    sum_sq_y = has_x @ (y * y).T
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_sq_x - sum_x**2 / n
        sq_dev_y = sum_sq_y - sum_y**2 / n
        correlation = (x @ y.T - sum_x * sum_y / n) / np.sqrt(sq_dev_x * sq_dev_y)
    return n, correlation, (sq_dev_x <= 1e-4 * sum_sq_x) | (sq_dev_y <= 1e-4 * sum_sq_y)


def _correlate_rows(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Correlate x and y row-wise, centred over common timestamps; NaN if either is constant."""
    is_missing = np.isnan(x) | np.isnan(y)

    def demean(matrix: np.ndarray) -> np.ndarray:
        matrix = np.where(is_missing, np.nan, matrix)
        matrix -= np.nanmin(matrix, axis=1, keepdims=True)
        return np.nan_to_num(matrix - np.nanmean(matrix, axis=1, keepdims=True))

    x, y = demean(x), demean(y)
    with np.errstate(invalid="ignore"):
        return (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
