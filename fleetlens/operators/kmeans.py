"""k-means with deterministic initialization and no empty clusters.

Spark's built-in k-means initializes randomly and may return fewer than k clusters. This version
initializes from equal-sized buckets of points sorted by their mean, so the result is reproducible
and never worse than that initial split. Each iteration is one aggregation returning k rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    count,
    count_distinct,
    count_if,
    element_at,
    expr,
    lit,
    size,
    sqrt,
    struct,
    transform,
)

from fleetlens.functions.numbers import array_sum
from fleetlens.operators.sequences import running_total
from fleetlens.sources.scratch import materialize

Centroids = list[list[float]]


def kmeans(
    points: DataFrame, id_col: str, vector_col: str, k: int, tolerance: float = 0.01
) -> DataFrame:
    """Add each point's `cluster_no` (1-based) and `distance` to its cluster centroid.

    The number of clusters is k, capped at the number of distinct vectors. Iteration stops once the
    fraction of points closer to another centroid than to their own is at most `tolerance`.
    """
    points = materialize(points)
    n_points, n_distinct, n_dims = points.agg(
        count("*"), count_distinct(vector_col), F.max(size(vector_col))
    ).first()
    if not n_points:
        return points.withColumns({"cluster_no": lit(1), "distance": lit(0.0)})
    k = min(k, n_distinct)

    # `centroids` are the means of the clusters assigned using the `previous` centroids.
    centroids = _init_centroids(points, id_col, vector_col, n_dims, k)
    previous = None
    while True:
        assigned = points.withColumn(
            "cluster_no", _nearest_centroid(vector_col, centroids)
        )
        is_reassigned = (
            col("cluster_no") != _nearest_centroid(vector_col, previous)
            if previous
            else lit(True)
        )
        means, n_reassigned = _compute_centroids(
            assigned, vector_col, n_dims, is_reassigned
        )
        if previous and n_reassigned <= tolerance * n_points:
            break
        if len(means) == k:
            centroids, previous = means, centroids
        else:
            centroids = [*means, _farthest_point(points, vector_col, means)]
            previous = None

    distance = sqrt(
        element_at(_squared_distances(vector_col, centroids), col("cluster_no"))
    )
    clustered = points.withColumn("cluster_no", _nearest_centroid(vector_col, previous))
    return clustered.withColumn("distance", distance)


def _init_centroids(
    points: DataFrame, id_col: str, vector_col: str, n_dims: int, k: int
) -> Centroids:
    with_sums = points.withColumn("_level", array_sum(vector_col))
    ranked = running_total(with_sums, [], ["_level", id_col], lit(1))
    bucketed = ranked.withColumn("cluster_no", expr(f"(running - 1) * {k} DIV total"))
    return _compute_centroids(bucketed, vector_col, n_dims, lit(False))[0]


def _compute_centroids(
    assigned: DataFrame, vector_col: str, n_dims: int, condition: Column
) -> tuple[Centroids, int]:
    """Return the centroids of non-empty clusters and the number of points matching `condition`."""
    mean = expr(
        f"array({', '.join(f'avg({vector_col}[{i}])' for i in range(n_dims))}) AS mean"
    )
    clusters = (
        assigned.groupBy("cluster_no")
        .agg(mean, count_if(condition).alias("n"))
        .collect()
    )
    return [cluster.mean for cluster in sorted(clusters)], sum(
        cluster.n for cluster in clusters
    )


def _farthest_point(
    points: DataFrame, vector_col: str, centroids: Centroids
) -> list[float]:
    min_sq_dist = array_min(_squared_distances(vector_col, centroids))
    return points.agg(F.max(struct(min_sq_dist, vector_col))[vector_col]).first()[0]


def _squared_distances(vector_col: str, centroids: Centroids) -> Column:
    centroids_sql = ", ".join(
        f"array({', '.join(f'{x!r}D' for x in centroid)})" for centroid in centroids
    )
    sq_diffs = f"zip_with({vector_col}, centre, (x, c) -> (x - c) * (x - c))"
    return expr(
        f"transform(array({centroids_sql}), centre -> aggregate({sq_diffs}, 0D, (a, b) -> a + b))"
    )


def _nearest_centroid(vector_col: str, centroids: Centroids) -> Column:
    indexed_distances = transform(
        _squared_distances(vector_col, centroids),
        lambda dist, i: struct(dist, (i + 1).alias("number")),
    )
    return array_min(indexed_distances)["number"]
