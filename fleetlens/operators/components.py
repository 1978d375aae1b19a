"""Connected components, in a number of iterations logarithmic in the path length.

Iterations alternate the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). Each step is an aggregation and a join, so the neighbours of a
high-degree node are never collected in a single task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from fleetlens.operators.joins import prepare_for_skew_join
from fleetlens.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for a two-column edge list, where root is the component's smallest node.

    Root nodes are omitted from the output, including nodes that have only self-loops.
    """
    directed_edges = (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        .distinct()
    )
    while True:
        directed_edges = materialize(
            directed_edges.mapInArrow(_compress_batch_paths, directed_edges.schema)
        )
        if _is_star_forest(directed_edges):
            return directed_edges
        directed_edges = _small_star(_large_star(directed_edges))


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add edges to an in-memory union-find and return each node's smallest connected index."""
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node to the minimum node in each smaller neighbour's neighbourhood."""
    min_roots = prepare_for_skew_join(
        edges.groupBy("node").agg(F.min("root")).toDF("root", "least")
    )
    return edges.join(min_roots, "root", "left").selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_roots = prepare_for_skew_join(
        edges.groupBy("node").agg(F.min("root").alias("least"))
    )
    new_edges = edges.join(min_roots, "node").selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    )
    return new_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge, pointing directly to a root."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (id, outgoing)")
    degrees = endpoints.groupBy("id").agg(
        F.sum("outgoing").alias("outgoing"), count("*").alias("n")
    )
    return degrees.filter("outgoing > 0 AND n > 1").isEmpty()


def _compress_batch_paths(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply path compression within each batch to reduce the number of iterations."""
    for batch in batches:
        nodes = pc.unique(pa.concat_arrays(batch.columns)).sort()
        left, right = (
            pc.index_in(column, nodes).to_numpy() for column in batch.columns
        )
        roots = merge_roots(np.arange(len(nodes)), left, right)
        children = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            [nodes.take(children), nodes.take(roots[children])], schema=batch.schema
        )
