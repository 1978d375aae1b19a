"""Shared helpers for similarity joins: exact deduplication, tiling and link counting.

Exact duplicates are compared once, through a representative row. Candidate groups too large for
one task are split into tiles. Instead of listing every pair, a tile returns one row per member,
with its link count and a single link that keeps its component connected.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    asc_nulls_last,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from fleetlens.operators.components import connected_components, merge_roots
from fleetlens.operators.joins import prepare_for_skew_join
from fleetlens.operators.partitioning import repartition_fixed
from fleetlens.operators.rows import first_per_key
from fleetlens.sources.scratch import materialize

TILE_KEYS = ("group", "left_part", "right_part")
LINKS_SCHEMA = "id long, links long, root long"


def collapse_exact_duplicates(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate by `fingerprint`, returning an id-to-fingerprint mapping and the representatives.

    A representative is the row with the minimum `id` for a fingerprint; its `copies` count includes
    itself. Rows with a null fingerprint have no representative. Rows with a null id are dropped,
    and for duplicate ids only the row with the smallest fingerprint is kept.
    """
    valid_df = df.filter(col("id").isNotNull())
    deduped_df = materialize(
        first_per_key(valid_df, ["id"], asc_nulls_last("fingerprint"))
    )
    value_columns = [name for name in df.columns if name not in ("id", "fingerprint")]
    representatives = (
        deduped_df.filter(col("fingerprint").isNotNull())
        .groupBy("fingerprint")
        .agg(
            F.min("id").alias("id"),
            count("*").alias("copies"),
            *(any_value(name).alias(name) for name in value_columns),
        )
    )
    return deduped_df.select("id", "fingerprint"), materialize(representatives)


def replicate_to_tiles(members: DataFrame, tile_fraction: Column) -> DataFrame:
    """Replicate the members of each `group` so that every pair is compared in exactly one tile.

    `tile_fraction` is the fraction of one tile side that a member occupies. Most groups fit in one
    tile. Larger groups are hash-partitioned by id, with one tile per pair of parts.
    """
    all_parts = explode(sequence(lit(0), col("parts") - 1))
    replicated = _with_parts(members, tile_fraction, lit(False)).withColumn(
        "other", all_parts
    )
    return _assign_tile_keys(replicated.drop("parts", "core_parts"))


def in_tiles_with_mates(
    members: DataFrame, tile_fraction: Column, buckets: DataFrame
) -> DataFrame:
    """Like `replicate_to_tiles`, but only members that share a bucket need to be co-located.

    `buckets` has columns (id, bucket). A member is replicated only to parts that contain a member
    of one of its buckets, so long chains have linear rather than quadratic cost. `in_core` members
    get separate parts, which are never paired with each other. Tiles are assigned using ids only,
    before the remaining columns are shuffled.
    """
    partitioned = materialize(
        _with_parts(members, tile_fraction, col("in_core"))
        .filter("parts > 0")
        .select(
            "id", "group", "in_core", "part", expr("parts + core_parts > 1 AS is_split")
        )
    )
    bucket_members = buckets.join(partitioned.filter("is_split"), "id")
    compatible_core_flags = expr(
        "explode(if(in_core, array(false), array(false, true))) AS in_core"
    )
    bucket_parts = bucket_members.select(
        "group", "bucket", col("part").alias("other"), compatible_core_flags
    ).distinct()
    tile_assignments = (
        bucket_members.join(
            prepare_for_skew_join(bucket_parts), ["group", "bucket", "in_core"]
        )
        .select("id", "part", "other")
        .distinct()
        .union(partitioned.filter("NOT is_split").select("id", "part", "part"))
    )
    return _assign_tile_keys(members.join(tile_assignments, "id"))


def core_links(core_members: DataFrame) -> DataFrame:
    """Return `LINKS_SCHEMA` rows for members known to be pairwise linked within their `group`."""
    totals = core_members.groupBy("group").agg(
        F.sum("copies").alias("total"), F.min("id").alias("root")
    )
    return core_members.join(prepare_for_skew_join(totals), "group").selectExpr(
        "id", "total - copies", "root"
    )


def split_tile_sides(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's left and right row indices and a left-by-right mask of pairs to compare."""
    part, left_part, right_part = (
        tile[name].to_numpy() for name in ("part", *TILE_KEYS[1:])
    )
    left = np.flatnonzero(part == left_part)
    right = np.flatnonzero(part == right_part)
    return left, right, (left[:, None] < right) | (left_part[0] != right_part[0])


def count_links(tile: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Aggregate the links between tile rows `left[i]` and `right[i]` into `LINKS_SCHEMA` rows."""
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.bincount(left, copies[right], len(ids)) + np.bincount(
        right, copies[left], len(ids)
    )
    roots = merge_roots(np.arange(len(ids)), left, right)
    min_ids = np.full(len(ids), ids.max())
    np.minimum.at(min_ids, roots, ids)
    links = pa.table(
        {"id": ids, "links": link_counts.astype(np.int64), "root": min_ids[roots]}
    )
    return links.filter(link_counts > 0)


def assign_duplicate_classes(
    fingerprints: DataFrame, representatives: DataFrame, links: DataFrame
) -> DataFrame:
    """Return each `id` with `n_links` and `class_id`, the minimum id in its connected component."""
    links = materialize(links)
    classes = (
        representatives.join(
            links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
        )
        .join(
            connected_components(links.select("id", "root")).toDF("id", "root"),
            "id",
            "left",
        )
        .selectExpr(
            "fingerprint",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "coalesce(root, id) AS class_id",
        )
    )
    # Adaptive query execution handles the skew from heavily duplicated fingerprints.
    return fingerprints.join(classes, "fingerprint", "left").selectExpr(
        "id", "coalesce(n_links, 0) AS n_links", "coalesce(class_id, id) AS class_id"
    )


def _with_parts(
    members: DataFrame, tile_fraction: Column, in_core: Column
) -> DataFrame:
    """Add per-group `parts` and `core_parts` counts, and `part` (negative for core members)."""
    part_counts = members.groupBy("group").agg(
        ceil(F.sum(when(in_core, 0).otherwise(tile_fraction))).alias("parts"),
        ceil(F.sum(when(in_core, tile_fraction).otherwise(0))).alias("core_parts"),
    )
    id_hash = xxhash64("id")
    parts = col("parts")
    core_parts = col("core_parts")
    part = when(in_core, pmod(id_hash, core_parts) - core_parts).otherwise(
        pmod(id_hash, parts)
    )
    return (
        members.join(
            prepare_for_skew_join(part_counts.filter("parts > 1 OR core_parts > 0")),
            "group",
            "left",
        )
        .fillna({"parts": 1, "core_parts": 0})
        .withColumn("part", part)
    )


def _assign_tile_keys(replicated: DataFrame) -> DataFrame:
    """Derive each row's tile keys from `part` and `other`, then repartition by tile."""
    tile_columns = {
        "left_part": least("part", "other"),
        "right_part": greatest("part", "other"),
    }
    # Spark would otherwise reuse the join's partitioning, leaving all tiles of a group in one task.
    return repartition_fixed(
        replicated.withColumns(tile_columns).drop("other"), TILE_KEYS
    )
