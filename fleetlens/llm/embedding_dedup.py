"""Near-duplicate embedding detection: retrieve by binary code, then rerank by exact cosine."""

import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    exists,
    expr,
    forall,
    inline,
    lit,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from fleetlens.llm.arrays import to_list_array, run_start_mask
from fleetlens.llm.binary_codes import (
    CodeIndex,
    fit_index,
    hamming_distances,
    l2_normalize,
)
from fleetlens.llm.links import (
    LINKS_SCHEMA,
    TILE_KEYS,
    assign_duplicate_classes,
    collapse_exact_duplicates,
    count_links,
    replicate_to_tiles,
    split_tile_sides,
)
from fleetlens.operators.rows import first_per_key
from fleetlens.sources.scratch import materialize

_log = logging.getLogger(__name__)

_PAIR_BATCH_SIZE = 50_000
_ENCODE_BATCH_SIZE = 2000
_CANDIDATE_SCHEMA = """
    group long, left_part long, right_part long, bucket long, table int,
    members array<struct<id: long, part: long>>
"""


def find_duplicate_embeddings(
    vectors: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.995,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
    sample_size: int = 8000,
    max_tables: int = 128,
    tile_rows: int = 1000,
) -> DataFrame:
    """Cluster near-duplicates, returning one row per id with `n_links`, `component_id` and `kept`.

    Vectors with the same label and dimension are linked if their double-precision cosine
    similarity is at least `threshold`; `label_column=None` compares across labels. Pairs below the
    threshold are never linked, and a pair at the threshold is found with probability approximately
    `recall`. `component_id` is the minimum id in the connected component, and that vector is the
    one kept. Codes are fitted on at most `sample_size` vectors, but every vector is indexed and
    bucket sizes are not capped.

    Vectors that are null, empty or all zeros, contain a null or non-finite value, or have a null
    label are never linked. Duplicate ids count once, null ids are dropped, and other columns are
    ignored.
    """
    df = vectors.select(
        col(id_column).cast("long").alias("id"),
        col(vector_column).alias("vector"),
        (col(label_column) if label_column else lit(0)).alias("label"),
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("label").isNotNull()
        & is_finite
        & exists("vector", lambda value: value != 0)
    )
    hashes = (xxhash64(lit(salt), "label", "vector") for salt in range(2))
    fingerprint = when(is_valid, struct(*hashes))
    fingerprints, unique_vectors = collapse_exact_duplicates(
        df.withColumn("fingerprint", fingerprint)
    )

    group_counts = unique_vectors.groupBy(
        "label", size("vector").alias("width")
    ).count()
    stats = group_counts.agg(F.sum("count"), F.max("count"), F.max("width")).first()
    n_vectors, max_group_size, dim = (stat or 1 for stat in stats)
    sampled = unique_vectors.filter(pmod(xxhash64("id"), lit(n_vectors)) < sample_size)
    sample = (
        sampled.orderBy(xxhash64("id")).limit(sample_size).select("vector").toArrow()[0]
    )
    index = fit_index(
        _to_normalized_matrix(sample, dim),
        threshold,
        recall,
        max_group_size,
        max_tables,
    )
    _log.info(
        "%d tables of %d bits find %.4f", index.tables, index.key_bits, index.recall
    )

    encoded = materialize(_with_codes(unique_vectors, index))
    radius = index.radius
    # Most buckets are tiny, so batch them into groups of a few hundred entries for searching.
    n_groups = math.ceil(n_vectors * index.tables / (0.4 * tile_rows))
    entries = _explode_buckets(encoded).withColumn(
        "group", pmod("bucket", lit(n_groups))
    )
    candidates = (
        replicate_to_tiles(entries, lit(1 / tile_rows))
        .groupBy(*TILE_KEYS)
        .applyInArrow(
            lambda tile: _retrieve_candidates(tile, radius), _CANDIDATE_SCHEMA
        )
    )
    # Similar vectors collide in many hash tables; join the full vectors only for the first table.
    links = (
        first_per_key(candidates, ["members", "left_part", "right_part"], "table")
        .select(*TILE_KEYS, "bucket", "table", inline("members"))
        .join(encoded.select("id", "copies", "vector", "keys"), "id")
        .groupBy(*TILE_KEYS)
        .applyInArrow(lambda tile: _rerank(tile, dim, threshold), LINKS_SCHEMA)
    )
    return assign_duplicate_classes(fingerprints, unique_vectors, links).select(
        col("id").alias(id_column),
        "n_links",
        col("class_id").alias("component_id"),
        expr("id = class_id AS kept"),
    )


def _to_normalized_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Return a float64 matrix of L2-normalized vectors, zero-padded to `dim`."""
    matrix = np.zeros((len(vectors), dim))
    value_mask = np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[value_mask] = pc.list_flatten(vectors).to_numpy()
    return l2_normalize(matrix)


def _with_codes(df: DataFrame, index: CodeIndex) -> DataFrame:
    """Add each vector's hash table keys (`keys`) and binary code prefix (`head`)."""
    broadcast_index = df.sparkSession.sparkContext.broadcast(vars(index))

    def to_list_column(matrix: np.ndarray) -> pa.Array:
        return to_list_array(
            matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
        )

    @arrow_udf("keys array<int>, head array<long>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        code_index = CodeIndex(**broadcast_index.value)
        for batch in batches:
            for start in range(0, len(batch), _ENCODE_BATCH_SIZE):
                vectors = _to_normalized_matrix(
                    batch.slice(start, _ENCODE_BATCH_SIZE), len(code_index.centre)
                )
                columns = [
                    to_list_column(code_index.keys(vectors)),
                    to_list_column(code_index.heads(vectors)),
                ]
                yield pa.StructArray.from_arrays(columns, ["keys", "head"])

    return df.select("id", "copies", "label", "vector", inline(array(encode("vector"))))


def _explode_buckets(encoded: DataFrame) -> DataFrame:
    """Return one row per vector and hash `table`, carrying only its `bucket` and code prefix."""
    bucket = xxhash64("label", size("vector"), "table", "key").alias("bucket")
    exploded = encoded.select("*", posexplode("keys").alias("table", "key"))
    return exploded.select("id", "head", "table", bucket)


def _bucket_pairs(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    left, right, pair_mask = split_tile_sides(tile)
    bucket = tile["bucket"].to_numpy()
    pairs = np.nonzero(pair_mask & (bucket[left, None] == bucket[right]))
    return left[pairs[0]], right[pairs[1]]


def _retrieve_candidates(tile: pa.Table, radius: int) -> pa.Table:
    """Return each bucket's `members` that are within Hamming distance `radius` of another."""
    tile = tile.sort_by([("bucket", "ascending"), ("id", "ascending")])
    left, right = _bucket_pairs(tile)
    prefixes = pc.list_flatten(tile["head"]).to_numpy().reshape(len(tile), -1)
    within_radius = hamming_distances(prefixes[left], prefixes[right]) <= radius
    tile = tile.take(np.union1d(left[within_radius], right[within_radius]))
    bucket_starts = np.flatnonzero(run_start_mask(tile["bucket"].to_numpy()))
    members = pa.record_batch({name: tile[name].to_numpy() for name in ("id", "part")})
    member_lists = to_list_array(
        members.to_struct_array(), np.append(bucket_starts, len(tile))
    )
    return (
        tile.select([*TILE_KEYS, "bucket", "table"])
        .take(bucket_starts)
        .append_column("members", member_lists)
    )


def _rerank(tile: pa.Table, dim: int, threshold: float) -> pa.Table:
    """Verify pairs by exact cosine, counting each link only in the first table it collides in."""
    left, right = _bucket_pairs(tile)
    vectors = _to_normalized_matrix(tile["vector"], dim)
    table = tile["table"].to_numpy()
    keys = pc.list_flatten(tile["keys"]).to_numpy().reshape(len(tile), -1)
    is_linked = (vectors @ vectors.T)[left, right] >= threshold
    for start in range(0, len(left), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        is_linked[batch] &= (keys[left[batch]] == keys[right[batch]]).argmax(
            axis=1
        ) == table[left[batch]]
    return count_links(tile, left[is_linked], right[is_linked])
