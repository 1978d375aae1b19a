"""Jaccard similarity self-join on word n-grams, using the Chosen Path algorithm.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each text
is represented as a set of MinHash tokens. A run starts with all sets in one bucket and splits it on
an average of 1 / threshold sampled tokens, so a similar pair is expected to share a child bucket.
Large buckets are split recursively and small ones are compared by brute force. Runs are repeated
until a pair at the threshold is found with the target recall. Splitting uses shuffles until a
bucket fits in one task, then continues locally.

Candidates are then verified against the sets they shared a bucket with, using exact similarity over
all n-grams. Sets close enough to their group's centroid are guaranteed to match each other. Both
long revision chains and large clusters of near duplicates therefore take linear time.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from fleetlens.llm.arrays import (
    to_list_array,
    split_batches,
    mix64,
    lengths_to_offsets,
    parent_indices,
    run_start_mask,
)
from fleetlens.llm.chosen_paths import SIGNATURE_LENGTH, ChosenPaths
from fleetlens.llm.frames import sanitize_utf8, with_text_columns
from fleetlens.llm.links import (
    LINKS_SCHEMA,
    TILE_KEYS,
    assign_duplicate_classes,
    collapse_exact_duplicates,
    core_links,
    count_links,
    in_tiles_with_mates,
    split_tile_sides,
)
from fleetlens.llm.words import Words
from fleetlens.operators.components import connected_components
from fleetlens.operators.joins import prepare_for_skew_join
from fleetlens.sources.scratch import materialize

_SPLITS_PER_SHUFFLE = 3
_CENTROID_SAMPLE_SIZE = 9
_TILE_SHINGLES = 500_000
_MATRIX_COLUMNS = 4096


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    ngram: int = 5,
    recall: float = 0.999,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_limit: int = 64,
    max_depth: int = 9,
    task_sets: int = 10_000,
    tile_rows: int = 1000,
) -> DataFrame:
    """Find near duplicates and return one row per id with `class_id`, `n_links` and `kept`.

    Two documents are linked if the word n-gram sets of their full lowercased texts have a Jaccard
    similarity of at least `threshold`. Pairs below the threshold are never linked, and a pair at
    the threshold is found with probability `recall`. `class_id` is the minimum id in the connected
    component, and that document is kept. A text shorter than `ngram` words is a single n-gram.

    Null and blank texts are never linked. Ids are deduplicated, null ids are dropped and other
    columns are ignored. If a bucket still exceeds `bucket_limit` after `max_depth` splits, all its
    members go to exact verification, so these limits do not reduce recall.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and max_depth > 0):
        raise ValueError(
            "threshold must lie in (0, 1], recall in (0, 1), and max_depth above 0"
        )
    texts = docs.select(
        col(id_column).cast("long").alias("id"),
        sanitize_utf8(text_column).alias("text"),
    )
    texts = texts.withColumn("fingerprint", unhex(sha2("text", 256)))
    minhashed = with_text_columns(
        texts,
        "text",
        partial(_compute_minhash_signatures, ngram=ngram),
        "size long, tokens array<short>",
    )
    minhashed = minhashed.withColumn(
        "fingerprint", when(col("size") > 0, col("fingerprint"))
    )
    fingerprints, representatives = collapse_exact_duplicates(minhashed.drop("text"))

    paths = ChosenPaths(threshold, bucket_limit, max_depth)
    signatures = representatives.select("id", "tokens")
    task_buckets, oversized = _build_buckets(
        signatures, paths, paths.runs_for(recall), task_sets
    )
    candidates = _find_candidates(task_buckets, signatures, paths).union(
        oversized.select("id", "least")
    )
    groups = connected_components(candidates).toDF("id", "group")
    groups = groups.union(groups.select("group", "group").distinct())
    members = groups.join(representatives.drop("tokens"), "id").join(
        texts, ["id", "fingerprint"]
    )
    members = _with_core_flag(
        members.dropDuplicates(["id", "fingerprint"]), ngram, threshold
    )

    tile_fraction = greatest(
        lit(1 / tile_rows), least(col("size") / _TILE_SHINGLES, lit(1))
    )
    buckets = (
        task_buckets.select("id", "path")
        .union(oversized.select("id", "path"))
        .toDF("id", "bucket")
    )
    links = (
        in_tiles_with_mates(members, tile_fraction, buckets)
        .groupBy(*TILE_KEYS)
        .applyInArrow(lambda tile: _compare_tile(tile, ngram, threshold), LINKS_SCHEMA)
        .union(core_links(members.filter("in_core")))
    )
    return assign_duplicate_classes(fingerprints, representatives, links).select(
        col("id").alias(id_column), "class_id", "n_links", expr("id = class_id AS kept")
    )


def _shingles(texts: pa.Array, ngram: int) -> tuple[np.ndarray, np.ndarray]:
    return Words(pc.utf8_lower(texts)).shingles(ngram)


def _compute_minhash_signatures(
    batches: Iterator[pa.Array], ngram: int
) -> Iterator[dict]:
    """Yield each text's n-gram count and MinHash signature, keeping 16 bits per permutation."""
    permutations = (
        mix64(np.arange(1, SIGNATURE_LENGTH + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    for texts in split_batches(batches, 1 << 19):
        hashes, sizes = _shingles(texts, ngram)
        hashes = hashes.astype(np.uint32)
        non_empty = np.flatnonzero(sizes)
        starts = lengths_to_offsets(sizes)[non_empty]
        signatures = np.zeros((len(sizes), SIGNATURE_LENGTH), np.int16)
        for position, multiplier in enumerate(permutations):
            signatures[non_empty, position] = np.minimum.reduceat(
                hashes * multiplier, starts
            )
        offsets = np.arange(len(sizes) + 1) * SIGNATURE_LENGTH
        yield {"size": sizes, "tokens": to_list_array(signatures.ravel(), offsets)}


def _build_buckets(
    signatures: DataFrame, paths: ChosenPaths, num_runs: int, task_sets: int
) -> tuple[DataFrame, DataFrame]:
    """Return the members of task-sized buckets and of buckets still oversized at maximum depth.

    All runs are processed together, several levels per shuffle. Singleton buckets are dropped.
    """
    pending = signatures.withColumn(
        "paths", sequence(lit(1).cast("long"), lit(num_runs))
    )
    task_buckets = []
    for depth in range(0, paths.max_depth, _SPLITS_PER_SHUFFLE):
        levels = min(_SPLITS_PER_SHUFFLE, paths.max_depth - depth)
        split_fn = partial(_split_buckets, paths=paths, levels=levels)
        entries = pending.mapInArrow(split_fn, "id long, path long")
        sizes = entries.groupBy("path").agg(
            count("*").alias("sets"), F.min("id").alias("least")
        )
        members = materialize(
            entries.join(prepare_for_skew_join(sizes.filter("sets > 1")), "path")
        )
        fits_in_task = col("sets") <= task_sets
        task_buckets.append(
            members.filter(fits_in_task).withColumn("depth", lit(depth + levels))
        )
        oversized = members.filter(~fits_in_task)
        if oversized.isEmpty():
            break
        pending = (
            oversized.groupBy("id")
            .agg(collect_list("path").alias("paths"))
            .join(signatures, "id")
        )
    return reduce(DataFrame.union, task_buckets), oversized


def _find_candidates(
    buckets: DataFrame, signatures: DataFrame, paths: ChosenPaths
) -> DataFrame:
    """Process each bucket within one task and return candidate links as (id, least)."""
    # Many runs produce identical buckets. Deduplicate those that go straight to brute force.
    path_if_oversized = when(size("ids") > paths.bucket_limit, col("path"))
    return (
        buckets.groupBy("path", "depth")
        .agg(sort_array(collect_list("id")).alias("ids"))
        .groupBy("ids", "depth", path_if_oversized)
        .agg(F.min("path").alias("path"))
        .select("path", "depth", explode("ids").alias("id"))
        .join(signatures, "id")
        .groupBy("path", "depth")
        .agg(sort_array(collect_list(struct("id", "tokens"))).alias("sets"))
        .mapInArrow(partial(_link_bucket_members, paths=paths), "id long, least long")
    )


def _split_buckets(
    batches: Iterator[pa.RecordBatch], paths: ChosenPaths, levels: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        signatures = batch["tokens"].flatten().to_numpy().reshape(-1, SIGNATURE_LENGTH)
        rows = parent_indices(batch["paths"].value_lengths().to_numpy())
        path_ids = batch["paths"].flatten().to_numpy().view(np.uint64)
        for _ in range(levels):
            rows, path_ids = paths.split(signatures, rows, path_ids)
        yield pa.record_batch(
            {"id": batch["id"].take(rows), "path": path_ids.view(np.int64)}
        )


def _link_bucket_members(
    batches: Iterator[pa.RecordBatch], paths: ChosenPaths
) -> Iterator[pa.RecordBatch]:
    for buckets in batches:
        sizes, members = (
            buckets["sets"].value_lengths().to_numpy(),
            buckets["sets"].flatten(),
        )
        ids, first_indices, rows = np.unique(
            members.field("id"), return_index=True, return_inverse=True
        )
        signatures = (
            members.field("tokens")
            .flatten()
            .to_numpy()
            .reshape(-1, SIGNATURE_LENGTH)[first_indices]
        )
        path_ids, depths = (
            np.repeat(buckets[name].to_numpy(), sizes) for name in ("path", "depth")
        )
        roots = paths.connect(signatures, rows, path_ids.view(np.uint64), depths)
        yield pa.record_batch({"id": ids, "least": ids[roots]})


def _with_core_flag(members: DataFrame, ngram: int, threshold: float) -> DataFrame:
    """Add `in_core`, flagging members of a `group` that are guaranteed to be pairwise linked.

    The centroid consists of the c n-grams found in a majority of sampled members. If two sets are
    missing a1 and a2 of these and have b1 and b2 extra n-grams, their similarity is at least
    (c - a1 - a2) / (c + b1 + b2). This meets threshold t if a + t * b <= (1 - t) * c / 2 for both.
    """

    def iter_distinct_shingles(texts: pa.Array) -> Iterator[np.ndarray]:
        for batch in split_batches([texts]):
            hashes, counts = _shingles(batch, ngram)
            yield from map(
                np.unique, np.split(hashes, lengths_to_offsets(counts)[1:-1])
            )

    def get_majority_shingles(texts: pa.Array) -> np.ndarray:
        hashes, doc_counts = np.unique_counts(
            np.concatenate(list(iter_distinct_shingles(texts)))
        )
        return hashes[2 * doc_counts > len(texts)]

    @arrow_udf("binary")
    def compute_centroid(samples: pa.Array) -> pa.Array:
        return pa.array(
            [get_majority_shingles(texts.values).tobytes() for texts in samples],
            pa.binary(),
        )

    @arrow_udf("boolean")
    def is_near_centroid(texts: pa.Array, centroids: pa.Array) -> pa.Array:
        is_near = np.zeros(len(texts), bool)
        rows = pc.indices_nonzero(centroids.is_valid())
        for row, shingles in zip(
            rows.to_pylist(), iter_distinct_shingles(texts.take(rows))
        ):
            centroid = np.frombuffer(centroids[row].as_py(), np.uint64)
            overlap = len(np.intersect1d(shingles, centroid, assume_unique=True))
            distance = len(centroid) - overlap + threshold * (len(shingles) - overlap)
            is_near[row] = 2 * distance + 1e-6 <= (1 - threshold) * len(centroid)
        return pa.array(is_near)

    members = materialize(members.drop("fingerprint"))
    sample_ids = array(
        *(
            min_by("id", xxhash64("id", lit(seed)))
            for seed in range(_CENTROID_SAMPLE_SIZE)
        )
    )
    centroids = (
        members.groupBy("group")
        .agg(count("*").alias("members"), array_distinct(sample_ids).alias("drawn"))
        .filter(col("members") >= _CENTROID_SAMPLE_SIZE)
        .select(explode("drawn").alias("id"))
        .join(members, "id")
        .groupBy("group")
        .agg(collect_list("text").alias("texts"))
        .select("group", compute_centroid("texts").alias("centre"))
    )
    with_centroids = members.join(prepare_for_skew_join(centroids), "group", "left")
    return materialize(
        with_centroids.withColumn("in_core", is_near_centroid("text", "centre")).drop(
            "centre"
        )
    )


def _compare_tile(tile: pa.Table, ngram: int, threshold: float) -> pa.Table:
    """Find the links within a tile using exact Jaccard similarity."""
    left, right, pair_mask = split_tile_sides(tile)
    hashes, counts = _shingles(tile["text"], ngram)
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    rows = parent_indices(counts)[order]
    distinct_mask = run_start_mask(hashes, rows)
    rows = rows[distinct_mask]
    is_new_shingle = run_start_mask(hashes[distinct_mask])
    sizes = np.bincount(rows, minlength=len(tile))

    # Only n-grams that occur in multiple texts need a column in the document-term matrix.
    is_shared = ~(is_new_shingle & np.roll(is_new_shingle, -1))
    rows = rows[is_shared]
    columns = np.cumsum(is_new_shingle[is_shared]) - 1
    intersection_sizes = np.zeros(pair_mask.shape)
    for start in range(0, columns.max(initial=-1) + 1, _MATRIX_COLUMNS):
        block = slice(*np.searchsorted(columns, [start, start + _MATRIX_COLUMNS]))
        matrix = np.zeros((len(tile), _MATRIX_COLUMNS), np.float32)
        matrix[rows[block], columns[block] - start] = 1
        intersection_sizes += matrix[left] @ matrix[right].T
    similarity = intersection_sizes / (
        sizes[left, None] + sizes[right] - intersection_sizes
    )
    matches = np.nonzero(pair_mask & (similarity >= threshold))
    return count_links(tile, left[matches[0]], right[matches[1]])
