"""Remove duplicate substrings from a corpus, using a count-min sketch as a prefilter.

Documents are hash-partitioned into blocks of a few megabytes, and the sketch is split into the same
number of shards. It therefore scales with the corpus, keeps a constant error rate, and is never
collected or broadcast.

1. Each block builds a sketch of its windows. Each shard merges its part of those sketches and sends
   back the entries with an estimated count of at least two. The sketch never underestimates.
2. Only those candidate windows are grouped, by a 128-bit fingerprint of their words, to find the
   first occurrence of each. False positives from the sketch end up in groups of one.
3. Each block removes the words covered by its duplicate windows.

Each block deduplicates locally before the shuffle, so even a passage shared by a third of all
documents costs a shard one entry per block. The three steps reuse a single shuffle of the text.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    octet_length,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetlens.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    run_start_mask,
    segment_sums,
)
from fleetlens.llm.words import Words

BLOCK_BYTES = 6 << 20

# Arbitrary odd multipliers. Each hashes a 32-bit entry to a bucket in one row of the sketch.
_SKETCH_HASH_MULTIPLIERS = (0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35)

_ADDED_COLUMNS_SCHEMA = (
    "n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>"
)
_ENTRIES_SCHEMA = "block long, shard long, entries array<int>"
_WINDOWS_SCHEMA = "block long, shard long, high array<long>, low array<long>, id array<long>, word array<int>"


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = 20,
    id_column: str = "doc_id",
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every word covered by a run of `window` consecutive words that also occurs earlier.

    "Earlier" means in a document with a smaller id, or at a lower position in the same document.
    All windows are compared on the original input. Words are split on ASCII whitespace and are not
    normalised. Formatting around removed spans is preserved. Adds `n_words`, `n_removed` and
    `removed_spans`, the (start, end) word offsets into the input. Existing columns with these
    names are replaced; all others are preserved.

    No rows are dropped. Null texts, empty texts and texts shorter than a window are unchanged. Ids
    must be integers, and nulls sort last. Rows that share an id are treated as separate documents,
    ordered by a hash of their text that also distributes them across blocks. A duplicate row is
    therefore deduplicated like any other copy.
    """
    spark = docs.sparkSession
    added_schema = StructType.fromDDL(_ADDED_COLUMNS_SCHEMA)
    docs = docs.drop(*added_schema.names)
    internal_names = {id_column: "id", text: "text"}
    renamed_df = docs.toDF(
        *(internal_names.get(name, f"other_{i}") for i, name in enumerate(docs.columns))
    )
    total_bytes = renamed_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_shards = max(
        math.ceil(total_bytes / block_bytes), spark.sparkContext.defaultParallelism
    )
    # About four counters per sketch row for each word of typical prose.
    width_bits = min(
        max(math.ceil(math.log2(1 + 0.6 * total_bytes / num_shards)), 1), 32
    )

    def group_by_block():
        # Block ids increase with the `draw` hash, so the block count does not affect the order of
        # rows that share an id.
        hashed_df = renamed_df.withColumn(
            "draw", shiftrightunsigned(xxhash64("id", "text"), 32)
        )
        return hashed_df.withColumn(
            "block", shiftright(col("draw") * num_shards, 32)
        ).groupBy("block")

    candidates_df = (
        group_by_block()
        .applyInArrow(
            lambda block: _build_sketch(block, window, num_shards), _ENTRIES_SCHEMA
        )
        .groupBy("shard")
        .applyInArrow(
            lambda sketches: _find_candidate_entries(sketches, width_bits),
            _ENTRIES_SCHEMA,
        )
    )
    duplicates_df = (
        group_by_block()
        .cogroup(candidates_df.groupBy("block"))
        .applyInArrow(
            lambda block, candidates: _find_candidate_windows(
                block, candidates, window, num_shards
            ),
            _WINDOWS_SCHEMA,
        )
        .groupBy("shard")
        .applyInArrow(_find_duplicate_windows, "block long, word array<int>")
    )
    schema = StructType([*renamed_df.schema, *added_schema])
    arrow_schema = to_arrow_schema(schema)
    deduplicated_df = (
        group_by_block()
        .cogroup(duplicates_df.groupBy("block"))
        .applyInArrow(
            lambda block, duplicates: _remove_duplicate_spans(
                block, duplicates, window
            ).cast(arrow_schema),
            schema,
        )
    )
    return deduplicated_df.toDF(*docs.columns, *added_schema.names)


def count_min_estimates(entries: np.ndarray, width_bits: int) -> np.ndarray:
    """Build a count-min sketch of the 32-bit entries and return the estimated count of each."""
    estimates = np.full(len(entries), len(entries))
    for multiplier in _SKETCH_HASH_MULTIPLIERS:
        buckets = ((entries * np.uint32(multiplier)) >> (32 - width_bits)).astype(
            np.int64
        )
        np.minimum(estimates, np.bincount(buckets)[buckets], out=estimates)
    return estimates


def _build_sketch(block: pa.Table, window: int, num_shards: int) -> pa.Table:
    """Build a block's sparse sketch: one entry per increment, with counts capped at two."""
    words = Words(block["text"])
    hashes = words.window_hashes(words.window_starts(window), window)
    keys = np.sort(_to_sketch_keys(hashes, num_shards))
    keys = np.append(keys[:2], keys[2:][keys[2:] != keys[:-2]])
    sketch = _group_into_lists("shard", keys >> 32, entries=keys.astype(np.int32))
    return _with_group_key("block", block, sketch)


def _find_candidate_entries(sketches: pa.Table, width_bits: int) -> pa.Table:
    """Merge the block sketches for one shard and keep the entries that may be duplicates."""
    entries = _flatten_column(sketches, "entries")
    block_ids = _repeat_key_per_element(sketches, "block", "entries")
    is_candidate = count_min_estimates(entries.view(np.uint32), width_bits) >= 2
    return _with_group_key(
        "shard",
        sketches,
        _group_into_lists(
            "block", block_ids[is_candidate], entries=entries[is_candidate]
        ),
    )


def _find_candidate_windows(
    block: pa.Table, candidates: pa.Table, window: int, num_shards: int
) -> pa.Table:
    """Return the block's first occurrence of each candidate window, with its fingerprint.

    Later occurrences in the block are known duplicates. Only their positions are emitted, under a
    negative shard id unique to the block.
    """
    block = _sort_block(block)
    words = Words(block["text"])
    starts = words.window_starts(window)
    high = words.window_hashes(starts, window)
    candidate_keys = _repeat_key_per_element(candidates, "shard", "entries") << 32
    candidate_keys |= _flatten_column(candidates, "entries").view(np.uint32)
    candidate_indices = pc.indices_nonzero(
        pc.is_in(_to_sketch_keys(high, num_shards), pa.array(candidate_keys))
    ).to_numpy()
    starts = starts[candidate_indices]
    high = high[candidate_indices]
    low = words.window_hashes(starts, window, function=1)

    is_first = _first_occurrence_mask(high, low)
    doc_ids = block["id"].cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy()
    first_occurrences = _group_into_lists(
        "shard",
        _to_sketch_keys(high[is_first], num_shards) >> 32,
        high=high[is_first].view(np.int64),
        low=low[is_first].view(np.int64),
        id=np.repeat(doc_ids, words.counts)[starts[is_first]],
        word=starts[is_first].astype(np.int32),
    )
    local_duplicates = {
        "shard": -1 - block["block"][0].as_py(),
        "word": starts[~is_first].astype(np.int32),
    }
    windows = pa.concat_tables(
        [
            first_occurrences,
            pa.Table.from_pylist([local_duplicates], first_occurrences.schema),
        ]
    )
    return _with_group_key("block", block, windows)


def _find_duplicate_windows(windows: pa.Table) -> pa.Table:
    """Return the positions of the windows in one shard that have an earlier occurrence."""
    if windows["shard"][0].as_py() < 0:
        return windows.select(["block", "word"])
    block_ids = _repeat_key_per_element(windows, "block", "word")
    order = np.lexsort([block_ids, _flatten_column(windows, "id")])
    duplicate_indices = np.sort(
        order[
            ~_first_occurrence_mask(
                _flatten_column(windows, "high")[order],
                _flatten_column(windows, "low")[order],
            )
        ]
    )
    return _group_into_lists(
        "block",
        block_ids[duplicate_indices],
        word=_flatten_column(windows, "word")[duplicate_indices],
    )


def _remove_duplicate_spans(
    block: pa.Table, duplicates: pa.Table, window: int
) -> pa.Table:
    block = _sort_block(block).drop_columns(["draw", "block"])
    words = Words(block["text"])
    starts = np.sort(_flatten_column(duplicates, "word")).astype(np.int64)
    doc_indices = np.searchsorted(words.offsets, starts, side="right") - 1
    is_span_start = run_start_mask(doc_indices) | (np.diff(starts, prepend=0) > window)
    doc_indices = doc_indices[is_span_start]
    span_starts = starts[is_span_start]
    span_ends = starts[np.roll(is_span_start, -1)] + window
    span_offsets = lengths_to_offsets(np.bincount(doc_indices, minlength=len(block)))
    spans = {
        "start": span_starts - words.offsets[doc_indices],
        "end": span_ends - words.offsets[doc_indices],
    }

    # Remove each span together with its trailing whitespace.
    byte_starts = words.starts[span_starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[span_ends],
        words.byte_offsets[doc_indices + 1],
    )
    run_lengths = np.diff(
        np.stack([byte_starts, byte_ends], 1).ravel(), prepend=0, append=len(words.data)
    )
    retained_bytes = words.data[
        np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    ]
    deduplicated = to_binary_array(
        retained_bytes,
        words.byte_offsets - lengths_to_offsets(byte_ends - byte_starts)[span_offsets],
    )
    texts = pc.if_else(
        block["text"].is_valid(), deduplicated.view(pa.string()), block["text"]
    )
    return (
        block.set_column(block.column_names.index("text"), "text", texts)
        .append_column("n_words", pa.array(words.counts))
        .append_column(
            "n_removed", pa.array(segment_sums(span_ends - span_starts, span_offsets))
        )
        .append_column(
            "removed_spans",
            to_list_array(pa.record_batch(spans).to_struct_array(), span_offsets),
        )
    )


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort a block deterministically so word indices are stable across steps and task retries."""
    return block.sort_by([(name, "ascending") for name in ("id", "draw", "text")])


def _to_sketch_keys(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Pack each window's shard id into the high 32 bits and its sketch entry into the low 32."""
    return ((((hashes >> 32) * num_shards) >> 32 << 32) | (hashes & 0xFFFFFFFF)).view(
        np.int64
    )


def _first_occurrence_mask(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first occurrence of each fingerprint."""
    order = np.lexsort([low, high])
    is_first = np.empty(len(order), bool)
    is_first[order] = run_start_mask(high[order], low[order])
    return is_first


def _group_into_lists(
    key_column: str, keys: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Group values into one row of lists per key, far cheaper to shuffle than one row per value."""
    order = pc.sort_indices(pa.array(keys)).to_numpy()
    group_starts = np.flatnonzero(run_start_mask(keys[order]))
    offsets = np.append(group_starts, len(order))
    list_columns = {
        name: to_list_array(values[order], offsets) for name, values in columns.items()
    }
    return pa.table({key_column: keys[order[group_starts]], **list_columns})


def _with_group_key(key_column: str, group: pa.Table, table: pa.Table) -> pa.Table:
    return table.append_column(key_column, pa.repeat(group[key_column][0], len(table)))


def _flatten_column(table: pa.Table, column: str) -> np.ndarray:
    return pc.list_flatten(table[column]).to_numpy()


def _repeat_key_per_element(
    table: pa.Table, key_column: str, list_column: str
) -> np.ndarray:
    return np.repeat(
        table[key_column].to_numpy(),
        pc.list_value_length(table[list_column]).to_numpy(),
    )
