"""Benchmark contamination detection using a prefix-filtered set join and Spark built-in functions.

Each window of a benchmark item is a set of shingles at known offsets. A document can only contain
the window if it contains every shingle, so a one-shingle prefix is sufficient; the shingle that is
rarest in the corpus is used. Each prefix match determines a candidate start position. Candidates
within the document's bounds are then verified against its words.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from fleetlens.functions import with_column_evaluated_once
from fleetlens.llm.frames import unique_column_name
from fleetlens.operators.joins import broadcast_if_small
from fleetlens.sources.scratch import materialize

# A word is a run of ASCII alphanumeric or non-ASCII characters.
_WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window_size: int = 10,
    shingle_size: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Flag document spans that match `window_size` consecutive words of a benchmark item.

    `items` must have `item_id` and `text`; a shorter item forms a single window. Matching is
    case-insensitive for ASCII letters only. Adds `n_words`, `n_hit`, `hit_spans` as (start, end)
    word offsets, and `item_ids` as sorted strings. Existing columns with these names are replaced;
    all others are preserved.

    Every row is retained, including duplicates and rows with a null id, and is checked against its
    own full text. Null and empty texts have zero words. Duplicate items count once, and an item
    with a null id produces hits but is omitted from `item_ids`. An empty benchmark produces no
    hits. The benchmark is broadcast only if its measured size is small enough.
    """
    # Include the text hash in the join key to distinguish rows that share an id.
    doc_key = struct(col(id_column).alias("id"), xxhash64(text_column).alias("version"))
    texts = docs.select(doc_key.alias("doc"), col(text_column).alias("text"))
    windows = materialize(_build_benchmark_windows(items, window_size))
    matches = _merge_hits_into_spans(
        _verify_candidates(
            texts, _find_candidates(texts, windows, shingle_size), windows
        )
    )

    left_key, right_key, hits_column = (
        unique_column_name(docs, name) for name in ("_doc", "_found_doc", "_hits")
    )
    n_words = coalesce(regexp_count(text_column, lit(_WORD_PATTERN)), lit(0)).cast(
        "long"
    )
    matches = matches.select(
        col("doc").alias(right_key), struct("*").alias(hits_column)
    )
    result_columns = {
        "n_hit": coalesce(col(hits_column)["n_hit"], lit(0)),
        "hit_spans": coalesce(col(hits_column)["hit_spans"], array()),
        "item_ids": coalesce(col(hits_column)["item_ids"], array()),
    }
    return (
        docs.withColumns({left_key: doc_key, "n_words": n_words})
        .join(matches, col(left_key) == col(right_key), "left")
        .withColumns(result_columns)
        .drop(left_key, right_key, hits_column)
    )


def _with_words(rows: DataFrame) -> DataFrame:
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0)
    return with_column_evaluated_once(rows, "words", words).drop("text")


def _phrase() -> Column:
    return array_join(F.slice("words", col("start") + 1, col("length")), " ").alias(
        "phrase"
    )


def _shingle_hash(max_width: int) -> Column:
    """Hash the `width` words starting at `position`."""
    words = [
        when(col("width") > i, get("words", col("position") + i))
        for i in range(max_width)
    ]
    return xxhash64("width", *words).alias("shingle")


def _build_benchmark_windows(items: DataFrame, window_size: int) -> DataFrame:
    """Return the items' sliding windows as distinct (phrase, item_id) rows."""
    return (
        _with_words(items.select(col("item_id").cast("string"), "text"))
        .filter(size("words") > 0)
        .withColumn("length", least(size("words"), lit(window_size)))
        .withColumn("start", explode(sequence(lit(0), size("words") - col("length"))))
        .select(_phrase(), "item_id")
        .distinct()
    )


def _find_candidates(
    texts: DataFrame, windows: DataFrame, shingle_size: int
) -> DataFrame:
    """Return (doc, start, length) candidates by aligning each window on its rarest shingle."""
    window_shingles = materialize(
        windows.select("phrase")
        .distinct()
        .withColumn("words", split("phrase", " "))
        .withColumns(
            {"length": size("words"), "width": least(size("words"), lit(shingle_size))}
        )
        .withColumn("position", explode(sequence(lit(0), col("length") - col("width"))))
        .select(
            "phrase",
            "length",
            "width",
            col("position").alias("at"),
            _shingle_hash(shingle_size),
        )
    )
    widths = window_shingles.agg(collect_set("width")).first()[0] or [shingle_size]
    occurrences = materialize(
        _with_words(texts)
        .withColumn("width", explode(lit(sorted(widths))))
        .select("*", posexplode("words").alias("position", "word"))
        .select(
            "doc",
            size("words").alias("n_words"),
            "position",
            _shingle_hash(shingle_size),
        )
        .join(
            broadcast_if_small(window_shingles.select("shingle")),
            "shingle",
            "left_semi",
        )
    )
    frequencies = occurrences.groupBy("shingle").count()
    rarest_first = struct(
        coalesce("count", lit(0)).alias("count"), "shingle", "at", "length"
    )
    prefixes = materialize(
        window_shingles.join(frequencies, "shingle", "left")
        .groupBy("phrase")
        .agg(F.min(rarest_first).alias("prefix"))
        .filter("prefix.count > 0")
        .select("prefix.shingle", "prefix.at", "prefix.length")
        .distinct()
    )
    return (
        occurrences.join(broadcast_if_small(prefixes), "shingle")
        .withColumn("start", col("position") - col("at"))
        .filter("start >= 0 AND start + length <= n_words")
        .select("doc", "start", "length")
    )


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, windows: DataFrame
) -> DataFrame:
    """Return (doc, start, end, item_id) for candidates that exactly match a benchmark window."""
    # The collected set is bounded by the document's word count times the number of window lengths.
    candidates_by_doc = candidates.groupBy("doc").agg(
        collect_set(struct("start", "length")).alias("all")
    )
    return (
        _with_words(texts.join(candidates_by_doc, "doc"))
        .select("doc", "words", inline("all"))
        .select("doc", "start", (col("start") + col("length")).alias("end"), _phrase())
        .join(broadcast_if_small(windows), "phrase")
        .drop("phrase")
    )


def _merge_hits_into_spans(hits: DataFrame) -> DataFrame:
    """Merge each document's overlapping and adjacent hits into spans."""
    doc_window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = (
        hits.withColumn("opens", col("start") > prev_max_end)
        .withColumn("span", count_if("opens").over(doc_window))
        .groupBy("doc", "span")
        .agg(
            F.min("start").cast("long").alias("start"),
            F.max("end").cast("long").alias("end"),
            collect_set("item_id").alias("item_ids"),
        )
    )
    return spans.groupBy("doc").agg(
        F.sum(col("end") - col("start")).alias("n_hit"),
        sort_array(collect_list(struct("start", "end"))).alias("hit_spans"),
        sort_array(array_distinct(flatten(collect_list("item_ids")))).alias("item_ids"),
    )
