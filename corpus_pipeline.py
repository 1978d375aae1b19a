"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All stages except the last preserve the
input columns, so any stage's output can be persisted, inspected and used to resume the pipeline.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, struct, when

from fleetlens.llm.decontamination import find_contamination
from fleetlens.llm.jaccard_join import jaccard_join
from fleetlens.llm.language_id import identify_languages, train_language_model
from fleetlens.llm.sequences import build_packing_plan
from fleetlens.llm.substring_dedup import remove_duplicate_substrings
from fleetlens.llm.tables import read_corpus_table
from fleetlens.operators.rows import first_per_key
from fleetlens.sources.catalog import quote_name
from fleetlens.sources.scratch import materialize_as_table

# Low enough to accept documents that mix several known languages.
MIN_LANGUAGE_SCORE = 0.2


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or match no language in the labelled training data.

    If no documents are labelled, skip language filtering and keep all that contain a letter.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    scored_df = identify_languages(_nest_metadata(docs), model)
    return _unnest_metadata(scored_df.filter(col("score") >= MIN_LANGUAGE_SCORE), docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster.

    Also deduplicates on `doc_id` and drops rows where it is null.
    """
    retained_df = _nest_metadata(docs).join(
        jaccard_join(docs).filter("kept"), "doc_id", "left_semi"
    )
    return _unnest_metadata(
        first_per_key(retained_df, ["doc_id"], sha2("text", 256).asc_nulls_last()), docs
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages of 20+ words, dropping documents that become empty."""
    deduped_df = remove_duplicate_substrings(_nest_metadata(docs)).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    if "n_chars" in docs.columns:
        n_chars = when(col("n_removed") > 0, length("text")).otherwise(
            col("rest.n_chars")
        )
        deduped_df = deduped_df.withColumn(
            "rest", col("rest").withField("n_chars", n_chars)
        )
    return _unnest_metadata(deduped_df, docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    flagged_df = find_contamination(
        _nest_metadata(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _unnest_metadata(flagged_df.filter("n_hit = 0"), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a 1024-token sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each output as Parquet to the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs


def _nest_metadata(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, nesting metadata in `rest` so operators cannot overwrite it."""
    metadata = struct(*(quote_name(name) for name in docs.columns if name != "text"))
    return docs.select("doc_id", "text", metadata.alias("rest"))


def _unnest_metadata(rows: DataFrame, reference_df: DataFrame) -> DataFrame:
    return rows.select("rest.*", "text").select(*map(quote_name, reference_df.columns))
