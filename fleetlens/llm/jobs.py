"""Job entry points that run one operator on a table in a data directory and summarize its output."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    trim,
)

from fleetlens.llm import sequences
from fleetlens.llm.arc import parse_arc, to_warc_records
from fleetlens.llm.archive_streams import read_archive_files
from fleetlens.llm.chunks import resolve_tokenizer_path
from fleetlens.llm.decontamination import find_contamination
from fleetlens.llm.embedding_dedup import find_duplicate_embeddings
from fleetlens.llm.html_extraction import extract_main_text, train_extractor
from fleetlens.llm.jaccard_join import jaccard_join
from fleetlens.llm.language_id import identify_languages, train_language_model
from fleetlens.llm.substring_dedup import remove_duplicate_substrings
from fleetlens.llm.tables import read_corpus_table
from fleetlens.llm.token_counts import count_tokens
from fleetlens.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls, with_rules
from fleetlens.llm.warc import mark_revisits, write_warc
from fleetlens.sources.scratch import get_scratch_folder

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def near_duplicate_documents(
    spark: SparkSession, data_dir: str, threshold: float = 0.8, ngram: int = 5
) -> DataFrame:
    """Return the near-duplicate class and link count of each document."""
    return jaccard_join(
        read_corpus_table(spark, data_dir, "documents"), threshold, ngram
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching rule, falling back to its path template.

    Pages are unlabelled, so the tree is trained on the URLs that match a rule.
    """
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    labelled = with_rules(pages, URL_RULES).withColumn(
        "bad", col("rule_verdict") == BLOCK
    )
    return filter_urls(pages, labelled, URL_RULES).select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "template",
        "purity",
        "template_verdict",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    predictions = identify_languages(
        docs, train_language_model(docs.filter("NOT held_out"))
    )
    n_spans = size("spans").alias("n_spans")
    return predictions.select("doc_id", "held_out", "lang_pred", "score", n_spans)


def repeated_passages(
    spark: SparkSession, data_dir: str, window: int = 20
) -> DataFrame:
    """Count each document's words that duplicate an earlier passage and hash the remaining text."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return remove_duplicate_substrings(docs, window).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_duplicate_embeddings(
    spark: SparkSession, data_dir: str, threshold: float = 0.93
) -> DataFrame:
    """Link same-label vectors with cosine similarity >= `threshold`, keeping one per class."""
    return find_duplicate_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), threshold
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 4096,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents with more than `limit` tokens."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return count_tokens(
        docs, resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    ).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 1024-token sequences and return the placement of each piece."""
    return sequences.build_packing_plan(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def training_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents as in `packed_documents` and return the sequences with their token ids."""
    return sequences.build_packed_sequences(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def benchmark_overlap(
    spark: SparkSession, data_dir: str, window: int = 10
) -> DataFrame:
    """Count the words each document shares with benchmark items and hash the matched item ids."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items, window).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def convert_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert the ARC files under `data_dir` to WARC files in `output_dir`, which must be new.

    Returns the locations of the corrupt records that were skipped. If `output_dir` is omitted, this
    is a trial run that writes to the shared checkpoint directory.
    """
    records = parse_arc(read_archive_files(spark, data_dir))
    target_dir = output_dir or get_scratch_folder(spark, f"warc_{uuid.uuid4().hex}")
    write_warc(mark_revisits(to_warc_records(records)), target_dir)
    return records.filter("error IS NOT NULL").select("path", "offset", "error")


def main_texts(spark: SparkSession, data_dir: str, max_pages: int = 2000) -> DataFrame:
    """Train on up to `max_pages` rows of `labelled_pages`, then extract each page's main text."""
    model = train_extractor(
        read_corpus_table(spark, data_dir, "labelled_pages"), max_pages
    )
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"), model)
    return pages.drop("html", "main_blocks")
