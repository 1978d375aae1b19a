"""Read the tables of a training corpus."""

from pyspark.sql import DataFrame, SparkSession

from fleetlens.sources.folders import escape_glob


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of `<name>.parquet`, which may be a file or a directory.

    The tables are `documents` (doc_id, text, lang, source, n_chars), `pages` (page_id, url, html),
    `embeddings` (vec_id, embedding, label), `benchmark` (item_id, text) and `labelled_pages`
    (html, main_blocks).
    """
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))
