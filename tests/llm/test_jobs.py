"""Tests for the job entry points, using the sample tables."""

import re
import zlib

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetlens.cli import main
from fleetlens.llm import jobs
from fleetlens.llm.chunks import resolve_tokenizer_path
from fleetlens.llm.tables import read_corpus_table
from fleetlens.plain_sql import build_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_df,
    get_physical_plan,
)
from tests.llm.test_html_extraction import LABELLED_SCHEMA, PAGES_SCHEMA, labelled_page
from tests.llm.test_packing import best_fit_decreasing, count_sequences


@pytest.fixture(scope="module")
def tables(spark, corpus_dir, tmp_path_factory) -> str:
    """Copy the sample tables, adding edge-case texts and a benchmark item to the documents."""
    data_dir = tmp_path_factory.mktemp("corpus")
    docs_df, benchmark_df = (
        read_corpus_table(spark, corpus_dir, n) for n in ("documents", "benchmark")
    )
    texts = (
        [row.text for row in docs_df.collect()]
        + EDGE_CASE_TEXTS
        + [benchmark_df.first().text]
    )
    make_documents_df(spark, texts).write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.mark.parametrize("job", [jobs.repeated_passages, jobs.benchmark_overlap])
def test_job_matches_reference_sql(spark, tables, job):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(f"{tables}/{name}.parquet/*.parquet").create_view(name)
    expected = connection.sql(build_sql(job.__name__))
    result_df = job(spark, tables)
    assert result_df.columns == expected.columns
    assert sorted(map(tuple, result_df.collect())) == sorted(expected.fetchall())


@pytest.mark.parametrize("job", [jobs.url_verdicts, jobs.benchmark_overlap])
def test_job_avoids_python_udfs_and_nested_loop_joins(
    spark, corpus_dir, executed_plans, job
):
    plans = "".join([get_physical_plan(job(spark, corpus_dir)), *executed_plans])
    assert executed_plans
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plans)


def test_packed_documents_preserves_all_tokens_and_packs_efficiently(spark, tables):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    expected = []
    for doc_id, text in collect_by_id(
        spark.read.parquet(f"{tables}/documents.parquet"), "text"
    ).items():
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for chunk_index, end in enumerate(range(len(ids), 0, -1024)[::-1]):
            start = max(end - 1024, 0)
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    end - start,
                    zlib.crc32(ids[start:end].tobytes()),
                )
            )
    packed_df = jobs.packed_documents(spark, tables)
    assert packed_df.schema.simpleString() == (
        "struct<doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,"
        "sequence_id:bigint,offset:bigint>"
    )
    rows = packed_df.collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert count_sequences(rows, 1024) <= 1 + best_fit_decreasing(
        [r.length for r in rows], 1024
    )


def test_cli_saves_sequences_that_decode_to_original_documents(spark, tmp_path):
    texts = ["A longer first text.", "The second."]
    make_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    main(["training_sequences", str(tmp_path), "--save", f"{tmp_path}/saved"], [jobs])
    (sequence,) = spark.read.parquet(f"{tmp_path}/saved").collect()
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    chunks = np.split(np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:])
    assert [tokenizer.decode(ids[:-1]) for ids in chunks] == texts


def test_main_texts_trains_on_labelled_pages_in_input_directory(spark, tmp_path):
    *training_rows, (html, blocks) = map(labelled_page, range(30))
    make_df(spark, training_rows, LABELLED_SCHEMA).write.parquet(
        f"{tmp_path}/labelled_pages.parquet"
    )
    make_df(spark, [(7, html)], PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert jobs.main_texts(spark, str(tmp_path)).collect() == [(7, " ".join(blocks))]
