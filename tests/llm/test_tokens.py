"""Tests for token counts and IDs, checked against the reference tokenizer libraries."""

import random

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fleetlens.llm.chunks import resolve_tokenizer_path
from fleetlens.llm.token_counts import count_merges, count_tokens
from fleetlens.llm.token_ids import tokenize_into_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_df,
    get_physical_plan,
    generate_text,
)

TEXT_FRAGMENTS = [
    *"aeths  \n\n\t\r.,:!?'_1é\u00a0\u2003ß日😀▁",
    "'s",
    "the",
    "<|endoftext|>",
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(300, 0, lang) for lang in ("en", "fr", "de", "ru")),
    *(
        "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=40))
        for seed in range(500)
    ),
    generate_text(40_000, 1),
]


def test_token_counts_match_sentencepiece(spark):
    model_path = resolve_tokenizer_path("piece_bpe_32k.model")
    tokenizer = SentencePieceProcessor(model_file=model_path)
    counts_df = count_tokens(make_documents_df(spark, TEXTS), model_path)
    assert "Exchange" not in get_physical_plan(counts_df)
    expected = {
        doc_id: len(tokenizer.encode(text or "")) for doc_id, text in enumerate(TEXTS)
    }
    assert collect_by_id(counts_df, "n_tokens") == expected


def test_bpe_merges_lowest_rank_first_then_leftmost():
    assert count_merges("abcd", {"ab": 2, "bc": 1, "cd": 3}) == 1
    assert count_merges("abcd", {"ab": 1, "bc": 2, "cd": 3, "abcd": 4}) == 3
    assert count_merges("aaab", {"aa": 1, "ab": 2}) == 2
    assert count_merges("", {}) == 0


def test_count_tokens_preserves_duplicate_rows_and_extra_columns(spark):
    docs_df = make_df(spark, [(None, "the"), (None, "the")], "doc_id long, text string")
    docs_df = docs_df.selectExpr("*", "'kept' AS _result", "'replaced' AS n_tokens")
    model_path = resolve_tokenizer_path("piece_bpe_32k.model")
    assert count_tokens(docs_df, model_path).collect() == [(None, "the", "kept", 1)] * 2
    assert count_tokens(make_documents_df(spark, []), model_path).collect() == []


def get_chunks_by_document(
    spark, tokenizer_name: str, max_tokens: int
) -> dict[int, list[list[int]]]:
    docs_df = make_documents_df(spark, TEXTS).selectExpr(
        "*", "0 AS ids", "0 AS start", "0 AS piece"
    )
    chunks_df = tokenize_into_pieces(
        docs_df, resolve_tokenizer_path(tokenizer_name), max_tokens, end_id=2
    )
    chunks_by_doc = {}
    for row in sorted(chunks_df.collect(), key=lambda row: row.piece):
        doc_chunks = chunks_by_doc.setdefault(row.doc_id, [])
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert (row.piece, row.start, row.length) == (
            len(doc_chunks),
            sum(map(len, doc_chunks)),
            len(ids),
        )
        doc_chunks.append(ids)
    return chunks_by_doc


def test_token_ids_match_reference_and_only_first_chunk_is_partial(spark):
    for tokenizer_name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
        chunks_by_doc = get_chunks_by_document(spark, tokenizer_name, 40)
        for doc_id, text in enumerate(TEXTS):
            ids = [token_id for chunk in chunks_by_doc[doc_id] for token_id in chunk]
            assert ids == [
                *tokenizer.encode(text or "", add_special_tokens=False).ids,
                2,
            ]
            assert 0 < len(chunks_by_doc[doc_id][0]) <= 40
            assert all(len(chunk) == 40 for chunk in chunks_by_doc[doc_id][1:])
