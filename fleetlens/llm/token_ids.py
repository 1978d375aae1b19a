"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import codecs
import json
import re
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    least,
    lit,
    posexplode,
    sequence,
    substring,
)
from tokenizers import Tokenizer
from tokenizers.models import BPE

from fleetlens.llm.arrays import to_binary_array, get_text_buffers, split_batches
from fleetlens.llm.chunks import ChunkCache
from fleetlens.llm.frames import with_text_columns

ID_BYTES = 4

_PUNCTUATION = ".,;:!?"
# Bit flags for byte classes: ASCII letters and visible ASCII characters. Also used to mark which
# class a delimiter must follow to form a boundary.
_LETTER, _VISIBLE = 1, 2

# Latin letters with an optional leading space, which a byte-level tokenizer treats as one word.
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
# Byte-level tokenizers map printable bytes to their Latin-1 characters, the rest to U+0100 and up.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_LEVEL_ALPHABET = "".join(
    chr(256 + _NON_PRINTABLE_BYTES.index(n) if n in _NON_PRINTABLE_BYTES else n)
    for n in range(256)
)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_json: str,
    max_tokens: int,
    end_id: int,
    text: str = "text",
) -> DataFrame:
    """Tokenize each document, append `end_id` and return one row per piece of the token ids.

    Only documents longer than `max_tokens` are split, and only their first piece may be shorter
    than that. Adds `piece` (zero-based), `start`, `length` and `ids` (packed little-endian 32-bit
    integers). A null or empty text yields only `end_id`. The text column is dropped, existing
    columns with the output names are replaced, and all others are preserved. Duplicate rows are
    processed independently. The tokenizer file only needs to exist on the driver.
    """
    config_json = Path(tokenizer_json).read_text(encoding="utf-8")
    splits_at_words = _splits_at_words(json.loads(config_json))
    broadcast_config = docs.sparkSession.sparkContext.broadcast(config_json)

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[dict]:
        cache = None
        for texts in split_batches(batches):
            cache = cache or _build_token_id_cache(
                broadcast_config.value, splits_at_words
            )
            data, offsets = get_text_buffers(texts)
            ids, doc_chunk_offsets = cache.apply(
                data, offsets, _find_word_boundaries(data) & splits_at_words
            )
            id_bytes, chunk_byte_offsets = get_text_buffers(ids)
            yield {
                "ids": to_binary_array(id_bytes, chunk_byte_offsets[doc_chunk_offsets])
            }

    num_tokens = expr(f"length(ids) DIV {ID_BYTES}")
    piece_ends = sequence(
        (num_tokens - 1) % max_tokens + 1, num_tokens, lit(max_tokens)
    )
    start, length = col("start"), col("length")
    return (
        with_text_columns(docs, text, encode_batches, "ids binary")
        .drop(text, "piece", "start", "length")
        .withColumn("ids", concat("ids", lit(end_id.to_bytes(ID_BYTES, "little"))))
        .select("*", posexplode(piece_ends).alias("piece", "start"))
        .withColumn("length", least(start, lit(max_tokens)))
        .withColumn("start", start - length)
        .withColumn("ids", substring("ids", start * ID_BYTES + 1, length * ID_BYTES))
    )


def _build_token_id_cache(config_json: str, splits_at_words: bool) -> ChunkCache:
    tokenizer = Tokenizer.from_str(config_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if isinstance(tokenizer.model, BPE):
        # Disable the library's word cache: it outlives the tokenizer and would grow with each task.
        tokenizer.model._resize_cache(0)
    tokenize_word = tokenizer.model.tokenize

    def encode_chunk(chunk: str) -> bytes:
        # Fast path: a plain word only needs the merge step, a third of the full encoding time.
        if splits_at_words and _PLAIN_WORD_PATTERN.fullmatch(chunk):
            byte_level_word, _ = codecs.charmap_decode(
                chunk.encode(), "strict", _BYTE_LEVEL_ALPHABET
            )
            return array(
                "I", [token.id for token in tokenize_word(byte_level_word)]
            ).tobytes()
        return array(
            "I", tokenizer.encode(chunk, add_special_tokens=False).ids
        ).tobytes()

    return ChunkCache(encode_chunk, pa.large_binary())


def _splits_at_words(config: dict) -> bool:
    """Return True if no token can span a boundary from `_find_word_boundaries`.

    Tokenizers that fail this check are given whole texts.
    """
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(
            re.fullmatch(r"<[\w|/]+>", token["content"])
            and not (token["lstrip"] | token["rstrip"])
            for token in config["added_tokens"]
        )
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the word boundaries between adjacent bytes.

    A boundary occurs where a space or newline follows a visible character, or punctuation follows
    an ASCII letter. Such a newline also has a boundary after it if the next character is visible.
    """
    byte_class, splits_after_class = np.zeros((2, 256), np.uint8)
    byte_class[0x21:0x7F] = _VISIBLE
    byte_class[0x41:0x5B] = byte_class[0x61:0x7B] = _VISIBLE | _LETTER
    splits_after_class[list(b" \n")] = _VISIBLE
    splits_after_class[list(_PUNCTUATION.encode())] = _LETTER
    prev_class = byte_class.take(data[:-1])
    # Two-byte UTF-8 characters from U+00C0 upwards are never whitespace.
    prev_class[1:][(data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)] = _VISIBLE
    is_boundary = (prev_class & splits_after_class.take(data[1:])) > 0
    newlines = np.flatnonzero(is_boundary[:-1] & (data[1:-1] == 0x0A)) + 1
    is_boundary[newlines] = (byte_class[data[newlines + 1]] > 0) | (
        data[newlines + 1] == 0xC3
    )
    return is_boundary
