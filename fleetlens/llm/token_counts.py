"""Count SentencePiece byte-pair encoding (BPE) tokens without materialising them."""

from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from fleetlens.llm.arrays import get_text_buffers, split_batches, segment_sums
from fleetlens.llm.chunks import ChunkCache
from fleetlens.llm.frames import with_text_columns


def count_tokens(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Add `n_tokens`, the token count of the full text, excluding BOS and EOS tokens.

    Null and empty texts have 0 tokens. Strings such as `<s>` are treated as plain text. All rows,
    including duplicates, and all other columns are preserved; an existing `n_tokens` is replaced.
    Requires no shuffle, and the model file only needs to exist on the driver. Raises ValueError
    unless the model is a BPE model with byte fallback.
    """
    model_bytes = Path(model_file).read_bytes()
    _TokenCounter(model_bytes).verify()
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model_bytes)

    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[dict]:
        counter = None
        for texts in split_batches(batches):
            counter = counter or _TokenCounter(broadcast_model.value)
            yield {"n_tokens": counter.count(texts)}

    return with_text_columns(docs, text, count_batch_tokens, "n_tokens long")


def count_merges(text: str, ranks: dict[str, float]) -> int:
    """Count the BPE merges in `text`, merging the lowest-ranked pair first and leftmost on ties.

    Symbols form a linked list: the symbol starting at i ends at `ends[i]`, and its predecessor
    starts at `prev[i]`. When a symbol changes, its stale pairs stay on the heap and are skipped
    when popped (lazy deletion).
    """
    size, get_rank = len(text), ranks.get
    ends = list(range(1, size + 1))
    prev = list(range(-1, size))
    heap = [
        (rank, left, left + 1, left + 2)
        for left in range(size - 1)
        if (rank := get_rank(text[left : left + 2])) is not None
    ]
    heapify(heap)
    num_merges = 0
    while heap:
        _, left, right, end = heappop(heap)
        if ends[left] != right or ends[right] != end:
            continue
        ends[left], ends[right], prev[end] = end, 0, left
        num_merges += 1
        if left and (rank := get_rank(text[prev[left] : end])) is not None:
            heappush(heap, (rank, prev[left], left, end))
        if end < size and (rank := get_rank(text[left : ends[end]])) is not None:
            heappush(heap, (rank, left, end, ends[end]))
    return num_merges


class _TokenCounter:
    """Count tokens by merge rank. SentencePiece only parses the model and normalises whitespace."""

    def __init__(self, model_bytes: bytes):
        self._model = processor = SentencePieceProcessor(model_proto=model_bytes)
        ids = list(range(processor.get_piece_size()))
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        ids = np.flatnonzero(
            ~np.any([check(ids) for check in special_checks], axis=0)
        ).tolist()
        self._ranks = {
            piece: -score
            for piece, score in zip(
                processor.id_to_piece(ids), processor.get_score(ids)
            )
        }
        self._letters = frozenset(piece for piece in self._ranks if len(piece) == 1)
        self._never_joined = _find_unmergeable_byte_pairs(pa.array(list(self._ranks)))
        self._cache = ChunkCache(self._count_chunk, pa.int64())

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        data, offsets = get_text_buffers(
            pa.array(map(self._model.normalize, raw_texts), pa.large_binary())
        )
        counts, doc_chunk_offsets = self._cache.apply(
            data, offsets, self._never_joined[_byte_pairs(data)]
        )
        return segment_sums(counts.to_numpy(), doc_chunk_offsets)

    def verify(self) -> None:
        """Raise ValueError if the count differs from SentencePiece's on a vocabulary sample."""
        sample_text = "".join(list(self._ranks)[::7]) + "\U0010fffd\U0010fffd"
        if self.count(pa.array([sample_text]))[0] != len(
            self._model.encode(sample_text)
        ):
            raise ValueError("the model is not a byte-pair model with byte fallback")

    def _count_chunk(self, chunk: str) -> int:
        num_symbols = len(chunk)
        if not self._letters.issuperset(chunk):
            num_symbols = sum(
                1 if char in self._letters else len(char.encode()) for char in chunk
            )
        return num_symbols - count_merges(chunk, self._ranks)


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return (data[:-1].astype(np.uint16) << 8) | data[1:]


def _find_unmergeable_byte_pairs(pieces: pa.Array) -> np.ndarray:
    """Return a mask of the byte pairs that span a character boundary and appear in no piece."""
    data, offsets = get_text_buffers(pieces)
    is_unmergeable = np.ones(1 << 16, bool)
    is_unmergeable[np.delete(_byte_pairs(data), offsets[1:-1] - 1)] = False
    is_unmergeable.reshape(256, 256)[:, 0x80:0xC0] = False
    return is_unmergeable
