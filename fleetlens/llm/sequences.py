"""Build training sequences from documents using the standard tokenizer and sequence length."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import crc32

from fleetlens.llm.chunks import resolve_tokenizer_path
from fleetlens.llm.packing import assemble_sequences, pack
from fleetlens.llm.token_ids import tokenize_into_pieces

TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_ID = 2


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the placement of each document piece, with a checksum instead of its token ids."""
    checksum = crc32("ids").alias("ids_crc32")
    pieces = _tokenize_documents(docs, tokenizer_dir).select(
        "doc_id", "piece", "start", "length", checksum
    )
    return pack(pieces, SEQUENCE_TOKENS)


def build_packed_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return one row per sequence, with its token `ids` and the start `offsets` of its pieces."""
    pieces = _tokenize_documents(docs, tokenizer_dir).select("length", "ids")
    return assemble_sequences(pack(pieces, SEQUENCE_TOKENS))


def _tokenize_documents(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    return tokenize_into_pieces(
        docs, resolve_tokenizer_path(TOKENIZER, tokenizer_dir), SEQUENCE_TOKENS, END_ID
    )
