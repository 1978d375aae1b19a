"""Stream records from archive files sequentially, in batches of a few megabytes."""

import gzip
import io
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetlens.sources.folders import escape_glob

_BATCH_BYTES = 4 << 20
_BATCH_RECORDS = 5000


def read_archive_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read files as (`path`, `content`) rows. Each file must fit in task memory."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(escape_glob(input_dir)).select("path", "content")


def parse_files(
    files_df: DataFrame, parse_fn: Callable[[BinaryIO], Iterator[dict]], schema: str
) -> DataFrame:
    """Apply `parse_fn` to each plain or gzipped file and return its records with their `path`."""
    output_schema = StructType.fromDDL(f"path string, {schema}")
    arrow_schema = to_arrow_schema(output_schema)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for record in parse_fn(_open(content.as_py() or b"")):
                    records.append({"path": path, **record})
                    buffered_bytes += len(record.get("payload", b""))
                    if buffered_bytes >= _BATCH_BYTES or len(records) >= _BATCH_RECORDS:
                        yield pa.RecordBatch.from_pylist(records, arrow_schema)
                        records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return files_df.select("path", "content").mapInArrow(parse_partition, output_schema)


def split_http_response(block: bytes) -> dict[str, bytes]:
    """Split an HTTP response into `http_headers` (including the blank line) and `payload`.

    Non-HTTP content is returned entirely as payload. Accepts the bare LF endings of older servers.
    """
    header_end = 0
    if block.startswith(b"HTTP/"):
        header_end = len(block)
        for blank_line in (b"\n\r\n", b"\n\n"):
            if (position := block.find(blank_line, 0, header_end)) >= 0:
                header_end = position + len(blank_line)
    return {"http_headers": block[:header_end], "payload": block[header_end:]}


def _open(content: bytes) -> BinaryIO:
    raw_stream = io.BytesIO(content)
    return (
        gzip.GzipFile(fileobj=raw_stream)
        if content.startswith(b"\x1f\x8b")
        else raw_stream
    )
