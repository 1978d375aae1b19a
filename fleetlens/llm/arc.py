"""Parse ARC v1 and v2 web archives and convert them to the successor format, WARC.

Each record consists of a header line, a body of the declared length, and a line feed. Each file
starts with a `filedesc://` record that specifies the header format version.
"""

import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    length,
    lit,
    regexp_replace,
    replace,
    sha1,
    substring_index,
    translate,
    when,
)

from fleetlens.llm.archive_streams import parse_files, split_http_response
from fleetlens.llm.warc import sha1_digest

# Version 1: URL, IP address, date, content type, length.
# Version 2 adds result code, checksum, location, offset and file name before the length.
_HEADER_PREFIX_PATTERN = rb"(?P<url>[A-Za-z][\w+.-]*:[^\r\n]*) (?P<ip>\S+) (?P<date>\d{8,17}) (?P<type>\S+(?:; \S+)?) "
_HEADER_PATTERNS = {
    1: re.compile(_HEADER_PREFIX_PATTERN + rb"(?P<length>\d{1,9})\r?\n"),
    2: re.compile(
        _HEADER_PREFIX_PATTERN
        + rb"(?:\d+|-) \S+ \S+ (?:\d+|-) \S+ (?P<length>\d{1,9})\r?\n"
    ),
}
_RECORD_SCHEMA = (
    "offset long, version int, url string, ip_address string, date string, content_type string, "
    "http_headers binary, payload binary, error string"
)


def parse_arc(files_df: DataFrame) -> DataFrame:
    """Parse files (`path`, `content`) into one row per record, with its uncompressed byte `offset`.

    Corrupt data never fails the job: it produces a row with `error` set, and parsing resumes at
    the next header line. Null and empty files produce no records, and duplicate files are parsed
    once per occurrence. Other input columns are ignored.
    """
    return parse_files(files_df, _iter_records, _RECORD_SCHEMA)


def to_warc_records(arc_df: DataFrame) -> DataFrame:
    """Convert valid ARC records to the schema expected by `warc.write_warc`.

    File descriptions map to `warcinfo`, HTTP and DNS responses to `response`, and everything else
    to `resource`. Record IDs are name-based UUIDs derived from each record's location and content,
    so they are stable across reruns.
    """
    is_filedesc = col("url").startswith("filedesc:")
    is_http = length("http_headers") > 0
    record_type = (
        when(is_filedesc, "warcinfo")
        .when(is_http | col("url").startswith("dns:"), "response")
        .otherwise("resource")
    )
    content_type = (
        when(is_http, "application/http; msgtype=response")
        .when(col("content_type").contains("/"), col("content_type"))
        .otherwise("application/octet-stream")
    )
    file_name = substring_index("path", "/", -1)
    ip_address = col("ip_address")
    record_key = concat_ws(" ", file_name, "offset", "url", "date", "payload_digest")
    return (
        arc_df.filter(col("error").isNull())
        .withColumn("payload_digest", sha1_digest("payload"))
        .select(
            concat(lit("<urn:uuid:"), _uuid5(record_key), lit(">")).alias("record_id"),
            record_type.alias("record_type"),
            "date",
            when(~is_filedesc, replace("url", lit(" "), lit("%20"))).alias("url"),
            when(~ip_address.isin("-", "0", "0.0.0.0"), ip_address).alias("ip_address"),
            content_type.alias("content_type"),
            when(~is_filedesc, col("payload_digest")).alias("payload_digest"),
            "http_headers",
            "payload",
        )
    )


def _uuid5(name: Column) -> Column:
    """Compute the RFC 4122 version 5 UUID for a name in the URL namespace."""
    digest = sha1(concat(lit(uuid.NAMESPACE_URL.bytes), name.cast("binary")))
    variant = translate(digest.substr(17, 1), "0123456789abcdef", "89ab" * 4)
    prefix = regexp_replace(digest.substr(1, 16), "(.{8})(.{4}).(.{3})", "$1-$2-5$3-")
    return concat(
        prefix, variant, digest.substr(18, 3), lit("-"), digest.substr(21, 12)
    )


class _PushbackReader:
    """Stream reader with offset tracking and pushback. Decompression errors are treated as EOF."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._returned = io.BytesIO()
        self.offset, self.is_broken = 0, False

    def read(self, size: int) -> bytes:
        data = self._returned.read(size)
        return self._advance(data, self._stream.read, size - len(data))

    def readline(self) -> bytes:
        data = self._returned.readline()
        return self._advance(
            data, self._stream.readline, 0 if data.endswith(b"\n") else -1
        )

    def take_back(self, data: bytes) -> None:
        self._returned = io.BytesIO(data + self._returned.read())
        self.offset -= len(data)

    def _advance(self, data: bytes, read_fn, size: int) -> bytes:
        try:
            data += b"" if self.is_broken else read_fn(size)
        except (EOFError, OSError, zlib.error):
            self.is_broken = True
        self.offset += len(data)
        return data


def _iter_records(stream: BinaryIO) -> Iterator[dict]:
    reader = _PushbackReader(stream)
    version = 1
    is_resyncing = False
    while line := reader.readline():
        offset = reader.offset - len(line)
        if line.isspace():
            continue
        if line.startswith(b"filedesc:"):
            version = 2 if _HEADER_PATTERNS[2].fullmatch(line) else 1
        try:
            record = _parse_record(line, version, reader)
        except ValueError as error:
            if not is_resyncing:
                yield {"offset": offset, "error": str(error)}
            is_resyncing = True
            continue
        if line.startswith(b"filedesc:") and record["payload"][:2] in (b"1 ", b"2 "):
            version = int(record["payload"][:1])
        is_resyncing = False
        yield {"offset": offset, "version": version, **record}
    if reader.is_broken:
        yield {"offset": reader.offset, "error": "the compressed data is broken"}


def _parse_record(line: bytes, version: int, reader: _PushbackReader) -> dict:
    header = _HEADER_PATTERNS[version].fullmatch(line)
    if not header:
        raise ValueError(f"not a header line of version {version}")
    date_digits = header["date"].decode().ljust(14, "0")
    timestamp = datetime.fromisoformat(f"{date_digits[:8]}T{date_digits[8:14]}")
    block = reader.read(int(header["length"]))
    next_line = reader.readline()
    reader.take_back(next_line)
    # Some writers include the separating line feed in the declared length.
    at_boundary = not next_line.strip() or any(
        pattern.fullmatch(next_line) for pattern in _HEADER_PATTERNS.values()
    )
    if len(block) < int(header["length"]) or not at_boundary:
        reader.take_back(block)
        raise ValueError("the record does not have its declared length")
    return {
        "url": header["url"].decode(errors="replace"),
        "ip_address": header["ip"].decode(errors="replace"),
        "date": f"{timestamp.isoformat()}Z",
        "content_type": header["type"].decode(errors="replace"),
        **split_http_response(block),
    }
