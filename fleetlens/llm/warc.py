"""Read and write WARC 1.1 archives with payload deduplication."""

import string
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    length,
    lit,
    lpad,
    regexp_replace,
    sha1,
    struct,
    translate,
    when,
)

from fleetlens.functions import ColumnOrName
from fleetlens.llm.archive_streams import (
    parse_files,
    read_archive_files,
    split_http_response,
)
from fleetlens.operators.rows import first_per_key
from fleetlens.sources.folders import Location
from fleetlens.sources.scratch import materialize

# Maps each record column to its WARC header field.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "payload_digest": "WARC-Payload-Digest",
    "block_digest": "WARC-Block-Digest",
    "content_type": "Content-Type",
}
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_BASE32HEX_ALPHABET = string.digits + string.ascii_uppercase[:22]
_BASE32_ALPHABET = string.ascii_uppercase + "234567"
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def sha1_digest(data: ColumnOrName) -> Column:
    """Return the SHA-1 digest of the bytes as uppercase base32, prefixed with `sha1:`."""
    hex_digest = sha1(data)
    base32hex_chunks = (
        lpad(conv(hex_digest.substr(pos, 10), 16, 32), 8, "0")
        for pos in range(1, 40, 10)
    )
    return concat(
        lit("sha1:"),
        translate(concat(*base32hex_chunks), _BASE32HEX_ALPHABET, _BASE32_ALPHABET),
    )


def mark_revisits(
    records: DataFrame, order_by: ColumnOrName = "date", min_bytes: int = 0
) -> DataFrame:
    """Convert responses with a duplicate payload of at least `min_bytes` into revisit records.

    A revisit keeps its HTTP headers, has an empty payload and references the original, which is
    the first response by `order_by`. Nulls sort last, and ties go to the smallest record id. The
    `profile` and `refers_to*` columns are overwritten; all others are preserved.
    """
    is_candidate = (col("record_type") == "response") & (length("payload") >= min_bytes)
    candidates_df = (
        records.filter(is_candidate)
        .select("payload_digest", order_by, "record_id", "url", "date")
        .toDF("key", "order", "record_id", "url", "date")
    )
    originals_df = materialize(
        first_per_key(candidates_df, ["key"], asc_nulls_last("order"), "record_id")
    )

    record = col("record")
    is_revisit = col("record_id") != record["record_id"]
    field_updates = {
        "record_type": when(is_revisit, "revisit").otherwise(record["record_type"]),
        "payload": when(is_revisit, lit(b"")).otherwise(record["payload"]),
        "profile": when(is_revisit, IDENTICAL_PAYLOAD_PROFILE),
        "refers_to": when(is_revisit, col("record_id")),
        "refers_to_url": when(is_revisit, col("url")),
        "refers_to_date": when(is_revisit, col("date")),
    }
    for name, value in field_updates.items():
        record = record.withField(name, value)
    # Non-candidates join on their record id, which matches nothing and distributes evenly. Adaptive
    # query execution (AQE) handles the skew from heavily duplicated payloads.
    join_key = when(is_candidate, col("payload_digest")).otherwise(col("record_id"))
    keyed_df = records.select(struct("*").alias("record"), join_key.alias("key"))
    return (
        keyed_df.join(originals_df, "key", "left")
        .select(record.alias("record"))
        .select("record.*")
    )


def write_warc(
    records: DataFrame, output_dir: str, records_per_file: int = 10_000, level: int = 1
) -> None:
    """Write records to `.warc.gz` files in a new directory, with one gzip member per record.

    Requires `record_type`, `record_id`, `date`, `http_headers` and `payload`; null binary values
    are treated as empty. Other `HEADER_FIELDS` are written when present and non-null, with line
    breaks replaced by spaces. Uses Spark's text writer, which handles commits and task retries.
    """
    block = concat(
        *(coalesce(column, lit(b"")) for column in ("http_headers", "payload"))
    )
    records = records.select(
        *HEADER_FIELDS.keys() & records.columns, block.alias("block")
    )
    records = records.withColumn("block_digest", sha1_digest("block"))
    header_lines = [
        concat(lit(f"{field}: "), regexp_replace(name, r"[\r\n]", " "))
        for name, field in HEADER_FIELDS.items()
        if name in records.columns
    ]
    content_length = concat(lit("Content-Length: "), length("block"))
    header = concat_ws(
        "\r\n", lit("WARC/1.1"), *header_lines, content_length, lit("\r\n")
    ).cast("binary")

    # The text writer requires a line separator, so strip each member's trailing NUL byte and let
    # the writer add it back as the separator.
    def compress(uncompressed: pa.Array) -> pa.Array:
        return pa.array(
            [
                _to_gzip_member(record, level)[:-1]
                for record in uncompressed.to_pylist()
            ],
            pa.binary(),
        )

    members = arrow_udf(compress, "binary")(concat(header, "block", lit(b"\r\n\r\n")))
    writer = records.select(members.cast("string").alias("member")).write
    writer.option("maxRecordsPerFile", records_per_file).text(output_dir, lineSep="\0")
    location = Location(records.sparkSession, output_dir)
    for name in location.glob("part-*.txt"):
        (location / name).move_to(location / f"{name.removesuffix('.txt')}.warc.gz")


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all WARC files under `input_dir`, returning one row per record.

    The columns are `path`, the `HEADER_FIELDS` keys, `http_headers` and `payload`. Files may be
    uncompressed or gzipped. A malformed or truncated file fails the job.
    """
    header_schema = ", ".join(f"{name} string" for name in HEADER_FIELDS)
    schema = f"{header_schema}, http_headers binary, payload binary"
    return parse_files(read_archive_files(spark, input_dir), _iter_records, schema)


def _to_gzip_member(record: bytes, level: int) -> bytes:
    """Gzip a record so it ends in a NUL byte. Records of 16 MiB or more need an extra empty member."""
    member = zlib.compress(record, level, _GZIP_WBITS)
    return (
        member
        if member.endswith(b"\0")
        else member + zlib.compress(b"", level, _GZIP_WBITS)
    )


def _iter_records(stream: BinaryIO) -> Iterator[dict]:
    field_to_column = {field.lower(): name for name, field in HEADER_FIELDS.items()}
    for line in stream:
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a WARC record cannot start with {line[:40]!r}")
        header, name = {}, ""
        while header_line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if header_line[0] in " \t":
                header[name] += f" {header_line.strip()}"
            else:
                name, _, value = header_line.partition(":")
                header[name := name.lower()] = value.strip(" \t")
        block = stream.read(content_length := int(header["content-length"]))
        if len(block) < content_length:
            raise ValueError("a WARC record is cut off")
        record = {
            column: header.get(field) for field, column in field_to_column.items()
        }
        is_http = header.get("content-type", "").startswith("application/http")
        yield record | (
            split_http_response(block)
            if is_http
            else {"http_headers": b"", "payload": block}
        )
