"""Table storage layout: partitioning, file format and format options."""

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession

# Spark's null placeholder, and the characters it escapes, in partition directory names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\[\\\]^{\x7f]""")

_MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_FILE_WRITERS = 32

# Round-trip-safe CSV with a header: quotes are doubled, line breaks and whitespace are preserved.
LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True)
class Layout:
    """A table's partition columns, file format and format options.

    `columns` declares the schema when inferring it is impossible or expensive. Partitions are
    registered in the catalog only if `list_partitions` is set; otherwise it stores just the table
    root, and readers discover partitions from directory names. Multiple jobs may write to a
    `shared` table concurrently, as long as they write disjoint partitions.
    """

    partition_by: Sequence[str] = ()
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    columns: str | None = None
    list_partitions: bool = True
    shared: bool = False

    @property
    def catalog_partitions(self) -> Sequence[str]:
        """The partition columns declared in the catalog."""
        return self.partition_by if self.list_partitions else ()

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer that does not shuffle: each task writes one file per partition it holds."""
        writer = df.write.format(self.file_format).options(**self.options)
        return writer.partitionBy(*self.partition_by)

    def reader(self, spark: SparkSession) -> DataFrameReader:
        """Return a reader with the same format and options as `writer`."""
        return spark.read.format(self.file_format).options(**self.options)

    def folder(self, values: Sequence) -> str:
        """Return the path `writer` uses for these leading partition values (string, number or date)."""

        def escape_value(value) -> str:
            if value is None or value == "":
                return _NULL_PARTITION
            return _PARTITION_ESCAPE_PATTERN.sub(
                lambda match: f"%{ord(match[0]):02X}", str(value)
            )

        return "/".join(
            f"{name}={escape_value(value)}"
            for name, value in zip(self.partition_by, values)
        )


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent file writers, so tasks need not sort rows by partition first.

    A task that hits the writer limit sorts its remaining rows. A user-configured limit is kept.
    """
    if int(spark.conf.get(_MAX_FILE_WRITERS_SETTING)):
        yield
        return
    spark.conf.set(_MAX_FILE_WRITERS_SETTING, _MAX_FILE_WRITERS)
    try:
        yield
    finally:
        spark.conf.unset(_MAX_FILE_WRITERS_SETTING)


def to_partition_path(directory: str, partition_cols: Sequence[str]) -> str:
    """Normalize a path like '2025/03' or 'year=2025/month=03' to the latter, Hive-style form."""
    segments = directory.split("/")
    if len(segments) != len(partition_cols):
        raise ValueError(
            f"the files in {directory!r} do not lie in folders by {', '.join(partition_cols)}"
        )
    return "/".join(
        f"{name}={segment.removeprefix(f'{name}=')}"
        for name, segment in zip(partition_cols, segments)
    )


def parse_partition_path(partition_path: str) -> dict[str, str | None]:
    """Parse a path like 'day=2025-03-31/region=eu' into {'day': '2025-03-31', 'region': 'eu'}."""
    pairs = (segment.split("=", 1) for segment in partition_path.split("/") if segment)
    return {
        name: None if value == _NULL_PARTITION else unquote(value)
        for name, value in pairs
    }
