"""File and directory operations on any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache, cached_property

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit, substr


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


@cache
def _get_path_class(jvm):
    """Return Hadoop's Path class, cached as the lookup takes more JVM calls than most path operations."""
    return jvm.org.apache.hadoop.fs.Path


@cache
def _get_parquet_reader_class(jvm):
    return jvm.org.apache.parquet.hadoop.ParquetFileReader


@dataclass(frozen=True)
class Location:
    """A file or directory accessed through the Hadoop FileSystem API."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}") if name else self

    @cached_property
    def _hadoop_path(self):
        return _get_path_class(self.spark._jvm)(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._hadoop_path)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._file_system.getFileStatus(self._hadoop_path).getLen()

    def row_groups(self) -> list[int]:
        """Return the row count per row group, or an empty list if no Parquet footer is readable."""
        hadoop_conf = self.spark._jsc.hadoopConfiguration()
        try:
            footer = _get_parquet_reader_class(self.spark._jvm).readFooter(
                hadoop_conf, self._hadoop_path
            )
        except Py4JJavaError:
            return []
        return [group.getRowCount() for group in footer.getBlocks().toArray()]

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match the glob pattern, relative to this directory."""
        depth = pattern.count("/") + 1
        paths = (status.getPath().toString() for status in self._matches(pattern))
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def holds(self, pattern: str) -> bool:
        """Return whether any path under this directory matches the glob pattern."""
        return len(self._matches(pattern)) > 0

    def data_files(self) -> DataFrame:
        """Recursively list the relative `path` of every file that Spark would read."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        relative_path = substr("path", lit(len(self.uri) + 2)).alias("path")
        return reader.load(escape_glob(self.uri)).select(relative_path)

    def create_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._file_system.mkdirs(self._hadoop_path)

    def write_once(self, writer: DataFrameWriter) -> None:
        """Atomically write a DataFrame to this path, unless the path already exists."""
        if not self.exists():
            staging_dir = self._draft()
            writer.save(staging_dir.path)
            staging_dir.move_to(self)

    def move_to(self, target: "Location") -> None:
        """Rename this path to `target`, which must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._file_system.mkdirs(target._hadoop_path.getParent())
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    @contextmanager
    def staging(self) -> Iterator["Location"]:
        """Yield a hidden sibling staging directory that is deleted recursively on exit."""
        staging_dir = self._draft()
        try:
            yield staging_dir
        finally:
            self._file_system.delete(staging_dir._hadoop_path, True)

    def _matches(self, pattern: str) -> Sequence:
        glob_location = Location(self.spark, escape_glob(self.path)) / pattern
        return self._file_system.globStatus(glob_location._hadoop_path) or []

    def _draft(self) -> "Location":
        parent = Location(self.spark, self.uri.rsplit("/", 1)[0])
        return parent / f"_draft-{uuid.uuid4().hex}"
