"""Keep external tables in the Spark catalog in sync with their data files."""

import threading
from collections.abc import Iterable, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract
from pyspark.sql.types import StringType, StructField, StructType

from fleetlens.sources.folders import Location, escape_glob
from fleetlens.sources.layout import Layout, to_partition_path, parse_partition_path

_SOURCE_PROPERTY = "fleetlens.source"
_PARTITIONS_PER_STATEMENT = 500
# Without this option, Spark treats brackets and asterisks in a table location as a glob pattern.
_NO_GLOB_OPTIONS = {"__globPaths__": "false"}
# Serializes changes to a table and its catalog entry across concurrent jobs in one application.
TABLE_CHANGE_LOCK = threading.Lock()


def quote_name(name: str) -> str:
    """Quote a column or table name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def create_database(name: str, location: Location) -> None:
    """Create the database if it does not exist."""
    location_literal = _to_sql_literal(location.uri)
    location.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_name(name)} LOCATION {location_literal}"
    )


class CatalogTable:
    """An external table. Altering or dropping its catalog entry never modifies its files."""

    def __init__(self, spark: SparkSession, database: str, name: str):
        self.spark = spark
        self.name = f"{quote_name(database)}.{quote_name(name)}"

    def exists(self) -> bool:
        """Return whether a table or view with this name exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """Read the table through the catalog."""
        return self.spark.table(self.name)

    def define(self, location: Location, schema: StructType, layout: Layout) -> None:
        """Create or update the table definition. Additive schema changes are applied in place."""
        partition_cols = layout.catalog_partitions
        source = f"{layout.file_format} by {list(partition_cols)} in {location.uri}"
        data_fields = [
            field for field in schema if field.name not in layout.partition_by
        ]
        columns_ddl = _to_ddl(
            [*data_fields, *(schema[name] for name in layout.partition_by)]
        )
        clauses = [
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns_ddl}) USING {layout.file_format}"
        ]
        clauses.append(
            f"OPTIONS ({_format_assignments({**layout.options, **_NO_GLOB_OPTIONS})})"
        )
        if partition_cols:
            clauses.append(
                f"PARTITIONED BY ({', '.join(map(quote_name, partition_cols))})"
            )
        clauses.append(f"LOCATION {_to_sql_literal(location.uri)}")
        clauses.append(
            f"TBLPROPERTIES ({_format_assignments({_SOURCE_PROPERTY: source})})"
        )

        with TABLE_CHANGE_LOCK:
            if self.exists():
                if self._source() == source and self._extend_to(schema):
                    self._forget_files()
                    return
                if self.spark.catalog.getTable(self.name).tableType != "EXTERNAL":
                    raise ValueError(
                        f"{self.name} is not an external table, and is left alone"
                    )
                self.spark.sql(f"DROP TABLE {self.name}")
            self.spark.sql(" ".join(clauses))

    def define_view(self, query: str) -> None:
        """Create or replace a view with this name from the query."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS {query}")

    def sync_partitions(self) -> None:
        """Add and drop catalog partitions to match the Hive-style 'column=value' directories."""
        with TABLE_CHANGE_LOCK:
            self.spark.sql(f"REPAIR TABLE {self.name} SYNC PARTITIONS")

    def discover(self, location: Location, partition_by: Sequence[str]) -> None:
        """Infer and register the schema and partitions of a directory of Parquet or JSON files.

        Schemas are merged across all files, so columns missing from older files read as null.
        Partitions have string values and are added or dropped to match the current files.
        Partition directories do not need Hive-style names.
        """
        dir_col = regexp_extract("path", "(?s)(.*)/", 1).alias("folder")
        formats_df = location.data_files().select(
            dir_col, col("path").endswith(".json").alias("json")
        )
        dir_formats = formats_df.distinct().collect()
        if dir_formats:
            layout = Layout(
                partition_by,
                "json" if any(row.json for row in dir_formats) else "parquet",
            )
            reader = layout.reader(self.spark).options(
                mergeSchema=True, recursiveFileLookup=True
            )
            data_schema = reader.load(escape_glob(location.path)).schema
            partition_fields = [
                StructField(name, StringType()) for name in partition_by
            ]
            self.define(location, StructType([*data_schema, *partition_fields]), layout)
        if partition_by and self.exists():
            root = location.uri
            directories = {row.folder for row in dir_formats}
            partition_locations = {
                to_partition_path(d, partition_by): f"{root}/{d}" for d in directories
            }
            if len(partition_locations) < len(directories):
                raise ValueError(f"{location.path} has two folders for one partition")
            self._set_partitions(partition_locations)

    def _set_partitions(self, locations: Mapping[str, str]) -> None:
        """Add missing partitions at the given locations and drop any that are not listed."""
        registered = {
            row[0] for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }

        def format_spec(partition: str) -> str:
            return f"PARTITION ({_format_assignments(parse_partition_path(partition))})"

        for batch in _batch_partitions(locations.keys() - registered):
            specs = " ".join(
                f"{format_spec(p)} LOCATION {_to_sql_literal(locations[p])}"
                for p in batch
            )
            self._alter(f"ADD IF NOT EXISTS {specs}")
        for batch in _batch_partitions(registered - locations.keys()):
            self._alter(f"DROP IF EXISTS {', '.join(map(format_spec, batch))}")

    def _forget_files(self) -> None:
        """Invalidate the session's cached file listing. REFRESH TABLE would also relist the files."""
        state = self.spark._jsparkSession.sessionState()
        state.catalog().refreshTable(state.sqlParser().parseTableIdentifier(self.name))

    def _source(self) -> str | None:
        properties = self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()
        return dict(properties).get(_SOURCE_PROPERTY)

    def _extend_to(self, schema: StructType) -> bool:
        """Add any new columns, or return False if existing ones would be dropped or change type."""
        existing_types = {
            c.name: c.dataType for c in self.spark.catalog.listColumns(self.name)
        }
        if not existing_types.items() <= {
            (c.name, c.dataType.simpleString()) for c in schema
        }:
            return False
        if new_fields := [
            field for field in schema if field.name not in existing_types
        ]:
            self._alter(f"ADD COLUMNS ({_to_ddl(new_fields)})")
        return True

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} {clause}")


def _batch_partitions(partitions: Iterable[str]) -> Iterator[list[str]]:
    sorted_partitions = sorted(partitions)
    for start in range(0, len(sorted_partitions), _PARTITIONS_PER_STATEMENT):
        yield sorted_partitions[start : start + _PARTITIONS_PER_STATEMENT]


def _to_ddl(fields: Iterable[StructField]) -> str:
    return StructType(list(fields)).toNullable().toDDL()


def _format_assignments(values: Mapping[str, str | None]) -> str:
    return ", ".join(
        f"{quote_name(name)} = {_to_sql_literal(value)}"
        for name, value in values.items()
    )


def _to_sql_literal(value: str | None) -> str:
    return (
        "NULL"
        if value is None
        else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )
