"""Output tables, stored as plain partitioned directories that any engine can read.

Writes go to a staging directory first, and their partitions are then renamed into the table. As a
result, readers never see a partially written partition, a table can be merged with itself, and
concurrent writes to different partitions do not conflict.

The library never deletes stored data. Overwritten data is moved to `_replaced/` next to the tables,
where the owner can restore or expire it. `_progress/` tracks completed work for restarted jobs.
"""

import logging
import uuid
from collections.abc import Callable, Collection
from contextlib import nullcontext
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from fleetlens.sources.catalog import (
    TABLE_CHANGE_LOCK,
    CatalogTable,
    create_database,
    quote_name,
)
from fleetlens.sources.folders import Location, escape_glob
from fleetlens.sources.layout import Layout, unsorted_writes
from fleetlens.sources.scratch import materialize, get_scratch_folder

_log = logging.getLogger(__name__)

DATABASE_SETTING = "spark.fleetlens.database"
DEFAULT_DATABASE = "fleet"

# Partition specs: equal-length tuples of values for a table's leading partition columns.
Partitions = Collection[tuple]
WHOLE_TABLE: Partitions = [()]


class StoredTable:
    """An output table in a warehouse."""

    def __init__(self, warehouse: "Warehouse", name: str, layout: Layout):
        self.warehouse = warehouse
        self.name = name
        self.layout = layout
        self.location = warehouse.location / name
        self.progress = warehouse.location / f"_progress/{name}"
        self._schema = StructType.fromDDL(layout.columns) if layout.columns else None

    def exists(self) -> bool:
        """Return whether the table directory contains any data file or partition."""
        return self.location.holds("[^_.]*")

    def read(
        self, partitions: Partitions = WHOLE_TABLE, schema: StructType | None = None
    ) -> DataFrame:
        """Read the given partitions. Columns missing from a file are read as null.

        Pass `schema` if the table may not have been written yet.
        """
        spark = self.warehouse.spark
        schema = schema or self._columns()
        partition_dirs = [
            self.location / self.layout.folder(values) for values in partitions
        ]
        existing_dirs = (
            filter(Location.exists, partition_dirs) if self.location.exists() else []
        )
        paths = [escape_glob(directory.path) for directory in existing_dirs]
        if not paths:
            return spark.createDataFrame([], schema).limit(0)
        df = (
            self.layout.reader(spark)
            .schema(schema)
            .load(paths, basePath=self.location.path)
        )
        return df.select(*map(quote_name, schema.names))

    def write(self, df: DataFrame, replacing: Partitions | None = WHOLE_TABLE) -> None:
        """Overwrite the partitions in `replacing` with `df` and register the table.

        `replacing=None` is a dynamic overwrite: only leaf partitions present in `df` are replaced.
        """
        with self.progress.staging() as staging_dir:
            self._stage(df, replacing, staging_dir)
            self._publish(staging_dir)
        self.register()

    def write_except(self, df: DataFrame, flag_column: str) -> DataFrame:
        """Overwrite the table with rows where `flag_column` is false and return the flagged rows.

        Both outputs come from a single pass over `df` and omit the flag column.
        """
        output_df = df.drop(flag_column)
        with self.progress.staging() as staging_dir:
            split_dir = staging_dir / "both"
            spark = self.warehouse.spark
            with unsorted_writes(spark):
                writer = self.layout.writer(df).partitionBy(
                    flag_column, *self.layout.partition_by
                )
                writer.save(split_dir.path)
            split_df = (
                self.layout.reader(spark)
                .schema(df.schema)
                .load(escape_glob(split_dir.path))
            )
            flagged_df = materialize(
                split_df.filter(col(flag_column)).drop(flag_column)
            )
            if (split_dir / f"{flag_column}=false").exists():
                (split_dir / f"{flag_column}=false").move_to(staging_dir / "0")
            else:
                self._stage(output_df.limit(0), WHOLE_TABLE, staging_dir)
            self._publish(staging_dir)
        if not self.layout.columns:
            self._schema = output_df.schema
        self.register()
        return flagged_df

    def update(
        self,
        compute_update: Callable[[], tuple[DataFrame, Partitions]],
        step_id: str | None = None,
    ) -> None:
        """Write the result of `compute_update`, exactly once per `step_id` if one is given.

        Staged data survives a restart. A step interrupted between renames is completed before any
        other step reads the table, rather than being recomputed from a partially updated table.
        """
        step_id = step_id or f"update-{uuid.uuid4().hex}"
        self._finish_staged_steps()
        if not self.has_finished(step_id):
            with self.progress.staging() as staging_dir:
                self._stage(*compute_update(), staging_dir)
                staging_dir.move_to(self.progress / f"staged/{step_id}")
            self._finish_staged_steps()
        self.register()

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        step_id: str | None = None,
    ) -> None:
        """Rewrite the partitions in `df` by applying `merge_fn` to their existing and new rows."""

        def compute_update() -> tuple[DataFrame, Partitions]:
            new_df = materialize(df)
            partitions = self.partitions_of(new_df)
            return (
                merge_fn(self.read(partitions, new_df.schema).unionByName(new_df)),
                partitions,
            )

        self.update(compute_update, step_id)

    def has_finished(self, step_id: str) -> bool:
        """Return whether the step's completion marker exists."""
        return (self.progress / f"finished/{step_id}").exists()

    def mark_finished(self, step_id: str) -> None:
        """Create the step's completion marker."""
        (self.progress / f"finished/{step_id}").create_folder()

    def partitions_of(self, df: DataFrame) -> Partitions:
        """Collect the distinct partition values in `df`. Assumes dates bound their number."""
        names = self.layout.partition_by
        return (
            list(map(tuple, df.select(*names).distinct().collect()))
            if names
            else WHOLE_TABLE
        )

    def register(self) -> None:
        """Sync the catalog with the table directory. Does nothing if no schema is available."""
        if self._schema or self.exists():
            entry = self.warehouse.catalog_table(self.name)
            entry.define(self.location, self._columns(), self.layout)
            if self.layout.catalog_partitions:
                entry.sync_partitions()

    def _columns(self) -> StructType:
        if not (self._schema or self.exists()):
            raise FileNotFoundError(
                f"no table has been written to {self.location.path}"
            )
        reader = self.layout.reader(self.warehouse.spark).option("mergeSchema", True)
        return self._schema or reader.load(escape_glob(self.location.path)).schema

    def _stage(
        self, df: DataFrame, replacing: Partitions | None, staging_dir: Location
    ) -> None:
        """Write `df` to a staging subdirectory named after the partition depth to overwrite.

        A partition to be truncated is staged as an empty directory.
        """
        if not self.layout.columns:
            self._schema = df.schema
        depth = max(map(len, replacing or [self.layout.partition_by]))
        self.layout.writer(df).save((staging_dir / str(depth)).path)
        for subdir in (
            map(self.layout.folder, replacing or []) if self.location.exists() else []
        ):
            if (self.location / subdir).exists():
                (staging_dir / f"{depth}/{subdir}").create_folder()

    def _publish(self, staging_dir: Location) -> None:
        backup_dir = self.warehouse.folder_for_replaced() / self.name
        with TABLE_CHANGE_LOCK if self.layout.shared else nullcontext():
            for depth in staging_dir.glob("[0-9]*"):
                self._move_in(
                    staging_dir / depth, self.location, backup_dir, int(depth)
                )
        _log.info("wrote %s", self.location.path)

    def _finish_staged_steps(self) -> None:
        for step_id in (self.progress / "staged").glob("*"):
            staging_dir = self.progress / f"staged/{step_id}"
            self._publish(staging_dir)
            staging_dir.move_to(self.progress / f"finished/{step_id}")

    def _move_in(
        self, source: Location, target: Location, backup: Location, depth: int
    ) -> None:
        """Replace the directories `depth` levels below `target` with those below `source`.

        A new directory is moved as a whole, unless a concurrent writer may also be creating it.
        """
        if depth and self.layout.shared:
            target.create_folder()
        if depth and target.exists():
            for name in source.glob("*=*"):
                self._move_in(source / name, target / name, backup / name, depth - 1)
            return
        if target.exists():
            target.move_to(backup)
        if source.holds("*"):
            source.move_to(target)


class Warehouse:
    """A directory of output tables and the database in which they are registered."""

    def __init__(self, spark: SparkSession, root_dir: str, database: str | None = None):
        self.spark = spark
        self.location = Location(spark, root_dir)
        self.database = database or spark.conf.get(DATABASE_SETTING, DEFAULT_DATABASE)

    @classmethod
    def for_job(cls, spark: SparkSession, output_dir: str | None) -> "Warehouse":
        """Return the warehouse at `output_dir`.

        If `output_dir` is None, the job is a trial run. It gets its own database and a new
        subdirectory of the shared checkpoint directory to isolate it from other jobs.
        """
        if output_dir is not None:
            return cls(spark, output_dir)
        name = f"trial_{uuid.uuid4().hex[:12]}"
        return cls(spark, get_scratch_folder(spark, name), database=name)

    def table(self, name: str, layout: Layout | None = None) -> StoredTable:
        """Return a handle to the named output table, which may not exist yet."""
        return StoredTable(self, name, layout or Layout())

    def folder_for_replaced(self) -> Location:
        """Return a unique, timestamped backup location for the files replaced by one write."""
        backup_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        return self.location / f"_replaced/{backup_id}"

    def catalog_table(self, name: str) -> CatalogTable:
        """Return the named catalog entry, creating the warehouse's database if needed."""
        create_database(self.database, self.location / "_database")
        return CatalogTable(self.spark, self.database, name)
