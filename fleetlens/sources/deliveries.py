"""Incremental ingestion: detect unprocessed input files by path, size and modification time."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct, unix_micros

from fleetlens.operators.joins import broadcast_if_small, null_safe_join
from fleetlens.sources.folders import escape_glob
from fleetlens.sources.layout import unsorted_writes
from fleetlens.sources.scratch import materialize
from fleetlens.sources.warehouse import StoredTable

_FILE_METADATA_EXPR = (
    "struct(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"
)


def iter_pending_deliveries(
    table: StoredTable, source_df: DataFrame
) -> Iterator[tuple[str, DataFrame]]:
    """Yield the name and rows of each delivery that the table has not yet ingested.

    A delivery is the batch of new or modified source files found by one run. Its manifest is
    written before it is yielded, and it is marked complete when the caller requests the next one.
    An interrupted delivery is therefore replayed with the same name and files. Older files are
    pruned when reading its rows. A delivery covering all files yields `source_df` itself.
    """
    spark = source_df.sparkSession
    manifest_dir = table.progress / "deliveries"
    files_df = materialize(_get_nonempty_files(source_df))

    def read_manifests(*names: str) -> DataFrame:
        paths = (escape_glob((manifest_dir / name).path) for name in names)
        return spark.read.schema(files_df.schema).parquet(*paths)

    delivery_names = manifest_dir.glob("delivery-*")
    new_files_df = files_df.join(read_manifests(*delivery_names), "file", "anti")
    if not new_files_df.isEmpty():
        delivery_names.append(f"delivery-{len(delivery_names) + 1:09d}")
        (manifest_dir / delivery_names[-1]).write_once(
            new_files_df.write.format("parquet")
        )
    for name in delivery_names:
        if table.has_finished(f"{name}-taken"):
            continue
        pending_files_df = materialize(
            files_df.join(read_manifests(name), "file", "semi")
        )
        min_mtime = pending_files_df.agg(
            F.min(unix_micros("file.file_modification_time"))
        ).first()[0]
        if min_mtime is None:
            continue
        if pending_files_df.count() == files_df.count():
            yield name, source_df
        else:
            recent_df = source_df.filter(
                unix_micros("_metadata.file_modification_time") >= min_mtime
            )
            candidates_df = recent_df.withColumn("file", expr(_FILE_METADATA_EXPR))
            yield name, candidates_df.join(
                broadcast_if_small(pending_files_df), "file", "semi"
            ).drop("file")
        table.mark_finished(f"{name}-taken")


def copy_new_partitions(
    table: StoredTable,
    source_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Maintain a transformed copy of the source by writing the partitions affected by new files.

    Each row is written by the task that reads it, so the copy needs no shuffle.
    """
    partition_cols = table.layout.partition_by
    for _, delivery_df in iter_pending_deliveries(table, source_df):
        output_df = transform(source_df)
        if partition_cols and delivery_df is not source_df:
            affected_partitions_df = materialize(
                transform(delivery_df).select(*partition_cols).distinct()
            )
            output_df = null_safe_join(
                output_df, broadcast_if_small(affected_partitions_df), partition_cols
            )
        with unsorted_writes(source_df.sparkSession):
            table.write(output_df, replacing=None)
    if not table.exists():
        table.write(transform(source_df).limit(0), replacing=None)


def _get_nonempty_files(source_df: DataFrame) -> DataFrame:
    """Return each distinct source `file`. Deduplicating flat columns is much faster than a struct."""
    metadata_df = (
        source_df.select(expr(_FILE_METADATA_EXPR).alias("file"))
        .select("file.*")
        .distinct()
    )
    return metadata_df.select(struct("*").alias("file"))
