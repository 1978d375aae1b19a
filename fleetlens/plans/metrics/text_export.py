"""Export collector runs in the archive's all-string schema and dated layout for existing readers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, substring_index

from fleetlens.sources.landed import to_metric_archive, read_metric_files
from fleetlens.sources.layout import Layout, parse_partition_path
from fleetlens.sources.schemas import METRIC_COLUMNS
from fleetlens.sources.warehouse import Warehouse

_EXPORT_LAYOUT = Layout(["file_name"], options={"compression": "gzip"})


def to_text_rows(collected: DataFrame) -> DataFrame:
    """Convert a run's columns to non-null strings and add each row's file path."""
    string_columns = {
        name: coalesce(col(name).cast("string"), lit("nan")) for name in METRIC_COLUMNS
    }
    return (
        to_metric_archive(collected).drop("period_minutes").withColumns(string_columns)
    )


def export_run(
    warehouse: Warehouse, collected: DataFrame, run_folder: str
) -> DataFrame:
    """Write a run to its dated folder, with one file name per region, and read it back.

    Each file name is a directory of gzip Parquet part files, because a region may be too large for
    one task. The run is published in full or not at all, replacing any earlier export of it.
    """
    if warehouse.location.holds("metrics/statistic=*/run_date=*"):
        raise FileExistsError(
            f"metrics in {warehouse.location.path} holds typed runs, not text"
        )
    target = warehouse.location / run_folder
    text_rows = to_text_rows(collected)
    export_rows = text_rows.withColumn(
        "file_name", substring_index("file_path", "/", -1)
    ).drop("file_path")
    with target.staging() as staging_dir:
        _EXPORT_LAYOUT.writer(export_rows.hint("rebalance", "file_name")).save(
            staging_dir.path
        )
        for partition_dir in staging_dir.glob("file_name=*"):
            (staging_dir / partition_dir).move_to(
                staging_dir / parse_partition_path(partition_dir)["file_name"]
            )
        if target.exists():
            target.move_to(warehouse.folder_for_replaced() / run_folder)
        staging_dir.move_to(target)
    return read_metric_files(warehouse.spark, target.path).select(*text_rows.columns)
