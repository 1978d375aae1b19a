"""Read input tables from a data directory using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from fleetlens.sources import csv_records, landed
from fleetlens.sources.folders import Location, escape_glob
from fleetlens.sources.schemas import SCHEMAS

FILES_PER_BATCH_SETTING = "spark.fleetlens.stream.filesPerBatch"
DEFAULT_FILES_PER_BATCH = "1000"

# Collector output subdirectories to read when an input table is missing, in order of preference.
_FALLBACK_READERS = {
    "metric_archive": {"metrics": landed.read_metrics},
    "price_list": {
        "current_prices": landed.read_price_files,
        "prices": landed.read_price_files,
    },
    "price_lines": {"price_downloads": csv_records.read_lines},
    "network_docs": {"network": landed.read_network_files},
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet`, which may be a file or a directory.

    If it is missing, fall back to the equivalent collector output in `data_dir`. This lets reports
    also run against an output directory or existing collector files.
    """
    root = Location(spark, data_dir)
    table = root / f"{name}.parquet"
    if not table.exists():
        for subdir, read_fallback in _FALLBACK_READERS.get(name, {}).items():
            if (root / subdir).exists():
                return read_fallback(spark, (root / subdir).path)
        if name == "region_names":
            return landed.get_builtin_regions(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(escape_glob(table.path))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, whole_backlog: bool = False
) -> DataFrame:
    """Read `<name>.parquet`, a file or a directory that receives new files, as a stream.

    With `whole_backlog`, one micro-batch reads all pending files unless a limit is configured.
    Use it for sinks that rewrite partitions, where splitting a backlog would repeat the rewrites.
    """
    default = None if whole_backlog else DEFAULT_FILES_PER_BATCH
    # By default, Spark ignores files more than a week older than the newest file.
    options = {"maxFileAge": "36500d"}
    if files_per_batch := spark.conf.get(FILES_PER_BATCH_SETTING, default):
        options["maxFilesPerTrigger"] = files_per_batch
    reader = spark.readStream.schema(SCHEMAS[name]).options(**options)
    # The file stream source rejects a plain path to a single file, but accepts a glob matching it.
    return reader.parquet(f"{escape_glob(data_dir)}/{{{name}.parquet}}")
