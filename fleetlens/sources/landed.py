"""Read raw collector files and tables and conform them to the input table schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    lit,
    regexp_extract,
    replace,
    url_decode,
    when,
)
from pyspark.sql.types import StructField, StructType

from fleetlens.functions.clock import time_text
from fleetlens.functions.run_paths import run_path
from fleetlens.sources.catalog import quote_name
from fleetlens.sources.folders import Location, escape_glob
from fleetlens.sources.schemas import (
    METRIC_COLUMNS,
    NETWORK_DOCUMENT_SCHEMA,
    PRICE_FILE_COLUMN_NAMES,
    REGION_CODES,
    SCHEMAS,
    STORED_METRICS_SCHEMA,
)


def read_metric_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read string-typed collector files as metric_archive rows.

    A collector file may be a single Parquet file or a directory of part files, and may name its
    period column `timestamp`. Missing columns are null.
    """
    schema = StructType.fromDDL(SCHEMAS["metric_archive"])
    raw_df = spark.read.schema(
        SCHEMAS["metric_archive"] + ", timestamp string"
    ).parquet(escape_glob(folder), recursiveFileLookup=True)
    # Spark reports the path as a URI, where brackets are percent-encoded but "+" is literal.
    path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    return raw_df.withColumns(
        {
            "file_path": regexp_extract(
                path, r"/(metrics/[^/]+/[0-9/]{11}[^/]+\.parquet)", 1
            ),
            "period_time": coalesce("period_time", "timestamp"),
        }
    ).select(*schema.names)


def to_metric_archive(metrics_df: DataFrame) -> DataFrame:
    """Convert typed collector runs to metric_archive rows, keeping numeric metrics and `period_minutes`."""
    period_time = time_text("period_time")
    launch_time = time_text("instancelaunchtime")
    return metrics_df.select(
        "instanceid",
        period_time.alias("period_time"),
        run_path("statistic", "run_date", "region", "from_date", "to_date").alias(
            "file_path"
        ),
        period_time.alias("humanreadabletimestamp"),
        "accountid",
        "az",
        "instancetype",
        "instancetags",
        when(col("ebsbacked"), "True").otherwise("false").alias("ebsbacked"),
        "volumeids",
        launch_time.alias("instancelaunchtime"),
        launch_time.alias("humanreadableinstancelaunchtime"),
        *METRIC_COLUMNS,
        "period_minutes",
    )


def read_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Read either typed collector runs or string-typed collector files as metric_archive rows."""
    if Location(spark, folder).holds("statistic=*/run_date=*"):
        return to_metric_archive(
            spark.read.schema(STORED_METRICS_SCHEMA).parquet(escape_glob(folder))
        )
    return read_metric_files(spark, folder)


def read_price_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read Parquet copies of price downloads as price_list rows, merging their schemas."""
    raw_df = spark.read.parquet(
        escape_glob(folder), mergeSchema=True, recursiveFileLookup=True
    )
    return to_price_list(raw_df)


def to_price_list(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Conform price records to the price_list schema, filling missing columns with null."""
    return raw_df.selectExpr(*keep, *price_list_expressions(raw_df.columns))


def price_list_expressions(columns: Sequence[str]) -> list[str]:
    """Return a SQL expression for each price_list column, given the available source columns."""
    available_cols = {name.lower() for name in columns}

    def build_cast_sql(field: StructField) -> str:
        candidates = [PRICE_FILE_COLUMN_NAMES.get(field.name), field.name]
        source = next(
            (quote_name(name) for name in candidates if name in available_cols), "NULL"
        )
        return f"try_cast({source} AS {field.dataType.simpleString()}) AS {field.name}"

    return list(map(build_cast_sql, StructType.fromDDL(SCHEMAS["price_list"])))


def read_network_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read throughput test results, one JSON line per file, as network_docs rows."""
    raw_df = spark.read.json(
        escape_glob(folder), NETWORK_DOCUMENT_SCHEMA, recursiveFileLookup=True
    )
    return to_network_docs(raw_df)


def to_network_docs(raw_df: DataFrame) -> DataFrame:
    """Convert a file scan of landed tests to network_docs rows. `doc_id` is the file path's hash."""
    return raw_df.selectExpr(
        "xxhash64(input_file_name()) AS doc_id",
        "region AS region_code",
        "instanceType AS instancetype",
        "struct(start.timestamp.timesecs, start.test_start.num_streams, start.test_start.duration)"
        " AS test_start",
        "intervals",
        "struct(end.sum_sent.bytes AS bytes_sent, end.sum_received.bytes AS bytes_received)"
        " AS test_end",
    ).to(StructType.fromDDL(SCHEMAS["network_docs"]))


def get_builtin_regions(spark: SparkSession) -> DataFrame:
    """Return the built-in location-to-region mapping as region_names rows."""
    region_map = create_map(
        *(lit(value) for pair in REGION_CODES.items() for value in pair)
    )
    return spark.range(1).select(
        explode(region_map).alias("location_name", "region_code")
    )
