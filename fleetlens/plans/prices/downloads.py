"""Ingestion of downloaded price files: CSVs with a preamble and a schema that varies by file."""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    length,
    lit,
    lower,
    size,
    struct,
    transform,
    translate,
    when,
)
from pyspark.sql.types import StructType

from fleetlens.functions.clock import parse_date
from fleetlens.functions.numbers import (
    DECIMAL_PATTERN,
    decimal_number,
    parse_unsigned_int,
)
from fleetlens.operators.joins import broadcast_if_small
from fleetlens.sources.catalog import quote_name
from fleetlens.sources.csv_records import read_records
from fleetlens.sources.layout import LOSSLESS_CSV_OPTIONS, Layout
from fleetlens.sources.schemas import PRICE_FILE_COLUMN_NAMES, SCHEMAS
from fleetlens.sources.scratch import materialize
from fleetlens.sources.warehouse import Warehouse

PREAMBLE_RECORDS = 5
RECORD_KEY = ["file_id", "record_no"]

# The staging table is pipe-delimited, and fields are quoted only when necessary.
STAGING_LAYOUT = Layout(file_format="csv", options={**LOSSLESS_CSV_OPTIONS, "sep": "|"})

# Parsers for the non-string columns.
_COLUMN_PARSERS = {
    "file_id": lambda name: col(name).cast("bigint"),
    "record_no": lambda name: col(name).cast("int"),
    "effectivedate": parse_date,
    "priceperunit": decimal_number,
    "vcpu": lambda name: parse_unsigned_int(name, "int"),
}

# Source columns that match a reserved name are escaped with an extra leading '_'.
_RESERVED_NAME_PATTERN = re.compile(
    f"_*(?:{'|'.join(['', 'fault', *RECORD_KEY, *PRICE_FILE_COLUMN_NAMES])})"
)


@dataclass(frozen=True)
class Downloads:
    """Price files split into `headers` (file_id, names) and data `records`.

    `headless` holds the lines of files with a missing or truncated header.
    """

    headers: DataFrame
    records: DataFrame
    headless: DataFrame

    @classmethod
    def from_lines(cls, lines: DataFrame) -> "Downloads":
        """Parse raw lines, lowercasing column names and replacing their spaces with '_'."""

        def normalize_name(field: Column) -> Column:
            return translate(lower(coalesce(field, lit(""))), " ", "_")

        headers, records, headerless_lines = read_records(lines, PREAMBLE_RECORDS)
        normalized_headers = headers.select(
            "file_id", transform("fields", normalize_name).alias("names")
        )
        return cls(materialize(normalized_headers), records, headerless_lines)

    def column_names(self) -> list[str]:
        """Return the distinct column names across files, sorted by earliest position, then name."""
        names = self.headers.selectExpr("posexplode(names) AS (position, name)")
        min_positions = (
            names.groupBy("name").agg(F.min("position").alias("position")).collect()
        )
        return [
            row.name
            for row in sorted(min_positions, key=lambda row: (row.position, row.name))
        ]

    def texts(self, column_mapping: Mapping[str, str]) -> DataFrame:
        """Select string columns from every record; `column_mapping` maps output to source names.

        `fault` is null for a record that matches its header, and otherwise holds the reason and raw
        text. Column positions are resolved once per file, and columns missing from a file are null.
        """
        positions = transform(
            lit(list(column_mapping.values())).cast("array<string>"),
            lambda name: (array_position("names", name) - 1).cast("int"),
        )
        headers = self.headers.select(
            "file_id", size("names").alias("width"), positions.alias("positions")
        )
        reason = expr(
            "CASE WHEN fields IS NULL THEN 'cut_off' WHEN size(fields) < width THEN 'too_short'"
            " WHEN size(fields) > width THEN 'too_long' END"
        )
        parse_error = when(
            reason.isNotNull(), struct("line_no", "text", reason.alias("reason"))
        )
        values = (
            expr(f"get(fields, positions[{index}])").alias(name)
            for index, name in enumerate(column_mapping)
        )
        return self.records.join(broadcast_if_small(headers), "file_id").select(
            *RECORD_KEY, parse_error.alias("fault"), *values
        )

    def rates(self) -> DataFrame:
        """Return valid records that have a rate code, effective date and price, with all columns.

        The price_list columns come first and use that table's column names.
        """
        names = StructType.fromDDL(SCHEMAS["price_list"]).names
        column_mapping = {
            name: PRICE_FILE_COLUMN_NAMES.get(name, name) for name in names
        }
        extra_columns = [
            name for name in self.column_names() if name not in column_mapping.values()
        ]
        raw_records = self.texts(
            column_mapping | {_escape_column_name(name): name for name in extra_columns}
        )
        typed_records = _cast_columns(raw_records.filter("fault IS NULL").drop("fault"))
        return typed_records.dropna(
            subset=["ratecode", "effectivedate", "priceperunit"]
        )

    def describe_columns(self) -> DataFrame:
        """Profile each column: file count, position range, value statistics and inferred type."""

        def count_numbers(pattern: str) -> Column:
            # Skip the regex for values that start with a letter, as most do.
            return count_if((col("value") < "A") & col("value").rlike(pattern))

        headers = self.headers.selectExpr(
            "file_id",
            "size(names) AS width",
            "transform(array_distinct(names), name -> struct("
            "name AS column_name, int(array_position(names, name)) AS position)) AS columns",
        )
        header_stats = (
            headers.selectExpr("inline(columns)")
            .groupBy("column_name")
            .agg(
                count("*").alias("n_files"),
                F.min("position").alias("min_position"),
                F.max("position").alias("max_position"),
            )
        )
        value_stats = (
            self.records.join(broadcast_if_small(headers), "file_id")
            .filter("size(fields) = width")
            .selectExpr("fields", "inline(columns)")
            .selectExpr("column_name", "fields[position - 1] AS value")
            .groupBy("column_name")
            .agg(
                count("value").alias("n_values"),
                count_numbers(DECIMAL_PATTERN).alias("n_numbers"),
                count_numbers(r"^-?[0-9]{1,18}\z").alias("n_whole"),
                F.max(length("value")).alias("max_length"),
            )
        )
        return (
            header_stats.join(value_stats, "column_name", "left")
            .fillna(0, ["n_values", "n_numbers"])
            .selectExpr(
                *header_stats.columns,
                "n_values",
                "n_numbers",
                "max_length",
                "CASE n_values WHEN 0 THEN 'string' WHEN n_whole THEN 'bigint'"
                " WHEN n_numbers THEN 'double' ELSE 'string' END AS inferred_type",
            )
        )


def ingest_downloads(warehouse: Warehouse, downloads: Downloads) -> DataFrame:
    """Overwrite the staging, quarantine and typed price tables, and read back the typed table."""
    stage_downloads(warehouse, downloads)
    return convert_staged(warehouse)


def stage_downloads(warehouse: Warehouse, downloads: Downloads) -> None:
    """Write valid records to `temp_prices` as strings, with the union of all files' columns."""
    records = downloads.texts(
        {_escape_column_name(name): name for name in downloads.column_names()}
    )
    malformed = records.filter("fault IS NOT NULL").select(*RECORD_KEY, "fault.*")
    headerless_lines = downloads.headless.withColumn("reason", lit("no_header"))
    warehouse.table("temp_prices", STAGING_LAYOUT).write(
        records.filter("fault IS NULL").drop("fault")
    )
    quarantine = warehouse.table("quarantined_price_records")
    quarantine.write(malformed.unionByName(headerless_lines, allowMissingColumns=True))


def convert_staged(warehouse: Warehouse) -> DataFrame:
    """Convert `temp_prices` to the typed Parquet table `prices`, and read back the result."""
    prices = warehouse.table("prices")
    prices.write(_cast_columns(warehouse.table("temp_prices", STAGING_LAYOUT).read()))
    return prices.read()


def reconcile_conversion(warehouse: Warehouse) -> DataFrame:
    """Compare each downloaded column's non-null counts between `temp_prices` and `prices`."""
    staged = warehouse.table("temp_prices", STAGING_LAYOUT).read()
    converted = warehouse.table("prices").read()
    target_types = {
        name: dtype for name, dtype in converted.dtypes if name not in RECORD_KEY
    }

    def unpivot_values(df: DataFrame) -> DataFrame:
        # Adding zero normalizes -0.0 to 0.0, so equal numbers cast to the same string.
        values = [
            f"string({quote_name(name)}{' + 0D' if dtype == 'double' else ''})"
            for name, dtype in df.dtypes
            if name in target_types
        ]
        return df.selectExpr(
            f"posexplode(array({', '.join(values)})) AS (position, value)"
        )

    staged_stats = (
        unpivot_values(staged).groupBy("position").agg(count("value").alias("n_staged"))
    )
    converted_stats = (
        unpivot_values(converted)
        .groupBy("position")
        .agg(
            count("*").alias("n_rows"),
            count("value").alias("n_copied"),
            count_distinct("value").alias("n_distinct"),
            F.sum(length("value")).alias("total_length"),
        )
    )
    columns = warehouse.spark.createDataFrame(
        [
            (position, _unescape_column_name(name), target_types[name])
            for position, name in enumerate(target_types)
        ],
        "position int, column_name string, target_type string",
    )
    return (
        columns.join(staged_stats, "position", "left")
        .join(converted_stats, "position", "left")
        .fillna(0)
        .selectExpr(
            "column_name",
            "target_type",
            "n_rows",
            "n_staged",
            "n_copied",
            "n_staged - n_copied AS n_lost",
            "n_distinct",
            "if(target_type = 'string', total_length, NULL) AS total_length",
        )
    )


def _escape_column_name(name: str) -> str:
    return f"_{name}" if _RESERVED_NAME_PATTERN.fullmatch(name) else name


def _unescape_column_name(name: str) -> str:
    return name[1:] if _RESERVED_NAME_PATTERN.fullmatch(name) else name


def _cast_columns(df: DataFrame) -> DataFrame:
    return df.select(
        *(
            (
                _COLUMN_PARSERS[name](name).alias(name)
                if name in _COLUMN_PARSERS
                else quote_name(name)
            )
            for name in df.columns
        )
    )
