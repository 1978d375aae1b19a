"""Strict JSON parsing with Spark's variant type, which distinguishes the number 5 from "5"."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from fleetlens.functions import with_column_evaluated_once
from fleetlens.functions.numbers import finite


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Configure the session to accept duplicate JSON keys, keeping the last value.

    Such documents otherwise fail to parse. Spark only exposes this setting at the session level.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def with_json_object(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Parse `input_col` into the variant `output_col`; null unless it is exactly one JSON object.

    Spark also rejects nesting deeper than 1,000 levels. See also `allow_duplicate_json_keys`.
    """
    # Spark stops parsing after the first value. Wrapping the input as '[text, hash of text]'
    # detects trailing content, because the hash is then no longer the second element.
    sentinel = xxhash64(input_col)
    wrapped_json = concat(
        lit("["), input_col, lit(","), sentinel.cast("string"), lit("]")
    )
    is_single_value = try_variant_get(output_col, "$[1]", "bigint") == sentinel
    is_object = col(input_col).rlike(r"^\s*\{")
    return with_column_evaluated_once(
        df, output_col, try_parse_json(wrapped_json)
    ).withColumn(
        output_col,
        when(
            is_single_value & is_object, try_variant_get(output_col, "$[0]", "variant")
        ),
    )


def is_json_container(value: Column) -> Column:
    """Check whether a JSON value is an object or an array."""
    as_array = value.try_cast("array<variant>")
    as_object = value.try_cast("map<string, variant>")
    return as_array.isNotNull() | as_object.isNotNull()


def json_string(value: Column) -> Column:
    """Extract a JSON string, returning null for any other JSON type."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_number(value: Column) -> Column:
    """Extract a JSON number as a finite double, returning null for any other value."""
    is_number = schema_of_variant(value).rlike("^(?:BIGINT|DECIMAL|DOUBLE)")
    return when(is_number, finite(value.try_cast("double")))
