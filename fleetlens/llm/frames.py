"""Helpers for adding columns to a DataFrame with an arbitrary schema."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.types import StructType

from fleetlens.functions import with_column_evaluated_once

TextFunction = Callable[[Iterator[pa.Array]], Iterator[dict]]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def sanitize_utf8(name: str) -> Column:
    """Cast a column to UTF-8 that Python can decode: nulls become empty, invalid bytes U+FFFD."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit(""))


def with_text_columns(
    df: DataFrame, text_column: str, compute: TextFunction, schema: str
) -> DataFrame:
    """Add the columns in `schema` using an Arrow UDF, replacing any with the same names.

    `compute` is called once per task. It receives the task's texts in batches and yields
    dictionaries of output columns in input order. Only the text column leaves the JVM.
    """
    return_type = StructType.fromDDL(schema)

    def compute_structs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in compute(batches):
            yield pa.record_batch(columns).select(return_type.names).to_struct_array()

    result_column = unique_column_name(df, "_result")
    computed = with_column_evaluated_once(
        df,
        result_column,
        arrow_udf(compute_structs, return_type)(sanitize_utf8(text_column)),
    )
    return computed.withColumns(
        {name: col(result_column)[name] for name in return_type.names}
    ).drop(result_column)
