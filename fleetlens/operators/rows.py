"""Top-N selection and row replication."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, explode, least, lit, sequence

from fleetlens.functions import ColumnOrName
from fleetlens.operators.partitioning import repartition_fixed

COPIES_PER_CHUNK = 100_000


def top_per_key(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows per key, with a 1-based row number in `rank_col`.

    Spark pushes the `row_number` limit into each map task before the shuffle, so a hot key
    shuffles at most `limit` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[ColumnOrName], *order_by: ColumnOrName
) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row in sort order with all its columns."""
    return top_per_key(df, keys, order_by, 1, "_position").drop("_position")


def repeat_rows(
    df: DataFrame, count_col: str, chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row `count_col` times, distributing the copies across tasks in chunks."""
    chunks = (
        df.filter(col(count_col) > 0)
        .withColumn("_left", explode(sequence(col(count_col), lit(1), lit(-chunk))))
        .drop(count_col)
    )
    copies = array_repeat(lit(True), least("_left", lit(chunk)).cast("int"))
    return (
        repartition_fixed(chunks, chunks.columns)
        .withColumn("_left", explode(copies))
        .drop("_left")
    )
