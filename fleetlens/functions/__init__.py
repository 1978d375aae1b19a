"""Column expressions that use only built-in Spark functions and run in the JVM."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like `withColumn`, evaluating the expression only once per row.

    Spark inlines ordinary expressions into every downstream filter, but not generator outputs.
    """
    return df.withColumn(name, explode(array(expr)))
