"""Strict numeric parsing and arithmetic that return null instead of raising an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, expr, lit, nanvl, when

from fleetlens.functions import ColumnOrName, to_column

# Stricter than Spark's cast, which also accepts 'nan', 'inf', '1d' and hexadecimal.
DECIMAL_PATTERN = r"^ *[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)? *\z"


def is_finite(value: ColumnOrName) -> Column:
    """Check that the value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), to_column(value))


def decimal_number(text: ColumnOrName) -> Column:
    """Parse a string such as '12.5' or '1e-05' as a double; null if invalid or not finite."""
    text = to_column(text)
    number = when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    # Modulo infinity preserves finite values and maps overflow to NaN. `finite` would parse twice.
    return nanvl(number % math.inf, lit(None))


def parse_unsigned_int(
    text: ColumnOrName, data_type: str, max_digits: int | None = None
) -> Column:
    """Parse a string of ASCII digits, returning null on invalid input or overflow."""
    text = to_column(text)
    return when(
        text.rlike(rf"^[0-9]{{1,{max_digits or ''}}}\z"), text.try_cast(data_type)
    )


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning null unless the denominator is positive."""
    denominator = to_column(denominator)
    return when(denominator > 0, to_column(numerator) / denominator)


def array_sum(values: ColumnOrName) -> Column:
    """Sum an array of doubles, which must not contain nulls. An empty array sums to 0."""
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def nearest_rank_percentile(col_name: str, percent: int) -> Column:
    """Aggregate to the value at rank ceil(percent * n / 100) of the column's n non-null values.

    Each group's distinct values are held in memory, so use this only for time-bounded groups, such
    as one machine's half-hour intervals. Use `operators.percentiles` for unbounded groups.
    """
    # The epsilon stops floating-point error (e.g. 0.07 * 100) from rounding up to the next rank.
    return expr(
        f"percentile_disc({percent / 100 - 1e-12!r}D) WITHIN GROUP (ORDER BY `{col_name}`)"
    )
