"""Build and parse collector file paths, which encode a run's statistic, date, region and lookback.

Format: 'metrics/<statistic>/<yyyy>/<MM>/<dd>/<region>-[<from date>]-[<to date>].parquet'.
For a given statistic, paths sort in run date order.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    left,
    length,
    lit,
    replace,
    right,
    split_part,
    substring,
    substring_index,
    translate,
    when,
)

from fleetlens.functions import ColumnOrName, to_column
from fleetlens.functions.clock import date_pattern


def run_folder(statistic: str, run_date: date) -> str:
    """Return the path prefix shared by all files in a run."""
    return f"metrics/{statistic}/{run_date.isoformat().replace('-', '/')}/"


def run_path(
    statistic: ColumnOrName,
    run_date: ColumnOrName,
    region: ColumnOrName,
    from_date: ColumnOrName,
    to_date: ColumnOrName,
) -> Column:
    """Build the file path for a run and region."""
    date_path = translate(to_column(run_date).cast("string"), "-", "/")
    lookback = concat_ws(
        "]-[", to_column(from_date).cast("string"), to_column(to_date).cast("string")
    )
    file_name = concat(region, lit("-["), lookback, lit("].parquet"))
    return concat_ws("/", lit("metrics"), statistic, date_path, file_name)


def is_run_path(path: ColumnOrName) -> Column:
    """Check that the path matches the expected format and contains valid dates."""
    lookback_pattern = rf"-\[{date_pattern()}\]" * 2
    return to_column(path).rlike(
        rf"^metrics/[^/]+/{date_pattern('/')}/[^/]*?{lookback_pattern}\.parquet\z"
    )


def parse_run_path(path: ColumnOrName) -> dict[str, Column]:
    """Parse a run path into its five named fields. All are null if the path is invalid."""

    def extract_lookback_date(offset_from_end: int) -> Column:
        return substring(path, -offset_from_end, 10).try_cast("date")

    directory = substring_index(path, "/", 5)
    file_name = substring_index(path, "/", -1)
    suffix_length = len("-[yyyy-MM-dd]-[yyyy-MM-dd].parquet")
    fields = {
        "statistic": split_part(path, lit("/"), lit(2)),
        "run_date": replace(right(directory, lit(10)), lit("/"), lit("-")).try_cast(
            "date"
        ),
        "file_region": left(file_name, length(file_name) - suffix_length),
        "from_date": extract_lookback_date(len("yyyy-MM-dd]-[yyyy-MM-dd].parquet")),
        "to_date": extract_lookback_date(len("yyyy-MM-dd].parquet")),
    }
    is_valid = is_run_path(path)
    return {name: when(is_valid, field) for name, field in fields.items()}
