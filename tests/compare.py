"""Load results and inputs as Python objects; compare rows ignoring order, with float tolerance."""

import io
import math
from collections import defaultdict
from collections.abc import Callable, Iterable
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame

from fleetlens.plain_sql import build_sql
from fleetlens.sources.schemas import SCHEMAS


def records(frame: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps normalized to UTC."""
    return [_normalize_timestamps(row) for row in frame.toArrow().to_pylist()]


def tuples(frame: DataFrame, *columns: Column | str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, optionally selecting only `columns`."""
    rows = records(frame.select(*columns) if columns else frame)
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def get_input_files(frame: DataFrame) -> list[Path]:
    """Return the sorted paths of the DataFrame's input files."""
    return sorted(Path(unquote(urlparse(uri).path)) for uri in frame.inputFiles())


def count_files_read(frame: DataFrame) -> int:
    """Count the files read by a collected DataFrame's first scan. Requires AQE to be disabled."""
    scan = frame._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numFiles").value()


def get_physical_plan(frame: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        frame.explain(mode)
    return buffer.getvalue()


def read_input_records(data_dir: str, table: str) -> list[dict]:
    """Read the rows of an input table without Spark."""
    return [
        _normalize_timestamps(row)
        for row in pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()
    ]


def run_reference_sql(data_dir: str, query_name: str) -> list[dict]:
    """Run the library's named SQL file in DuckDB over the tables in `data_dir`; return its rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table)
        result = connection.execute(build_sql(query_name))
        column_names = [column[0] for column in result.description]
        return [
            _normalize_timestamps(dict(zip(column_names, row)))
            for row in result.fetchall()
        ]


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    """Assert that columns, column order, rows and duplicate counts match, ignoring row order."""

    def sort_rows(rows: Iterable[dict]) -> list[dict]:
        return sorted(rows, key=lambda row: _sort_key(row.values()))

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)}, expected {list(expected_row)}"
        assert all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"\n{actual_row}, expected\n{expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(frame: DataFrame, data_dir: str, query_name: str) -> None:
    assert_same_rows(records(frame), run_reference_sql(data_dir, query_name))


def group_by_key(rows: Iterable, key: Callable) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def percentile(values: Iterable[float], percent: int) -> float:
    """Return the nearest-rank percentile: the value at rank ceil(percent * n / 100)."""
    sorted_values = sorted(values)
    return sorted_values[-(-percent * len(sorted_values) // 100) - 1]


def _normalize_timestamps(row: dict) -> dict:
    def to_utc(timestamp: datetime) -> datetime:
        return (
            timestamp.astimezone(UTC)
            if timestamp.tzinfo
            else timestamp.replace(tzinfo=UTC)
        )

    return {k: to_utc(v) if isinstance(v, datetime) else v for k, v in row.items()}


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted


def _sort_key(values: Iterable) -> list:
    return [
        (0,) if v is None else (1, round(v, 6) if isinstance(v, float) else v)
        for v in values
    ]
