"""Reference DuckDB SQL queries that the tests use to validate job output.

Each file in a `sql/` directory contains one SELECT and is named after its result. Queries can
reference other files by name as if they were tables.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}
_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def has_sql(name: str) -> bool:
    """Return whether a SQL file with this name exists."""
    return name in _SQL_FILES


def build_sql(name: str) -> str:
    """Build a single query over the input tables, inlining referenced SQL files as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        query = _SQL_FILES[cte_name].read_text()
        for table in _TABLE_NAME_PATTERN.findall(query):
            if has_sql(table) and table not in ctes:
                add_cte(table)
        ctes[cte_name] = query

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{query})" for cte_name, query in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
