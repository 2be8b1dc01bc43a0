"""Expected query results, implemented independently in DuckDB SQL.

Each file in `sql/` is a single SELECT over the input tables, where `${name}` references the result of another file.
"""

import functools
import re
from importlib import resources


@functools.cache
def _load_sql_statements() -> dict[str, str]:
    files = (resources.files(__package__) / "sql").iterdir()
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8").strip()
        for file in files
    }


def names() -> list[str]:
    """Return the sorted names of the reference SQL queries."""
    return sorted(_load_sql_statements())


def sql(name: str) -> str:
    """Return the SQL for `name` with its placeholders recursively expanded into subqueries."""
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"(\n{sql(match[1])}\n)",
        _load_sql_statements()[name],
    )
