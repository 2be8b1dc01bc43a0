"""Helpers for building columns and DataFrames from SQL expressions."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def named(**expressions: str) -> list[Column]:
    """Convert `name="expression"` arguments to aliased columns for `select`, `groupBy` or `agg`."""
    return [expr(f"{expression} AS {name}") for name, expression in expressions.items()]


def derive(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns. A new column may reference new columns defined earlier in the same call."""
    return df.withColumns(
        {name: expr(expression) for name, expression in expressions.items()}
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def struct(columns: Iterable[str]) -> str:
    """Combine columns into a struct, which compares field by field."""
    return f"struct({', '.join(columns)})"


def literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def is_in(expression: str, values: Iterable[str]) -> str:
    """Test for membership in a list of strings, which may be empty."""
    in_list = ", ".join(map(literal, values))
    return f"({expression} IN ({in_list}))" if in_list else "false"


def case_when(text: str, expressions: Mapping[str, str]) -> str:
    """Build a CASE that selects the expression keyed by the value of `text`, or null if no key matches."""
    cases = " ".join(
        f"WHEN {literal(value)} THEN {expression}"
        for value, expression in sorted(expressions.items())
    )
    return f"CASE {text} {cases} END"
