"""Skew-tolerant joins for a left side that may have a hot key.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which is not the case for
a side just aggregated on the join key. Null-safe key comparison forces a separate shuffle for that side, so the skewed
partition is split. Spark still broadcasts the right side whenever its runtime size is small enough.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lotledger.functions.columns import named


def _join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    # Keys are ordered from general to specific. Reverse them, as sorting is fastest with a high-cardinality key first.
    aliases = {key: f"_other_{key}" for key in reversed(keys)}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    return rows.join(other.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join `lookup_df` on `keys` using null-safe equality. The added columns are null for unmatched rows."""
    return _join(rows, lookup_df, keys, "left")


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the rows whose join key occurs in `other`."""
    return _join(rows, other.select(*keys).distinct(), keys, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the rows whose join key does not occur in `other`."""
    return _join(rows, other.select(*keys).distinct(), keys, "left_anti")


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Add per-group aggregates to each row. Unlike a window, this does not force a whole group into one task."""
    return lookup_join(rows, rows.groupBy(*keys).agg(*named(**aggregates)), keys)
