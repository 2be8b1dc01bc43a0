"""Location and spread estimates that are robust to price outliers and misbooked trades."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lotledger.functions.columns import named

# The bin width and clipping limit bound the size of each group's histogram regardless of its row count.
_STEP = 0.0005
_EXTENT = 50
# Interdecile range (p90 - p10) of the standard normal distribution.
_NORMAL_DECILE_RANGE = 2.563


def fit_profiles(
    observations: DataFrame, keys: Sequence[str], value_expr: str
) -> DataFrame:
    """Compute the count (`cases`), median (`centre`) and robust standard deviation (`spread`) per key.

    `value_expr` should be on a log scale. The result does not depend on row order or partitioning.
    """
    bin_expr = f"rint(greatest(-{_EXTENT}, least({_EXTENT}, {value_expr})) / {_STEP}D) * {_STEP}D"
    histogram = (
        observations.where(f"({value_expr}) IS NOT NULL")
        .groupBy(*keys, *named(cell=bin_expr))
        .count()
    )
    deciles = histogram.groupBy(*keys).agg(
        *named(
            cases="sum(count)", deciles="percentile(cell, array(0.1, 0.5, 0.9), count)"
        )
    )
    spread = f"greatest({_STEP}D, (deciles[2] - deciles[0]) / {_NORMAL_DECILE_RANGE})"
    return deciles.select(*keys, "cases", *named(centre="deciles[1]", spread=spread))
