"""Utilities for reproducible model training."""

from pyspark.sql import DataFrame

_PARTITIONS = 4


def repartition_deterministically(summary: DataFrame) -> DataFrame:
    """Repartition and sort a bounded-size summary by all columns so that seeded training is reproducible."""
    return summary.repartition(_PARTITIONS, *summary.columns).sortWithinPartitions(
        *summary.columns
    )
