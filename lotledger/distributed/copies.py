"""Skew-tolerant deduplication for data in which a row may have many exact duplicates."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()


def deduplicate(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Remove duplicate rows. Nested columns are not supported.

    If given, `keys` must uniquely identify a distinct row; a stream then stores only those columns in its state.

    Spark partially deduplicates before the shuffle in batch queries but not in streaming ones, so streams are first
    deduplicated per Arrow batch to avoid sending every duplicate to one task.
    """
    if not df.isStreaming:
        return df.distinct()
    return df.mapInArrow(_deduplicate_batches, df.schema).dropDuplicates(
        list(keys or df.columns)
    )
