"""Read and write bucketed tables, which avoid a shuffle when grouped or joined on their bucket keys."""

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lotledger.errors import InputError
from lotledger.functions.columns import literal
from lotledger.sources import filesystem

BUCKET_ROWS_SETTING = "spark.lotledger.bucketRows"
DEFAULT_BUCKET_ROWS = 4_000_000

_BUCKET_MARKER_PREFIX = "_BUCKETS_"


def compute_bucket_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of buckets for `row_count` rows, clamped between 1 and Spark's configured maximum."""
    target_buckets = math.ceil(
        row_count / int(spark.conf.get(BUCKET_ROWS_SETTING, str(DEFAULT_BUCKET_ROWS)))
    )
    return max(
        1,
        min(
            target_buckets,
            int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
        ),
    )


def write_bucket_count(spark: SparkSession, location: str, num_buckets: int) -> None:
    """Record the bucket count in a marker file alongside the data, so no catalog entry is needed."""
    filesystem.touch(spark, f"{location}/{_BUCKET_MARKER_PREFIX}{num_buckets}")


def read_bucket_count(spark: SparkSession, location: str) -> int | None:
    """Return the bucket count of the table at `location`, or None if it has no marker file."""
    markers = (
        name
        for name in filesystem.list_children(spark, location)
        if name.startswith(_BUCKET_MARKER_PREFIX)
    )
    return next(
        (int(name.removeprefix(_BUCKET_MARKER_PREFIX)) for name in markers), None
    )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only for catalog tables. The table is external, so dropping it preserves its files.
    """
    table_name = f"lotledger_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed(
    df: DataFrame, location: str, keys: Sequence[str], num_buckets: int
) -> None:
    """Write one Parquet file per bucket, sorted by `keys`. An empty table keeps its schema but has no buckets."""
    spark = df.sparkSession
    writer = (
        df.repartition(num_buckets, *keys)
        .write.bucketBy(num_buckets, *keys)
        .sortBy(*keys)
    )
    with _temporary_table_name(spark) as table_name:
        writer.saveAsTable(
            table_name, format="parquet", path=filesystem.qualify_path(spark, location)
        )
    if not any(
        name.endswith(".parquet") for name in filesystem.list_children(spark, location)
    ):
        df.limit(0).write.parquet(location, mode="append")
        num_buckets = 0
    write_bucket_count(spark, location, num_buckets)


def read_bucketed(spark: SparkSession, location: str, keys: Sequence[str]) -> DataFrame:
    """Read a table written by `write_bucketed` with the same `keys`, in this or any other Spark application."""
    num_buckets = read_bucket_count(spark, location)
    if num_buckets is None:
        raise InputError(f"no bucketed table at {location}")
    df = spark.read.parquet(location)
    if not num_buckets:
        return df
    schema_ddl = df.schema.toDDL()
    keys_sql = ", ".join(keys)
    with _temporary_table_name(spark) as table_name:
        spark.sql(f"""CREATE TABLE {table_name} ({schema_ddl}) USING parquet
            CLUSTERED BY ({keys_sql}) SORTED BY ({keys_sql}) INTO {num_buckets} BUCKETS
            LOCATION {literal(filesystem.qualify_path(spark, location))}""")
        return spark.table(table_name)
