"""Write a job's output tables and publish them atomically."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lotledger.distributed.threads import run_concurrently
from lotledger.errors import InputError
from lotledger.functions.columns import derive
from lotledger.sources.buckets import write_bucket_count, read_bucket_count
from lotledger.sources.filesystem import list_children, exists
from lotledger.sources.scratch import scratch_scope
from lotledger.sources.store import VersionStore

_YEAR, _BUCKET = "in_year", "account_bucket"


def _account_bucket(account_expr: str, num_buckets: int) -> str:
    return f"int(pmod(xxhash64({account_expr}), {num_buckets}))"


@dataclass(frozen=True)
class AccountPartitionedOutput:
    """An output table partitioned by `year` (an optional SQL expression) and account bucket, and sorted by account."""

    rows: DataFrame
    buckets: int
    year: str | None = None

    def write(self, location: str) -> None:
        """Write the rows as partitioned Parquet. A partition skewed by a very large account is split across tasks."""
        spark = self.rows.sparkSession
        partition_columns = ({_YEAR: self.year} if self.year else {}) | {
            _BUCKET: _account_bucket("account_id", self.buckets)
        }
        df = derive(self.rows, **partition_columns)
        # Skip the rebalance for a single bucket: each task writes only one file per year, whichever rows it holds.
        rebalanced = (
            df.hint("rebalance", *partition_columns) if self.buckets > 1 else df
        )
        rebalanced.sortWithinPartitions(*partition_columns, "account_id").write.parquet(
            location, partitionBy=list(partition_columns)
        )
        if not any("=" in name for name in list_children(spark, location)):
            self.rows.limit(0).write.parquet(
                "/".join([location, *(f"{column}=0" for column in partition_columns)])
            )
        write_bucket_count(spark, location, self.buckets)


class Outputs:
    """The named Parquet tables produced by one job run."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.spark = spark
        self._schemas: dict[str, StructType] = {}

    @classmethod
    def current(cls, spark: SparkSession, location: str) -> "Outputs":
        """Return the outputs of the latest completed run at `location`."""
        return cls(spark, VersionStore(spark, location).current())

    def __contains__(self, name: str) -> bool:
        return exists(self.spark, f"{self.folder}/{name}")

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(name).drop(_YEAR, _BUCKET)

    def of_account(
        self, name: str, account_id: int, year: int | None = None
    ) -> DataFrame:
        """Return one account's rows, optionally for one year. Uses partition pruning on an `AccountPartitionedOutput`."""
        df = self._read(name).where(f"account_id = {account_id}")
        if num_buckets := read_bucket_count(self.spark, f"{self.folder}/{name}"):
            df = df.where(
                f"{_BUCKET} = {_account_bucket(f'{account_id}L', num_buckets)}"
            )
        if year is not None:
            if _YEAR not in df.columns:
                raise InputError(f"{name} is not kept by year")
            df = df.where(f"{_YEAR} = {year}")
        return df.drop(_YEAR, _BUCKET)

    def save(self, **tables: DataFrame | AccountPartitionedOutput) -> None:
        """Write the tables concurrently, using each keyword as the table name."""
        run_concurrently(
            self.spark,
            *(partial(self._write, name, table) for name, table in tables.items()),
        )

    def _write(self, name: str, table: DataFrame | AccountPartitionedOutput) -> None:
        df, write = (
            (table.rows, table.write)
            if isinstance(table, AccountPartitionedOutput)
            else (table, table.write.parquet)
        )
        write(f"{self.folder}/{name}")
        self._schemas[name] = df.schema

    def _read(self, name: str) -> DataFrame:
        reader = (
            self.spark.read.schema(self._schemas[name])
            if name in self._schemas
            else self.spark.read
        )
        return reader.parquet(f"{self.folder}/{name}")


@contextmanager
def new_run(spark: SparkSession, location: str) -> Iterator[Outputs]:
    """Yield the outputs of a new run and publish them atomically on success. Nothing is published if the block fails."""
    with VersionStore(spark, location).publish() as folder, scratch_scope(spark):
        yield Outputs(spark, folder)
