"""Run streaming queries that write to persisted tables.

These streams have no watermark, because late entries must still update the books. State is therefore stored in RocksDB
rather than on the heap. Each micro-batch emits the latest value of every updated key, and merging those values is
idempotent, so replaying a micro-batch after a restart neither loses nor duplicates rows.
"""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lotledger.sources.scratch import scratch_scope
from lotledger.sources.store import VersionedTable

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamingTable:
    """A running streaming query and its target table."""

    query: StreamingQuery
    table: VersionedTable

    def finish(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.table.read()


@contextmanager
def _apply_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for any unset state store configs. A query copies them when it starts."""
    defaults = dict(_STATE_SETTINGS)
    if spark.sparkContext.master.startswith("local"):
        # Every shuffle partition opens a state store, and Spark's default partition count is sized for a cluster.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _query_start_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def start(
    changes: DataFrame,
    process_batch: Callable[[DataFrame], None],
    output: str,
    every: str | None,
) -> StreamingQuery:
    """Start an update-mode query that calls `process_batch` per micro-batch and checkpoints to `<output>/checkpoint`.

    `every` is the trigger interval, such as "1 minute". Without it, the query processes all available data and stops.
    """
    spark = changes.sparkSession

    def run_batch(batch: DataFrame, _: int) -> None:
        with scratch_scope(spark):
            process_batch(batch)

    writer = changes.writeStream.outputMode("update").foreachBatch(run_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _apply_state_settings(spark):
        return writer.option("checkpointLocation", f"{output}/checkpoint").start()


def start_upsert_stream(
    changes: DataFrame,
    keys: Sequence[str],
    output: str,
    table_name: str,
    every: str | None,
) -> StreamingTable:
    """Start a query that upserts a streaming aggregation into the table at `<output>/<table_name>`."""
    table = VersionedTable(
        changes.sparkSession, f"{output}/{table_name}", keys, changes.schema
    )
    return StreamingTable(start(changes, table.merge, output, every), table)
