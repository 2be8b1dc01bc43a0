"""Stateful sweeps over ordered groups, for state that cannot be precomputed.

Groups are processed in parallel, and those of normal size all finish in a single pass. A large group is first split
wherever the sweep does not depend on earlier rows, and the resulting segments also run in parallel. Only a segment
that is still large is processed in sequential rounds. Each round streams a fixed number of blocks through one task and
checkpoints the results and the state, so losing an executor costs one round. State that keeps most of its data in a
`SpillingPriorityQueue` stays the size of a block regardless of segment length.
"""

import decimal
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotledger.distributed.batches import align_to_schema, stream_groups
from lotledger.distributed.blocks import BLOCK, block_rows, broadcast_if_small
from lotledger.distributed.joins import lookup_join
from lotledger.distributed.ordered import DECIMAL_DIGITS, OrderedGroups, Rows, Sum
from lotledger.distributed.queues import snapshot
from lotledger.functions.columns import derive, union_by_name
from lotledger.sources import filesystem
from lotledger.sources.scratch import materialize, new_scratch_location

BLOCKS_PER_TURN_SETTING = "spark.lotledger.blocksPerTurn"
DEFAULT_BLOCKS_PER_TURN = 16

# Takes sorted blocks, their row ranges and each block's initial state (None at the start of a segment). Returns
# their results and updates the list in place with each block's final state. States must be picklable.
Sweep = Callable[[pa.RecordBatch, list[range], list[Any]], pa.RecordBatch]

# Adds the column `fresh`, which is true where the sweep can reset its state without changing the results.
MarkFresh = Callable[[OrderedGroups], OrderedGroups]

_STATE_PIECE_BYTES = 1 << 20
_NO_STATE = f"X'{cloudpickle.dumps(None).hex()}'"


def blocks_per_turn(spark: SparkSession) -> int:
    """Return the number of blocks per checkpoint. Higher values mean fewer jobs but more recomputation on failure."""
    return max(
        1, int(spark.conf.get(BLOCKS_PER_TURN_SETTING, str(DEFAULT_BLOCKS_PER_TURN)))
    )


@dataclass(frozen=True)
class _SweepTask:
    """Runs one round on a partition. Each group arrives as numbered state chunks, then its next rows in order."""

    sweep: Sweep
    keys: Sequence[str]
    schema: pa.Schema
    runs_folder: str
    block_size: int

    def take(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each group's results followed by its updated state. A group with no remaining rows yields nothing."""
        for group in stream_groups(batches, "_first", self.block_size):
            for batch in self._continue(group):
                yield align_to_schema(batch, self.schema)

    def _continue(self, group: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state_chunks = []
        states = []
        rows_since_snapshot = 0
        for batch in group:
            chunks = batch["_state"].drop_null().to_pylist()
            state_chunks += chunks
            if len(chunks) == len(batch):
                continue
            rows = batch.slice(len(chunks))
            states = states or [cloudpickle.loads(b"".join(state_chunks))]
            if rows_since_snapshot + len(rows) > self.block_size:
                # Queues created since the last snapshot do not start spilling until the next one.
                self._snapshot(states[0])
                rows_since_snapshot = 0
            with decimal.localcontext(prec=DECIMAL_DIGITS):
                results = self.sweep(rows, [range(len(rows))], states)
            rows_since_snapshot += len(rows)
            yield results
        if states:
            yield self._hand_over(states[0], rows.select(self.keys))

    def _snapshot(self, state: Any) -> bytes:
        return snapshot(state, self.runs_folder, self.block_size // 2)

    def _hand_over(self, state: Any, keys: pa.RecordBatch) -> pa.RecordBatch:
        serialized = self._snapshot(state)
        chunks = [
            serialized[start : start + _STATE_PIECE_BYTES]
            for start in range(0, len(serialized), _STATE_PIECE_BYTES)
        ]
        group_keys = keys.take([0] * len(chunks)).to_struct_array()
        return pa.record_batch(
            {"_group": group_keys, "_piece": range(len(chunks)), "_state": chunks}
        )


def _in_turns(groups: OrderedGroups, sweep: Sweep, schema: StructType) -> DataFrame:
    """Sweep large groups in rounds, checkpointed under one directory. Each round takes every group's next blocks."""
    spark = groups.large.sparkSession
    keys = groups.keys
    order = groups.order
    scratch_dir = new_scratch_location(spark, "relay")
    blocks = OrderedGroups(groups.large.select(*keys, BLOCK).distinct(), keys, [BLOCK])
    numbered = blocks.scan(_turn=Sum("1", Rows.BEFORE)).derive(
        _turn=f"_turn div {blocks_per_turn(spark)}"
    )
    schedule = materialize(numbered.rows)
    scheduled_df = lookup_join(
        groups.large, broadcast_if_small(schedule, groups.blocks), [*keys, BLOCK]
    )
    scheduled_df = materialize(
        scheduled_df.drop(BLOCK).hint("rebalance", "_turn"), partition_by="_turn"
    )
    group_keys = schedule.selectExpr(f"struct({', '.join(keys)}) AS _group").distinct()
    state_df = derive(group_keys, _piece="0L", _state=_NO_STATE)
    checkpoint_schema = StructType([*schema, *state_df.schema.toNullable()])
    reader = spark.read.schema(checkpoint_schema).option("recursiveFileLookup", "true")
    task = _SweepTask(
        sweep,
        keys,
        to_arrow_schema(checkpoint_schema),
        filesystem.uri(spark, f"{scratch_dir}/runs"),
        block_rows(spark),
    )
    for round_id in range(schedule.selectExpr("max(_turn) + 1").first()[0]):
        input_df = union_by_name(
            scheduled_df.where(f"_turn = {round_id}").drop("_turn"),
            state_df.select("_group.*", "_piece", "_state"),
        )
        input_df = derive(input_df, _first="_piece <=> 0", _is_row="_piece IS NULL")
        sorted_df = input_df.repartition(*keys).sortWithinPartitions(
            *keys, "_is_row", "_piece", *order
        )
        sorted_df.mapInArrow(task.take, checkpoint_schema).write.parquet(
            f"{scratch_dir}/turns/{round_id}"
        )
        state_df = reader.parquet(f"{scratch_dir}/turns/{round_id}").where(
            "_piece IS NOT NULL"
        )
    return (
        reader.parquet(f"{scratch_dir}/turns")
        .where("_piece IS NULL")
        .select(*schema.names)
    )


def relay(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sweep: Sweep,
    schema: StructType,
    mark_resets: MarkFresh | None = None,
) -> DataFrame:
    """Apply `sweep` to each group's rows in order. Results do not depend on whether or where a group is split."""
    groups = OrderedGroups.of(rows, keys, order, spread=mark_resets is not None)
    schema = schema.toNullable()
    small_groups = OrderedGroups(groups.small, keys, order)
    results = small_groups.map_blocks(
        lambda batch, blocks: sweep(batch, blocks, [None] * len(blocks)), schema
    )
    if not groups.is_cut:
        return results
    if mark_resets is None:
        return results.union(_in_turns(groups, sweep, schema))
    numbered = (
        mark_resets(replace(groups, small=groups.small.limit(0)))
        .scan(_stretch=Sum("int(fresh)"))
        .rows
    )
    segments = materialize(
        numbered.select(*rows.columns, "_stretch"), group_by=[*keys, "_stretch"]
    )
    return results.union(relay(segments, [*keys, "_stretch"], order, sweep, schema))
