"""Range partitioning of large groups into contiguous blocks of roughly equal size.

Block boundaries are sort key values chosen from a sample. Sampling only affects load balancing: every row is processed,
and any choice of boundaries gives the same result. A sample too large for one task is partitioned recursively.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from lotledger.distributed.joins import lookup_join
from lotledger.functions.columns import derive, named, struct
from lotledger.sources.scratch import materialize
from lotledger.sources.sizes import size_bounds

BLOCK = "_block"
BLOCK_ROWS_SETTING = "spark.lotledger.blockRows"
DEFAULT_BLOCK_ROWS = 250_000

# Tables with one row per block are broadcast up to this row count; larger ones use a shuffle join.
MAX_BROADCAST_ROWS = 200_000

_SAMPLES_PER_TASK = 1_000_000
_SAMPLES_PER_BLOCK = 32
_MIN_SAMPLES_PER_BLOCK = 3
_BLOCKS_PER_CORE = 4
_SEARCH_FAN_OUT = 16


def block_rows(spark: SparkSession) -> int:
    """Return the target block size: the number of rows of one group that a single task should process."""
    return max(2, int(spark.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS))))


def broadcast_if_small(table: DataFrame, row_count_upper_bound: int) -> DataFrame:
    """Add a broadcast hint if the upper bound on the table's row count is within the broadcast threshold."""
    return broadcast(table) if row_count_upper_bound <= MAX_BROADCAST_ROWS else table


def _bisect_boundaries_expr(low: int, high: int) -> str:
    """Build a SQL binary search that counts the sorted boundaries in `_cuts` at or before `_position`."""
    mid = (low + high) // 2
    if mid == low:
        return str(low)
    return f"if(get(_cuts, {mid - 1}) <= _position, {_bisect_boundaries_expr(mid, high)}, {_bisect_boundaries_expr(low, mid)})"


@dataclass(frozen=True)
class Cuts:
    """Block boundaries for large groups. `table` holds the starting sort key and index of each block."""

    table: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    groups: int
    blocks: int
    most_blocks: int

    @classmethod
    def find(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        spread: bool = True,
        size: int | None = None,
    ) -> "Cuts | None":
        """Compute block boundaries, or return None if every group fits in `size` rows (default: `block_rows`).

        Size statistics collected at write time, if available, replace the scan that estimates group sizes.
        With `spread`, blocks are made smaller when the large groups would otherwise leave cores idle.
        """
        spark = rows.sparkSession
        size = size or block_rows(spark)
        samples_per_block = min(size, _SAMPLES_PER_BLOCK)
        sample = rows.sample(samples_per_block / size, seed=0).select(
            *keys, *named(_cut=struct(order))
        )
        if (bounds := size_bounds(rows, keys)) is None:
            large_groups = (
                sample.groupBy(*keys).count().where(f"count > {samples_per_block}")
            )
            total_samples, max_group_samples = large_groups.selectExpr(
                "sum(count)", "max(count)"
            ).first()
        else:
            expected_samples = bounds[bounds > size] * samples_per_block // size
            total_samples = int(expected_samples.sum())
            max_group_samples = int(expected_samples.max(initial=0))
        if not total_samples:
            return None
        target_blocks = (
            _BLOCKS_PER_CORE * spark.sparkContext.defaultParallelism if spread else 1
        )
        stride = min(
            samples_per_block,
            max(_MIN_SAMPLES_PER_BLOCK, total_samples // target_blocks),
        )
        group_window = task_window = f"PARTITION BY {', '.join(keys)}"
        if max_group_samples > _SAMPLES_PER_TASK:
            sample = materialize(sample)
            if coarse_boundaries := cls.find(
                sample, keys, ["_cut"], spread=False, size=_SAMPLES_PER_TASK
            ):
                sample = coarse_boundaries.place(sample)
                task_window = f"{group_window}, {BLOCK}"
        ranked_df = derive(
            sample,
            _rank=f"row_number() OVER ({task_window} ORDER BY _cut) - 1",
            _drawn=f"count(*) OVER ({task_window})",
        )
        boundaries_df = ranked_df.where(
            f"_drawn > {samples_per_block} AND _rank % {stride} = 0"
        )
        block_index_expr = (
            f"row_number() OVER ({group_window} ORDER BY _cut) - 1L AS _number"
        )
        table = materialize(boundaries_df.selectExpr(*keys, "_cut", block_index_expr))
        num_groups, num_blocks, max_group_blocks = table.selectExpr(
            "count_if(_number = 0)", "count(*)", "max(_number) + 1"
        ).first()
        return (
            cls(table, keys, order, num_groups, num_blocks, max_group_blocks)
            if num_groups
            else None
        )

    def separate(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the rows of small groups and the rows of large groups that need splitting into blocks."""
        large_keys = self.table.where("_number = 0").selectExpr(
            *self.keys, "true AS _large"
        )
        flagged_df = lookup_join(
            rows, broadcast_if_small(large_keys, self.groups), self.keys
        )
        return flagged_df.where("_large IS NULL").drop("_large"), flagged_df.where(
            "_large"
        ).drop("_large")

    def place(self, rows: DataFrame) -> DataFrame:
        """Assign each row its `BLOCK` index, using a search tree so it is compared with only a few boundaries."""
        spans = [1]
        while spans[0] * _SEARCH_FAN_OUT < self.most_blocks:
            spans.insert(0, spans[0] * _SEARCH_FAN_OUT)
        rows = derive(rows, _position=struct(self.order), **{BLOCK: "0L"})
        for span in spans:
            offset = f"_number % {span * _SEARCH_FAN_OUT}"
            nodes = (
                self.table.where(f"_number % {span} = 0")
                .groupBy(*self.keys, *named(**{BLOCK: f"_number - {offset}"}))
                .agg(
                    *named(
                        _cuts=f"sort_array(collect_list(if({offset} > 0, _cut, NULL)))"
                    )
                )
            )
            rows = lookup_join(
                rows,
                broadcast_if_small(nodes, self.groups + self.blocks // span),
                [*self.keys, BLOCK],
            )
            rows = derive(
                rows,
                **{
                    BLOCK: f"{BLOCK} + {span} * {_bisect_boundaries_expr(0, _SEARCH_FAN_OUT)}"
                },
            ).drop("_cuts")
        return rows.drop("_position")
