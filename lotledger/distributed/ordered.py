"""Running aggregates over ordered groups of any size.

A window function processes a whole group in one task. This module splits large groups into blocks: each block is
windowed separately and combined with a carry-in value computed from a small table of block totals. Groups that fit in
one task are not split and cost the same as a plain window.
"""

import decimal
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from enum import Enum
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, DecimalType, StructType

from lotledger.distributed.batches import (
    Compose,
    segmented_prefix_scan,
    to_matrix,
    rebatch_by_group,
)
from lotledger.distributed.blocks import BLOCK, Cuts, broadcast_if_small
from lotledger.distributed.joins import lookup_join, with_group_aggregates
from lotledger.functions.columns import derive, named, struct
from lotledger.sources.scratch import materialize

# Receives a batch of complete, sorted blocks and the row range of each block.
BlockFunction = Callable[[pa.RecordBatch, list[range]], pa.RecordBatch]

# Enough precision for Python to add any Spark decimals without rounding.
DECIMAL_DIGITS = 60


def cast_for_addition(expr: str, data_type: DataType) -> str:
    """Cast a numeric expression so addition preserves its scale, which Spark reduces for maximum-precision decimals."""
    target_type = (
        DecimalType(min(data_type.precision, 37), data_type.scale)
        if isinstance(data_type, DecimalType)
        else data_type
    )
    return f"cast({expr} AS {target_type.simpleString()})"


class Rows(Enum):
    """The window frame of a running aggregate, defined by a sort direction and the frame's upper bound."""

    BEFORE = ("ASC", "1 PRECEDING")
    SO_FAR = ("ASC", "CURRENT ROW")
    FROM_HERE = ("DESC", "CURRENT ROW")
    AFTER = ("DESC", "1 PRECEDING")
    ALL = ("ASC", "UNBOUNDED FOLLOWING")

    @property
    def across_blocks(self) -> "Rows":
        """The frame over block totals that gives each block's carry-in value."""
        return {Rows.SO_FAR: Rows.BEFORE, Rows.FROM_HERE: Rows.AFTER}.get(self, self)

    def window(self, keys: Sequence[str], order: Sequence[str]) -> str:
        """Build the SQL OVER clause for this frame."""
        direction, frame_end = self.value
        order_by = ", ".join(f"{column} {direction}" for column in order)
        return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"


@dataclass(frozen=True)
class Sum:
    """The sum of `value` over the frame, or 0 if the frame is empty."""

    value: str
    rows: Rows = Rows.SO_FAR

    def over(self, window: str) -> str:
        return f"coalesce(sum({self.value}) {window}, 0)"

    def of_block(self, order: Sequence[str]) -> str:
        return f"sum({self.value})"

    @staticmethod
    def combine(carry_col: str, local_col: str, data_type: DataType) -> str:
        return " + ".join(
            cast_for_addition(f"coalesce({column}, 0)", data_type)
            for column in (carry_col, local_col)
        )


@dataclass(frozen=True)
class Min:
    """The smallest non-null `value` in the frame."""

    value: str
    rows: Rows = Rows.SO_FAR

    def over(self, window: str) -> str:
        return f"min({self.value}) {window}"

    def of_block(self, order: Sequence[str]) -> str:
        return f"min({self.value})"

    @staticmethod
    def combine(carry_col: str, local_col: str, data_type: DataType) -> str:
        return f"least({carry_col}, {local_col})"


@dataclass(frozen=True)
class Nearest:
    """The non-null `value` in the frame that is closest to the current row in sort order."""

    value: str
    rows: Rows = Rows.SO_FAR

    def over(self, window: str) -> str:
        return f"last({self.value}, true) {window}"

    def of_block(self, order: Sequence[str]) -> str:
        agg_func = "min_by" if self.rows in (Rows.FROM_HERE, Rows.AFTER) else "max_by"
        return f"{agg_func}({self.value}, {struct(order)}) FILTER (WHERE ({self.value}) IS NOT NULL)"

    @staticmethod
    def combine(carry_col: str, local_col: str, data_type: DataType) -> str:
        return f"coalesce({local_col}, {carry_col})"


Running = Sum | Min | Nearest


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted ascending by the `order` columns, which should have few ties.

    `small` holds the groups that fit in one task. `large` holds the others, if any, and `blocks` is its block count.
    """

    small: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    large: DataFrame | None = None
    blocks: int = 0

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        spread: bool = True,
    ) -> "OrderedGroups":
        """Estimate group sizes and split large groups into blocks.

        `df` is read several times, so materialize it first if it is expensive to compute.
        """
        boundaries = Cuts.find(df, keys, order, spread)
        if boundaries is None:
            return cls(df, keys, order)
        small_df, large_df = boundaries.separate(df)
        return cls(
            small_df,
            keys,
            order,
            materialize(boundaries.place(large_df)),
            boundaries.blocks,
        )

    @classmethod
    def saved(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Like `of`, but for expensive inputs: materialize `df` first, collecting group sizes during the write."""
        return cls.of(materialize(df, group_by=keys), keys, order)

    @property
    def is_cut(self) -> bool:
        """Whether any group is too large for one task."""
        return self.large is not None

    @property
    def rows(self) -> DataFrame:
        """The rows of all groups, including the columns computed so far."""
        return (
            self.small.unionByName(self.large.drop(BLOCK))
            if self.is_cut
            else self.small
        )

    def derive(self, **expressions: str) -> "OrderedGroups":
        """Add or replace columns other than the grouping keys and sort columns."""
        return self._each(lambda df: derive(df, **expressions))

    def keep(self, *columns: str) -> "OrderedGroups":
        """Keep only the grouping keys and the given columns."""
        drop_cols = [
            column
            for column in self.small.columns
            if column not in (*self.keys, *columns)
        ]
        return self._each(lambda df: df.drop(*drop_cols))

    def where(self, condition: str) -> "OrderedGroups":
        """Filter rows by a SQL condition."""
        return self._each(lambda df: df.where(condition))

    def reordered(self, order: Sequence[str]) -> "OrderedGroups":
        """Return the same groups with a new sort order. Small groups need a sort but no shuffle."""
        if not self.is_cut:
            return replace(self, order=order)
        large_df = materialize(self.large.drop(BLOCK), group_by=self.keys)
        boundaries = Cuts.find(large_df, self.keys, order)
        if boundaries is None:
            return replace(self, order=order, large=derive(large_df, **{BLOCK: "0L"}))
        return replace(
            self,
            order=order,
            large=boundaries.place(large_df),
            blocks=self.blocks + boundaries.blocks,
        )

    def scan(self, **aggregates: Running) -> "OrderedGroups":
        """Add one column per running aggregate."""
        window_exprs = {
            name: agg.over(agg.rows.window(self.keys, self.order))
            for name, agg in aggregates.items()
        }
        scanned = replace(self, small=derive(self.small, **window_exprs))
        if not self.is_cut:
            return scanned
        block_totals = self.large.groupBy(*self.keys, BLOCK).agg(
            *named(
                **{name: agg.of_block(self.order) for name, agg in aggregates.items()}
            )
        )
        carry_aggs = {
            f"_inherited_{name}": type(agg)(name, agg.rows.across_blocks)
            for name, agg in aggregates.items()
        }
        carry_df = (
            self._across_blocks(block_totals).scan(**carry_aggs).rows.drop(*aggregates)
        )
        large_df = self._hand_out(
            self._within_blocks().scan(**aggregates).rows, carry_df
        )
        combined_exprs = {}
        for carry_col, (name, agg) in zip(carry_aggs, aggregates.items()):
            data_type = large_df.schema[name].dataType
            expr = (
                carry_col
                if agg.rows is Rows.ALL
                else agg.combine(carry_col, name, data_type)
            )
            combined_exprs[name] = (
                f"cast({expr} AS {data_type.simpleString()})"
                if isinstance(data_type, DecimalType)
                else expr
            )
        return replace(
            scanned, large=derive(large_df, **combined_exprs).drop(*carry_aggs)
        )

    def subtotals(self, by: str, **amounts: str) -> DataFrame:
        """Add to each row the sums of `amounts` over all rows with the same grouping keys and `by` value."""
        subgroup_keys = [*self.keys, by]
        sum_exprs = {name: f"sum({amount})" for name, amount in amounts.items()}
        window = f"OVER (PARTITION BY {', '.join(subgroup_keys)})"
        small_df = derive(
            self.small, **{name: f"{expr} {window}" for name, expr in sum_exprs.items()}
        )
        if not self.is_cut:
            return small_df
        return small_df.unionByName(
            with_group_aggregates(
                materialize(self.large.drop(BLOCK)), subgroup_keys, **sum_exprs
            )
        )

    def accumulate(
        self, name: str, update_expr: str, identity_expr: str, compose: Compose
    ) -> "OrderedGroups":
        """Add column `name` with the exclusive prefix scan of `update_expr`, a struct of doubles, under `compose`.

        The first row of each group gets `identity_expr`. This supports recurrences that no built-in window aggregate
        can express.
        """

        def compute_prefixes(groups: OrderedGroups) -> DataFrame:
            seeded = groups.derive(**{name: f"coalesce({name}, {identity_expr})"})
            return seeded.map_blocks(
                partial(_compose_prefixes, compose, name), seeded.small.schema
            ).drop("_effect")

        updates = self.derive(_effect=update_expr)
        small_df = derive(updates.small, **{name: "if(false, _effect, NULL)"})
        accumulated = replace(
            self, small=compute_prefixes(OrderedGroups(small_df, self.keys, self.order))
        )
        if not self.is_cut:
            return accumulated
        blocks = updates._within_blocks()
        projected = blocks.keep(*self.order, "_effect")
        block_totals = projected.map_blocks(
            partial(_compose_blocks, compose), projected.small.schema
        ).drop(*self.order)
        carry_df = (
            self._across_blocks(block_totals)
            .accumulate(name, "_effect", identity_expr, compose)
            .rows
        )
        return replace(
            accumulated,
            large=compute_prefixes(
                replace(blocks, small=self._hand_out(blocks.small, carry_df))
            ),
        )

    def map_blocks(self, func: BlockFunction, schema: StructType) -> DataFrame:
        """Apply a Python function to sorted blocks. A small group is one block, and each call may receive many."""

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, blocks in rebatch_by_group(batches, "_first"):
                with decimal.localcontext(prec=DECIMAL_DIGITS):
                    result = func(batch.drop_columns("_first"), blocks)
                yield result

        # The window co-locates each group in one partition, with no shuffle if the data is already partitioned by key.
        flagged_df = derive(
            self.small,
            _first=f"row_number() {Rows.SO_FAR.window(self.keys, self.order)} = 1",
        )
        mapped_df = flagged_df.sortWithinPartitions(*self.keys, *self.order).mapInArrow(
            process_batches, schema
        )
        return (
            mapped_df.unionByName(self._within_blocks().map_blocks(func, schema))
            if self.is_cut
            else mapped_df
        )

    def mark_divided(self, name: str, prefix_cols: Sequence[str]) -> "OrderedGroups":
        """Add a flag for whether the rows sharing the leading sort columns `prefix_cols` span multiple blocks."""
        flagged = replace(self, small=derive(self.small, **{name: "false"}))
        if not self.is_cut:
            return flagged
        bounds_expr = f"array_distinct(array(min({struct(prefix_cols)}), max({struct(prefix_cols)})))"
        block_bounds = self.large.groupBy(*self.keys, BLOCK).agg(
            *named(bounds=bounds_expr)
        )
        grouped_bounds = block_bounds.selectExpr(*self.keys, "inline(bounds)").groupBy(
            *self.keys, *prefix_cols
        )
        spanning_keys = broadcast_if_small(
            materialize(
                grouped_bounds.agg(*named(**{name: "count(*) > 1"})).where(name)
            ),
            self.blocks,
        )
        return replace(
            flagged,
            large=lookup_join(
                self.large, spanning_keys, [*self.keys, *prefix_cols]
            ).fillna(False, [name]),
        )

    def _each(self, transform: Callable[[DataFrame], DataFrame]) -> "OrderedGroups":
        return replace(
            self,
            small=transform(self.small),
            large=transform(self.large) if self.is_cut else None,
        )

    def _within_blocks(self) -> "OrderedGroups":
        """Treat each block of the large groups as a separate small group."""
        return OrderedGroups(self.large, [*self.keys, BLOCK], self.order)

    def _across_blocks(self, block_totals: DataFrame) -> "OrderedGroups":
        """Group the block totals (one row per block) by the same keys, ordered by block index."""
        return OrderedGroups(block_totals, self.keys, [BLOCK])

    def _hand_out(self, large_df: DataFrame, per_block_df: DataFrame) -> DataFrame:
        return lookup_join(
            large_df,
            broadcast_if_small(materialize(per_block_df), self.blocks),
            [*self.keys, BLOCK],
        )


def _with_effects(
    batch: pa.RecordBatch, name: str, updates: np.ndarray
) -> pa.RecordBatch:
    field = batch.schema.field(name)
    column = pa.StructArray.from_arrays(list(updates), fields=list(field.type))
    return batch.set_column(batch.schema.get_field_index(name), field, column)


def _compose_blocks(
    compose: Compose, batch: pa.RecordBatch, blocks: list[range]
) -> pa.RecordBatch:
    last_indices = [block[-1] for block in blocks]
    block_totals = segmented_prefix_scan(compose, to_matrix(batch["_effect"]), blocks)[
        :, last_indices
    ]
    return _with_effects(batch.take(last_indices), "_effect", block_totals)


def _compose_prefixes(
    compose: Compose, name: str, batch: pa.RecordBatch, blocks: list[range]
) -> pa.RecordBatch:
    first_indices = [block.start for block in blocks]
    shifted_updates = np.roll(to_matrix(batch["_effect"]), 1, axis=1)
    shifted_updates[:, first_indices] = to_matrix(batch[name])[:, first_indices]
    return _with_effects(
        batch, name, segmented_prefix_scan(compose, shifted_updates, blocks)
    )
