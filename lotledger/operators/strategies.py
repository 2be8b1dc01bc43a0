"""Lot selection strategies beyond FIFO, including user-defined ones.

A strategy is either a `LotPreference`, which defines a lot ordering, or a Python `Matcher`. Both have the same
semantics regardless of book size. With a preference, a book too large for one task is split into partitions that are
matched in parallel. This works because higher-priority lots are consumed first, so the quantity of a disposal that
they fund depends only on their own balance.
"""

import heapq
from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lotledger.distributed.batches import (
    segmented_prefix_scan,
    from_unscaled_ints,
    to_matrix,
    to_unscaled_ints,
)
from lotledger.distributed.blocks import BLOCK, block_rows
from lotledger.distributed.intervals import join_overlapping_intervals
from lotledger.distributed.ordered import Min, OrderedGroups, Rows, Sum
from lotledger.distributed.threads import run_concurrently
from lotledger.functions.columns import derive, is_in, named, union_by_name
from lotledger.functions.money import ratio, worth
from lotledger.operators.audits import find_allocation_violations, fail_on_violations
from lotledger.operators.lots import (
    IS_DISPOSAL,
    IS_LOT,
    MATCH_ORDER,
    MOVEMENT_COLUMNS,
    matches_to_allocations,
    match_oldest_first,
    compute_running_balances,
)
from lotledger.operators.matchers import MatcherFactory, run_matchers
from lotledger.operators.preferences import OLDEST_FIRST, LotPreference
from lotledger.schemas import (
    ALLOCATIONS,
    BOOK_KEY,
    PRICE,
    QUANTITY,
    TOTAL_QUANTITY,
    TRADE_KEY,
)
from lotledger.sources.scratch import materialize
from lotledger.sources.sizes import propagate_size_stats

LotStrategy = LotPreference | MatcherFactory

NEWEST_FIRST = LotPreference(descending=True)
HIGHEST_COST_FIRST = LotPreference(("price IS NULL", "-price"))

# Fan-out of each pass that splits a large book.
_TIERS = 8
_PARTITION_KEY = (*BOOK_KEY, "part")

# A movement's effect on a book's pooled cost: the fraction retained and the cost added.
_POOL_CHANGE = f"""struct(
    coalesce({ratio("stock - funded", "stock")}, 1) AS kept,
    if({IS_LOT}, coalesce({worth("quantity", "price")}, 0), 0) AS cost)"""
_SHARE_OF_POOL = f"coalesce({ratio('funded', 'stock')}, 0)"


def _take_by_rank(
    ranks: pa.Array, left: list[int], parts: list[range]
) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Fill each disposal (a row with a null rank) from the preceding lots, in ascending rank order.

    Return the disposal indices, lot indices and matched units. The remaining units in `left` are updated in place.
    """
    num_rows = len(left)
    heap_keys = (
        ranks.fill_null(-1).to_numpy() * num_rows + np.arange(num_rows)
    ).tolist()
    disposal_indices = []
    lot_indices = []
    matched_units = []
    for partition in parts:
        open_lots: list[int] = []
        for row_idx in partition:
            if heap_keys[row_idx] >= 0:
                heapq.heappush(open_lots, heap_keys[row_idx])
                continue
            while left[row_idx] and open_lots:
                lot_idx = open_lots[0] % num_rows
                units = min(left[row_idx], left[lot_idx])
                left[row_idx] -= units
                left[lot_idx] -= units
                if not left[lot_idx]:
                    heapq.heappop(open_lots)
                disposal_indices.append(row_idx)
                lot_indices.append(lot_idx)
                matched_units.append(units)
    return (
        np.array(disposal_indices, np.int64),
        np.array(lot_indices, np.int64),
        matched_units,
    )


def _match_batch(batch: pa.RecordBatch, parts: list[range]) -> pa.RecordBatch:
    disposal_indices, lot_indices, units = _take_by_rank(
        batch["rank"], to_unscaled_ints(batch["quantity"]), parts
    )
    disposals = batch.take(disposal_indices)
    lots = batch.take(lot_indices)
    return pa.record_batch(
        {
            **{
                column: disposals[column]
                for column in (*_PARTITION_KEY, "refid", "time", "start")
            },
            "refid_foundings": lots["refid"],
            "time_founding": lots["time"],
            "lot_price": lots["price"],
            "quantity": from_unscaled_ints(units, batch["quantity"].type),
            "take_no": np.arange(len(units)),
        }
    )


def _match_partitions(parts: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Match disposals to lots by `rank`. Each partition must fit in a single task."""
    projected = parts.select(*MOVEMENT_COLUMNS, "part", "start", "price", "rank")
    lot_exprs = (
        "refid AS refid_foundings",
        "time AS time_founding",
        "price AS lot_price",
    )
    schema = projected.selectExpr(
        *_PARTITION_KEY,
        "refid",
        "time",
        "start",
        *lot_exprs,
        "quantity",
        "0L AS take_no",
    ).schema
    return OrderedGroups(projected, keys, MATCH_ORDER).map_blocks(
        _match_batch, schema.toNullable()
    )


def _split_into_tiers(parts: DataFrame, lots_per_tier: int) -> DataFrame:
    """Split each partition's lots into tiers by `rank`, and split each disposal across the tiers that fund it."""
    tiers = range(_TIERS)
    groups = OrderedGroups.of(parts, _PARTITION_KEY, MATCH_ORDER).derive(
        tier=f"(rank div {lots_per_tier}) % {_TIERS}"
    )
    deltas = (
        f"CASE WHEN {IS_DISPOSAL} THEN -quantity WHEN tier <= {tier} THEN quantity END"
        for tier in tiers
    )
    groups = groups.scan(
        **{f"net{tier}": Sum(delta, Rows.BEFORE) for tier, delta in enumerate(deltas)}
    )
    groups = groups.scan(**{f"lowest{tier}": Min(f"net{tier}") for tier in tiers})
    covered = ["0", *(f"least(quantity, net{tier} - lowest{tier})" for tier in tiers)]
    shares = (
        f"if({IS_LOT}, if(tier = {tier}, quantity, 0), {covered[tier + 1]} - {covered[tier]})"
        for tier in tiers
    )
    columns = (*BOOK_KEY, *MATCH_ORDER, "price", "rank")
    exploded = groups.rows.selectExpr(
        *columns, "part", f"posexplode(array({', '.join(shares)})) AS (place, share)"
    )
    tiered = exploded.where("share > 0").selectExpr(
        *columns,
        f"cast(share AS {QUANTITY}) AS quantity",
        f"part * {_TIERS} + place AS part",
    )
    return materialize(tiered, group_by=_PARTITION_KEY)


def _split_large_books(books: DataFrame, preference: LotPreference) -> DataFrame:
    """Split books until each partition's lot count is at most half the block size."""
    sort_keys = preference.sort_keys
    ranked = OrderedGroups.of(
        derive(books.where(IS_LOT), **sort_keys), BOOK_KEY, list(sort_keys)
    ).scan(rank=preference.rank)
    combined = union_by_name(ranked.rows, books.where(IS_DISPOSAL))
    parts = materialize(
        combined.selectExpr(*MOVEMENT_COLUMNS, "price", "rank", "0L AS part"),
        group_by=_PARTITION_KEY,
    )
    max_rank = parts.selectExpr("coalesce(max(rank), 0)").first()[0]
    tier_sizes = [block_rows(books.sparkSession) // 2]
    while tier_sizes[0] <= max_rank:
        tier_sizes.insert(0, tier_sizes[0] * _TIERS)
    for lots_per_tier in tier_sizes[1:]:
        parts = _split_into_tiers(parts, lots_per_tier)
    return parts


def _match_large_books(books: DataFrame, preference: LotPreference) -> DataFrame:
    """Match disposals to lots in books of any size.

    Consecutive disposals in a partition are collapsed into one run, so the row count is bounded by the lot count.
    Each run's allocations are then assigned back to its disposals in order, using an interval join on cumulative
    quantity sold.
    """
    if preference == OLDEST_FIRST:
        projected = propagate_size_stats(
            books, books.select(*MOVEMENT_COLUMNS, "price")
        )
        return matches_to_allocations(
            match_oldest_first(projected), lot_price="lot.price"
        )
    scanned = OrderedGroups.of(
        _split_large_books(books, preference), _PARTITION_KEY, MATCH_ORDER
    ).scan(
        run=Sum(f"int({IS_LOT})"),
        start=Sum(f"if({IS_DISPOSAL}, quantity, NULL)", Rows.BEFORE),
    )
    parts = materialize(scanned.rows)
    runs = parts.groupBy(*_PARTITION_KEY, "run", "side").agg(
        *named(
            first="min(struct(time, refid, price, start, rank))",
            quantity="sum(quantity)",
        )
    )
    run_allocations = _match_partitions(
        runs.select(*_PARTITION_KEY, "side", "first.*", "quantity"), _PARTITION_KEY
    )
    offset = Sum(f"cast(quantity AS {QUANTITY})").over(
        Rows.BEFORE.window([*_PARTITION_KEY, "refid"], ["take_no"])
    )
    lots = run_allocations.selectExpr(
        *_PARTITION_KEY,
        f"cast(start + {offset} AS {TOTAL_QUANTITY}) AS start",
        "quantity",
        "struct(refid_foundings, time_founding, lot_price) AS lot",
    )
    sales = parts.where(IS_DISPOSAL).selectExpr(
        *_PARTITION_KEY, "start", "quantity", "struct(refid, time) AS sale"
    )
    intervals = OrderedGroups.saved(
        derive(union_by_name(lots, sales), stop="start + quantity"),
        _PARTITION_KEY,
        ["start"],
    )
    overlaps = join_overlapping_intervals(intervals, "sale", "lot").rows.where(
        "overlap IS NOT NULL"
    )
    return overlaps.selectExpr(
        *BOOK_KEY, "sale.*", "lot.*", f"cast(overlap AS {QUANTITY}) AS quantity"
    )


def _allocate_by_matcher(movements: DataFrame, factory: MatcherFactory) -> DataFrame:
    """Allocate lots with a custom matcher. Assets with a declared preference bypass it, regardless of book size."""
    preferences: Mapping[str, LotPreference] = getattr(factory, "preferences", {})
    allocations = [
        run_matchers(
            propagate_size_stats(
                movements, movements.where(f"{is_in('asset', preferences)} IS NOT TRUE")
            ),
            factory,
        )
    ]
    for preference in dict.fromkeys(preferences.values()):
        assets = [asset for asset in preferences if preferences[asset] == preference]
        allocations.append(
            allocate(
                propagate_size_stats(
                    movements, movements.where(is_in("asset", assets))
                ),
                preference,
            )
        )
    return union_by_name(*allocations)


def allocate(movements: DataFrame, strategy: LotStrategy) -> DataFrame:
    """Allocate lots to disposals using `strategy`. `lot_price` is populated if the input has a `price` column."""
    price_expr = (
        f"if({IS_LOT}, price, NULL)"
        if "price" in movements.columns
        else f"cast(NULL AS {PRICE})"
    )
    priced = propagate_size_stats(movements, derive(movements, price=price_expr))
    if not isinstance(strategy, LotPreference):
        return _allocate_by_matcher(priced, strategy)
    if strategy == OLDEST_FIRST:
        return _match_large_books(priced, strategy)
    books = OrderedGroups.of(priced, BOOK_KEY, MATCH_ORDER)
    ranked = derive(
        books.small,
        rank=f"if({IS_LOT}, {strategy.rank_in_book}, NULL)",
        part="0L",
        start="0",
    )
    columns = (*ALLOCATIONS, "lot_price")
    allocations = _match_partitions(ranked, BOOK_KEY).select(*columns)
    if not books.is_cut:
        return allocations
    return allocations.unionByName(
        _match_large_books(books.large.drop(BLOCK), strategy).select(*columns)
    )


def allocate_audited(movements: DataFrame, strategy: LotStrategy) -> DataFrame:
    """Run `allocate` and fail if a lot or sale is over-allocated, or a lot does not predate its sale."""
    allocations = materialize(allocate(movements, strategy))
    fail_on_violations(find_allocation_violations(allocations, movements))
    return allocations


def _compose_pool_changes(
    earlier: np.ndarray, later: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compose two consecutive affine updates to a pooled cost into one."""
    return earlier[0] * later[0], earlier[1] * later[0] + later[1]


def average_cost(movements: DataFrame) -> DataFrame:
    """Compute each disposal's basis at its book's moving average cost. Lots need a `price`; null is treated as 0."""
    books = compute_running_balances(movements).keep(
        *MATCH_ORDER, "quantity", "price", "stock", "funded"
    )
    pooled = books.accumulate(
        "pool", _POOL_CHANGE, "struct(1D AS kept, 0D AS cost)", _compose_pool_changes
    ).rows
    basis_expr = f"pool.cost * {_SHARE_OF_POOL} AS basis"
    return pooled.where(IS_DISPOSAL).selectExpr(
        *TRADE_KEY, "asset", "time", "funded", basis_expr
    )


def _compute_batch_bases(
    names: list[str], average: str, batch: pa.RecordBatch, books: list[range]
) -> pa.RecordBatch:
    units = to_unscaled_ints(batch["quantity"])
    prices = batch["price"].to_numpy() / 10 ** batch["quantity"].type.scale
    result = {column: batch[column] for column in ("account_id", "time", "side")}
    for name in names:
        disposal_indices, lot_indices, matched_units = _take_by_rank(
            batch[name], units.copy(), books
        )
        result[name] = np.bincount(
            disposal_indices,
            np.array(matched_units, float) * prices[lot_indices],
            len(batch),
        ).astype(float)
    _, pool_costs = segmented_prefix_scan(
        _compose_pool_changes, to_matrix(batch["change"]), books
    )
    return pa.record_batch(
        {**result, average: np.roll(pool_costs, 1) * batch["share"].to_numpy()}
    )


def bases_by_strategy(
    movements: DataFrame, preferences: Mapping[str, LotPreference], average: str
) -> DataFrame:
    """Compute the cost basis of disposals under each preference and at average cost.

    Rows carry `account_id`, `time` and partial amounts that must be summed to get the basis. Books are sized and
    shuffled once for all strategies. Only books too large for one task are matched separately per strategy.
    """
    books = OrderedGroups.of(
        propagate_size_stats(movements, movements.select(*MOVEMENT_COLUMNS, "price")),
        BOOK_KEY,
        MATCH_ORDER,
    )
    ranks = {
        name: f"if({IS_LOT}, {preference.rank_in_book}, NULL)"
        for name, preference in preferences.items()
    }
    small_books = compute_running_balances(
        OrderedGroups(books.small, BOOK_KEY, MATCH_ORDER).derive(**ranks)
    )
    small_books = small_books.derive(
        change=_POOL_CHANGE, share=_SHARE_OF_POOL, price="coalesce(double(price), 0)"
    )
    sale_columns = ("account_id", "time")
    schema = movements.select(
        *sale_columns, "side", *named(**dict.fromkeys([*ranks, average], "0D"))
    ).schema.toNullable()
    projected = small_books.keep(
        *MATCH_ORDER, "quantity", "price", "change", "share", *ranks
    )
    bases = (
        projected.map_blocks(
            partial(_compute_batch_bases, list(ranks), average), schema
        )
        .where(IS_DISPOSAL)
        .drop("side")
    )
    if not books.is_cut:
        return bases
    large_books = books.large.drop(BLOCK)

    def compute_preference_basis(name: str) -> DataFrame:
        cost_expr = f"{worth('quantity', 'lot_price')} AS {name}"
        return _match_large_books(large_books, preferences[name]).selectExpr(
            *sale_columns, cost_expr
        )

    def compute_average_basis() -> DataFrame:
        return average_cost(large_books).selectExpr(
            *sale_columns, f"basis AS {average}"
        )

    return union_by_name(
        bases,
        *run_concurrently(
            movements.sparkSession,
            compute_average_basis,
            *(partial(compute_preference_basis, name) for name in ranks),
        ),
    )
