"""Books of lots and disposals, and FIFO matching.

A book's lots form consecutive intervals on a cumulative quantity axis. Disposals, capped at the balance available at
the time, form consecutive intervals from the start of the same axis. Allocations are the overlaps between the two sets
of intervals, so matching needs only running sums and a sweep, with no iteration or join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lotledger.distributed.intervals import join_overlapping_intervals
from lotledger.distributed.joins import semi_join, lookup_join
from lotledger.distributed.ordered import Min, OrderedGroups, Rows, Sum
from lotledger.functions.columns import derive, named, union_by_name, struct
from lotledger.schemas import BOOK_KEY, QUANTITY, TOTAL_QUANTITY, TRADE_KEY
from lotledger.sources.scratch import materialize
from lotledger.sources.sizes import propagate_size_stats

# 'disposal' sorts before 'lot', so a lot never funds a sale with the same timestamp.
MATCH_ORDER = ("time", "side", "refid")
MOVEMENT_COLUMNS = (*BOOK_KEY, *MATCH_ORDER, "quantity")

IS_LOT = "side = 'lot'"
IS_DISPOSAL = "side = 'disposal'"


def movements(transactions: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Explode each transaction into a lot (buy leg) and a disposal (sell leg), passing `extra_columns` through."""
    sides_expr = """inline(array(
        struct(asset_buy AS asset, 'lot' AS side, amount_buy AS quantity),
        struct(asset_sell AS asset, 'disposal' AS side, -amount_sell AS quantity)))"""
    moves = transactions.selectExpr(
        *TRADE_KEY, "time", sides_expr, *extra_columns
    ).where("quantity > 0")
    return propagate_size_stats(transactions, moves, times=2)


def movements_with_outflows(
    transactions: DataFrame, outflows: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return movements with withdrawals included as disposals. A disposal's `kind` is sale or outflow."""
    outflow_moves = outflows.selectExpr(
        *TRADE_KEY,
        "time",
        "asset",
        "'disposal' AS side",
        "-amount AS quantity",
        "'outflow' AS kind",
    )
    return union_by_name(
        movements(transactions, ["'sale' AS kind", *extra_columns]), outflow_moves
    )


def compute_running_balances(moves: DataFrame | OrderedGroups) -> OrderedGroups:
    """Compute running balances per book in matching order, from raw or already grouped movements.

    Adds the cumulative quantity `acquired` and the `stock` held before each movement, plus `funded`: the part of a
    disposal covered by that stock. The remainder is a shortfall, which later lots never cover. Stock is therefore a
    running sum floored at zero, which equals the plain running sum minus its running minimum.
    """
    books = (
        moves
        if isinstance(moves, OrderedGroups)
        else OrderedGroups.of(moves, BOOK_KEY, MATCH_ORDER)
    )
    books = books.scan(
        acquired=Sum(f"if({IS_LOT}, quantity, NULL)", Rows.BEFORE),
        net=Sum(f"if({IS_LOT}, quantity, -quantity)", Rows.BEFORE),
    )
    return books.scan(lowest_net=Min("net")).derive(
        stock=f"cast(net - lowest_net AS {TOTAL_QUANTITY})",
        funded=f"if({IS_DISPOSAL}, cast(least(quantity, stock) AS {QUANTITY}), NULL)",
    )


def match_books_fifo(
    moves: DataFrame, sale_only_columns: Sequence[str] = ()
) -> OrderedGroups:
    """Match each disposal to strictly earlier lots of its book in FIFO order.

    Each match has `sale` and `lot` structs (refid, time, quantity and any extra columns) and the allocated `quantity`.
    The `lot` struct excludes `sale_only_columns`. Unmatched disposals and lots each appear once, with the other side
    and the quantity null. Positions on the cumulative quantity axis come from `join_overlapping_intervals`.
    """
    struct_columns = [
        column for column in moves.columns if column not in (*BOOK_KEY, "side")
    ]
    packed = moves.select(
        *MOVEMENT_COLUMNS,
        *named(
            lot=f"if({IS_LOT}, {struct(column for column in struct_columns if column not in sale_only_columns)}, NULL)",
            sale=f"if({IS_DISPOSAL}, {struct(struct_columns)}, NULL)",
        ),
    )
    intervals = compute_running_balances(propagate_size_stats(moves, packed)).derive(
        start=f"cast(if({IS_LOT}, acquired, acquired - stock) AS {TOTAL_QUANTITY})",
        stop="start + coalesce(funded, quantity)",
        # Doubles compare much faster than wide decimals, so the decimal is only used to break ties.
        roughly="double(start)",
    )
    sort_keys = ("roughly", "start", "side", "refid")
    overlaps = join_overlapping_intervals(
        intervals.keep(*sort_keys, "stop", "lot", "sale").reordered(sort_keys),
        "sale",
        "lot",
    )
    return overlaps.where("lot IS NOT NULL OR start = stop").derive(
        quantity=f"cast(overlap AS {QUANTITY})"
    )


def match_oldest_first(moves: DataFrame) -> DataFrame:
    """Return the result of `match_books_fifo` as a DataFrame."""
    return match_books_fifo(moves).rows


def matches_to_allocations(matches: DataFrame, **extra_columns: str) -> DataFrame:
    """Flatten matches to one row per disposal and lot with a positive quantity, deriving `extra_columns` from both."""
    return matches.where("quantity IS NOT NULL").select(
        *BOOK_KEY,
        *named(
            refid="sale.refid",
            refid_foundings="lot.refid",
            quantity="quantity",
            time="sale.time",
            time_founding="lot.time",
            **extra_columns,
        ),
    )


def fifo_allocations(transactions: DataFrame) -> DataFrame:
    """Return the FIFO allocations for all books."""
    return matches_to_allocations(match_oldest_first(movements(transactions)))


def stock_history(moves: DataFrame) -> DataFrame:
    """Return each book's movements, numbered in matching order, with the quantity held after each."""
    held_expr = f"cast(if({IS_LOT}, stock + quantity, stock - funded) AS {TOTAL_QUANTITY}) AS held"
    numbered = compute_running_balances(moves).scan(seq=Sum("1"))
    return numbered.rows.selectExpr(
        *BOOK_KEY, "seq", "refid", "time", "side", "quantity", held_expr
    )


def find_shortfalls(moves: DataFrame) -> DataFrame:
    """Return disposals not fully funded by earlier lots. The result is independent of the lot selection policy."""
    underfunded = compute_running_balances(moves).rows.where("funded < quantity")
    return underfunded.selectExpr(
        *TRADE_KEY,
        "asset",
        "time",
        "quantity AS quantity_sold",
        "funded",
        f"cast(quantity - funded AS {QUANTITY}) AS shortfall",
        "if(funded = 0, 'unfunded', 'partial') AS status",
    )


def missing_opening_lots(moves: DataFrame) -> DataFrame:
    """For each book with shortfalls, the smallest lot that would fund them all, and the time that it must precede."""
    books = find_shortfalls(moves).groupBy(*BOOK_KEY)
    return books.agg(
        *named(
            quantity="sum(shortfall)", needed_before="min(time)", disposals="count(*)"
        )
    )


def lot_balances(matches: DataFrame) -> DataFrame:
    """Return each lot's consumed and remaining quantity, disposal count and closing time."""
    lots = matches.where("lot IS NOT NULL").groupBy(
        "account_id",
        *named(
            refid="lot.refid", asset="asset", time="lot.time", amount_buy="lot.quantity"
        ),
    )
    consumed_expr = f"cast(coalesce(sum(quantity), 0) AS {QUANTITY})"
    usage = lots.agg(
        *named(
            consumed=consumed_expr,
            disposals="count(quantity)",
            last_sale="max(sale.time)",
        )
    )
    return usage.selectExpr(
        *TRADE_KEY,
        "asset",
        "time",
        "amount_buy",
        "consumed",
        f"cast(amount_buy - consumed AS {QUANTITY}) AS remaining",
        "disposals",
        "if(consumed = amount_buy, last_sale, NULL) AS closed_at",
    )


def open_lots(moves: DataFrame) -> DataFrame:
    """Return the lots still open after FIFO matching, as movements with their remaining `quantity`.

    Combined with later movements, they produce the same allocations as the full history.
    """
    balances = (
        compute_running_balances(moves).scan(consumed=Sum("funded", Rows.ALL)).rows
    )
    remaining_expr = (
        f"cast(least(quantity, acquired + quantity - consumed) AS {QUANTITY})"
    )
    remaining_lots = balances.where(f"{IS_LOT} AND acquired + quantity > consumed")
    return derive(remaining_lots, quantity=remaining_expr).select(*moves.columns)


def diff_closing_lots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two versions of each year's closing lots, marking each lot as added, removed, changed or kept."""
    join_keys = ("tax_year", *TRADE_KEY)
    old, new = (
        df.selectExpr(*join_keys, f"struct(asset, time, remaining) AS {name}")
        for name, df in {"old": before, "new": after}.items()
    )
    status_cases = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' WHEN old = new THEN 'kept'"
    return old.join(new, list(join_keys), "full").select(
        *join_keys,
        *named(
            asset="coalesce(new, old).asset",
            time="coalesce(new, old).time",
            old_remaining="coalesce(old.remaining, 0)",
            remaining="coalesce(new.remaining, 0)",
            status=f"{status_cases} ELSE 'changed' END",
        ),
    )


def resume_books(
    moves: DataFrame, allocations: DataFrame, books: DataFrame
) -> DataFrame:
    """Return the movements needed to rematch `books` from their `since` time, assuming earlier `allocations` are valid.

    Lots are consumed in order, so the last allocated lot determines which lots from before `since` are still open.
    The rest of a book's history is only scanned, never sorted.
    """
    prior_allocations = allocations.join(books, list(BOOK_KEY)).where("time < since")
    prior_allocations = derive(
        prior_allocations,
        last_used="struct(time_founding AS time, refid_foundings AS refid)",
    )
    last_lots = materialize(
        prior_allocations.groupBy(*BOOK_KEY).agg(*named(last_used="max(last_used)"))
    )
    usage = (
        semi_join(prior_allocations, last_lots, last_lots.columns)
        .groupBy(*last_lots.columns)
        .agg(*named(used="sum(quantity)"))
    )
    replay_moves = moves.join(
        materialize(lookup_join(books, usage, BOOK_KEY)), list(BOOK_KEY)
    ).where(
        f"time >= since OR {IS_LOT} AND (struct(time, refid) < last_used) IS NOT TRUE"
    )
    remaining_expr = f"if({IS_LOT} AND struct(time, refid) = last_used, cast(quantity - used AS {QUANTITY}), quantity)"
    return (
        derive(replay_moves, quantity=remaining_expr)
        .where("quantity > 0")
        .select(*moves.columns)
    )
