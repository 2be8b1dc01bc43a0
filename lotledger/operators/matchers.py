"""User-defined Python lot matchers, for policies that cannot be expressed as a fixed lot order."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from functools import partial
from typing import Any, NamedTuple, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame

from lotledger.distributed.batches import to_list
from lotledger.distributed.ordered import OrderedGroups
from lotledger.distributed.queues import SpillingPriorityQueue
from lotledger.distributed.relay import relay
from lotledger.functions.assets import EUROS
from lotledger.operators.lots import IS_LOT, MATCH_ORDER, compute_running_balances
from lotledger.operators.preferences import OLDEST_FIRST
from lotledger.schemas import ALLOCATIONS, BOOK_KEY, PRICE, to_struct_type
from lotledger.sources.sizes import propagate_size_stats

# Columns that `lots.movements` must pass through for a matcher to see the full transaction.
TRANSACTION_DETAILS = (
    "asset_buy",
    "amount_buy",
    "asset_sell",
    "amount_sell",
    "fee_on",
    "fee",
    "fee_pct",
)


class Movement(NamedTuple):
    """A lot or disposal with its transaction details. `price` is a lot's unit price. Unknown values are None."""

    refid: str
    time: datetime
    quantity: Decimal
    price: Decimal | None
    asset_buy: str | None
    amount_buy: Decimal | None
    asset_sell: str | None
    amount_sell: Decimal | None
    fee_on: str | None
    fee: Decimal | None
    fee_pct: float | None


class Matcher(Protocol):
    """Stateful matcher for one book. Receives every movement ordered by time, side (disposals first) and refid.

    For large books, the matcher is pickled and resumed in another task. If it stores its lots in `OpenLots`, only the
    next few are serialized with it. Two optional class attributes allow large books to be matched in parallel:

    - `preferences`: a `LotPreference` for each asset with a fixed lot order. No matcher is created for these assets.
    - `starts_afresh = True`: declares that open lots are its only state. A new matcher is then created whenever a lot
      arrives after sales have emptied the book, regardless of book size.
    """

    def acquire(self, lot: Movement) -> None:
        """Record a new lot."""

    def dispose(self, sale: Movement) -> Iterable[tuple[Movement, Decimal]]:
        """Return the (lot, quantity) allocations that fund a disposal."""


# Creates the matcher for one book, given its asset.
MatcherFactory = Callable[[str], Matcher]


@dataclass(slots=True)
class _BookState:
    """A book's matcher and its remaining `stock`, assuming every sale is filled as far as possible."""

    matcher: Matcher
    stock: Decimal = Decimal(0)


def _resets_when_empty(factory: MatcherFactory) -> bool:
    return getattr(factory, "starts_afresh", False)


def _mark_reset_points(books: OrderedGroups) -> OrderedGroups:
    return compute_running_balances(books).derive(fresh=f"{IS_LOT} AND stock = 0")


def _run_matchers_on_batch(
    factory: MatcherFactory, batch: pa.RecordBatch, blocks: list[range], books: list
) -> pa.RecordBatch:
    def get_column(name: str) -> list:
        return (
            to_list(batch[name]) if name in batch.schema.names else [None] * len(batch)
        )

    moves = list(map(Movement, *map(get_column, Movement._fields)))
    sides = get_column("side")
    assets = get_column("asset")
    allocations: dict[tuple[int, str], tuple[Movement, Decimal]] = {}
    books[:] = [
        book or _BookState(factory(assets[block.start]))
        for book, block in zip(books, blocks)
    ]
    for book, block in zip(books, blocks):
        for row in block:
            if sides[row] == "lot":
                if not book.stock and _resets_when_empty(factory):
                    book.matcher = factory(assets[row])
                book.stock += moves[row].quantity
                book.matcher.acquire(moves[row])
                continue
            book.stock -= min(book.stock, moves[row].quantity)
            for lot, quantity in book.matcher.dispose(moves[row]):
                if quantity < 0:
                    raise ValueError(
                        f"the matcher lets {moves[row].refid!r} take {quantity} from {lot.refid!r}"
                    )
                if quantity:
                    allocations[row, lot.refid] = (
                        lot,
                        quantity + allocations.get((row, lot.refid), (lot, 0))[1],
                    )
    sales = batch.take(pa.array([row for row, _ in allocations], pa.int64()))
    lots = [lot for lot, _ in allocations.values()]
    return pa.record_batch(
        {
            **{column: sales[column] for column in (*BOOK_KEY, "refid")},
            "refid_foundings": pa.array([lot.refid for lot in lots], pa.string()),
            "quantity": pa.array(
                [quantity for _, quantity in allocations.values()],
                batch["quantity"].type,
            ),
            "time": sales["time"],
            "time_founding": pa.array([lot.time for lot in lots], batch["time"].type),
            "lot_price": pa.array([lot.price for lot in lots], batch["price"].type),
        }
    )


def run_matchers(moves: DataFrame, factory: MatcherFactory) -> DataFrame:
    """Run one matcher per book and return the allocations with their `lot_price`. `moves` must include `price`."""
    matcher_input = moves.select(
        *BOOK_KEY,
        "side",
        *(field for field in Movement._fields if field in moves.columns),
    )
    schema = to_struct_type({**ALLOCATIONS, "lot_price": PRICE})
    mark_resets = _mark_reset_points if _resets_when_empty(factory) else None
    return relay(
        propagate_size_stats(moves, matcher_input),
        BOOK_KEY,
        MATCH_ORDER,
        partial(_run_matchers_on_batch, factory),
        schema,
        mark_resets,
    )


class OpenLots:
    """Priority queue of lots and their remaining quantities. In a large book, most lots spill to shared storage."""

    def __init__(self):
        self._queue = SpillingPriorityQueue()

    def add(self, rank: Any, lot: Movement, remaining: Decimal | None = None) -> None:
        """Add a lot, optionally with only its `remaining` quantity. Equal ranks are consumed in insertion order."""
        self._queue.push(rank, (lot, lot.quantity if remaining is None else remaining))

    def take(
        self, needed: Decimal, is_void: Callable[[Movement], bool] | None = None
    ) -> Iterator[tuple[Movement, Decimal]]:
        """Consume up to `needed` units, lowest rank first, yielding (lot, quantity). Drop lots matching `is_void`."""
        while needed and self._queue:
            _, (lot, remaining) = self._queue.first()
            consumed = 0 if is_void and is_void(lot) else min(needed, remaining)
            if 0 < consumed < remaining:
                self._queue.replace_first((lot, remaining - consumed))
            else:
                self._queue.pop()
            if consumed:
                needed -= consumed
                yield lot, consumed


def paid_unit_cost(lot: Movement) -> Fraction | None:
    """Return the unit cost of a lot bought with euros, including any fee in the same asset, or None for other lots."""
    if lot.asset_sell not in EUROS:
        return None
    fee = (lot.fee or 0) if lot.fee_on == lot.asset_sell else 0
    return Fraction(fee - lot.amount_sell) / Fraction(lot.amount_buy)


class LongTermHighestCostFirst:
    """Tax-optimizing matcher: consumes lots held over 365 days first, by highest unit cost within each group.

    Lots with unknown cost come last in their group, and cost ties are broken newest first. Euros are matched in FIFO
    order.
    """

    holding_period = timedelta(days=365)
    preferences = dict.fromkeys(EUROS, OLDEST_FIRST)
    starts_afresh = True

    def __init__(self, asset: str):
        self._acquired = 0
        self._long_held = OpenLots()
        self._recent = OpenLots()
        # Short-term lots and the quantities consumed from them, both ordered by acquisition time and refid.
        self._maturing = SpillingPriorityQueue()
        self._taken = SpillingPriorityQueue()

    def acquire(self, lot: Movement) -> None:
        self._acquired += 1
        cost = paid_unit_cost(lot)
        # Rounding preserves order, so comparing floats first avoids most Fraction comparisons.
        cost_key = (1, 0, 0) if cost is None else (0, -float(cost), -cost)
        rank = (*cost_key, -self._acquired)
        self._recent.add(rank, lot)
        self._maturing.push((lot.time, lot.refid), (rank, lot))

    def dispose(self, sale: Movement) -> Iterator[tuple[Movement, Decimal]]:
        def is_long_term(lot: Movement) -> bool:
            return sale.time - lot.time > self.holding_period

        self._mature(is_long_term)
        needed = sale.quantity
        for lot, consumed in self._long_held.take(needed):
            needed -= consumed
            yield lot, consumed
        for lot, consumed in self._recent.take(needed, is_void=is_long_term):
            self._taken.push((lot.time, lot.refid), consumed)
            yield lot, consumed

    def _mature(self, is_long_term: Callable[[Movement], bool]) -> None:
        while self._maturing:
            lot_key, (rank, lot) = self._maturing.first()
            if not is_long_term(lot):
                return
            self._maturing.pop()
            remaining = lot.quantity
            while self._taken and self._taken.first()[0] == lot_key:
                remaining -= self._taken.pop()[1]
            if remaining:
                self._long_held.add(rank, lot, remaining)
