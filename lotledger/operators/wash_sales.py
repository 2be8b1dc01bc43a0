"""Wash sales: selling at a loss and repurchasing the same asset shortly before or after."""

from collections.abc import Sequence
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame

from lotledger.distributed.batches import to_list
from lotledger.distributed.ordered import Nearest, OrderedGroups, Rows, Sum
from lotledger.distributed.queues import SpillingPriorityQueue
from lotledger.distributed.ranges import with_range_sums
from lotledger.distributed.relay import relay
from lotledger.functions.assets import EXEMPT_ASSETS
from lotledger.functions.columns import derive
from lotledger.functions.money import HALF_CENT, round_float_noise, ratio, total
from lotledger.operators.gains import ASSET_SOLD_KEY, disposal_gains, taxable_matches
from lotledger.schemas import QUANTITY, TOTAL_QUANTITY, TRADE_KEY
from lotledger.sources.scratch import materialize
from lotledger.sources.sizes import propagate_size_stats

_IS_LOSS = f"{round_float_noise('net_gain')} < -{HALF_CENT}"
# Only lots that were paid for are purchases; deposits and rewards are not.
_PURCHASED = "asset_sell IS NOT NULL AS purchased"

_SALE_COLUMNS = (*TRADE_KEY, "time", "asset_sell", "quantity_sold", "net_gain")
_SALE_ORDER = ("time", "refid")
# Columns passed to `_DeferralState.settle` for each sale, in argument order.
_DEFERRAL_INPUT_COLUMNS = (
    "net_gain",
    "quantity_sold",
    "used",
    "left_in_own_lot",
    "bought_before",
    "bought",
)


def _with_purchases_in_window(
    sales: DataFrame, transactions: DataFrame, window_days: int
) -> DataFrame:
    purchases = transactions.where(
        "asset_sell IS NOT NULL AND amount_buy > 0"
    ).selectExpr("account_id", "asset_buy AS asset_sell", "time", "amount_buy")
    return with_range_sums(
        sales,
        purchases,
        ASSET_SOLD_KEY,
        f"INTERVAL {window_days} DAYS",
        purchases="1",
        bought="amount_buy",
    )


def flag_wash_sales(
    priced: DataFrame,
    window_days: int = 30,
    exempt_assets: Sequence[str] = EXEMPT_ASSETS,
) -> DataFrame:
    """Return sales at a loss with a purchase within `window_days`, not counting the sale itself or its matched lots."""
    matches = taxable_matches(
        priced,
        exempt_assets,
        [_PURCHASED, "asset_buy = asset_sell AND amount_buy > 0 AS circular"],
    )
    lot_in_window = (
        f"lot.purchased AND lot.time >= sale.time - INTERVAL {window_days} DAYS"
    )
    sales = disposal_gains(
        matches,
        own_purchases=f"count_if({lot_in_window}) + max(if(sale.circular, 1, 0))",
        own_bought=f"{total(f'if({lot_in_window}, lot.quantity, NULL)')} + max(if(sale.circular, sale.amount_buy, 0))",
    )
    with_purchases = _with_purchases_in_window(
        materialize(sales.where(_IS_LOSS)), priced, window_days
    )
    flagged = derive(
        with_purchases,
        repurchases="purchases - own_purchases",
        repurchased=f"cast(cast(bought AS {TOTAL_QUANTITY}) - own_bought AS {TOTAL_QUANTITY})",
        affected_loss=f"-net_gain * least(1, {ratio('repurchased', 'quantity_sold')})",
    )
    columns = (
        "asset_sell",
        "time",
        "net_gain",
        "repurchases",
        "repurchased",
        "affected_loss",
    )
    return flagged.where("repurchases > 0").select(*TRADE_KEY, *columns)


class _DeferralState:
    """Per-book state: the sold and claimed offsets into cumulative purchased units, and their deferred losses."""

    def __init__(self, sold_until: Decimal):
        self.sold_until = self.claimed_until = sold_until
        self.claims = SpillingPriorityQueue()

    def release(self, units: Decimal) -> float:
        """Advance the sold offset by `units` and return the losses deferred into those units."""
        sold_from, self.sold_until, released_loss = (
            self.sold_until,
            self.sold_until + units,
            0.0,
        )
        while self.claims and self.claims.first()[0] < self.sold_until:
            start, (stop, unit_loss) = self.claims.first()
            released_loss += (
                float(min(stop, self.sold_until) - max(start, sold_from)) * unit_loss
            )
            if stop > self.sold_until:
                break
            self.claims.pop()
        return released_loss

    def settle(
        self,
        net_gain: float,
        sold: Decimal,
        consumed: Decimal,
        lot_remainder: Decimal,
        bought_before_window: Decimal,
        bought_in_window: Decimal,
    ) -> tuple[Decimal, float]:
        """Process the next sale and return its replacement quantity and basis adjustment."""
        basis_added = self.release(consumed)
        start = max(
            self.claimed_until, bought_before_window, self.sold_until + lot_remainder
        )
        replaced = min(sold, bought_before_window + bought_in_window - start)
        if replaced <= 0 or round(net_gain - basis_added, 10) >= -HALF_CENT:
            return Decimal(0), basis_added
        self.claimed_until = start + replaced
        self.claims.push(
            start, (self.claimed_until, (basis_added - net_gain) / float(sold))
        )
        return replaced, basis_added


def _mark_deferral_boundaries(books: OrderedGroups) -> OrderedGroups:
    """Flag sales that are independent of prior deferrals, as all units that earlier sales could claim are sold."""
    claim_end = "bought_before + bought"
    claim_start = "used_before + used + left_in_own_lot"
    scanned = books.scan(
        claimable=Nearest(
            f"if(bought > 0 AND {claim_end} > {claim_start}, {claim_end}, NULL)",
            Rows.BEFORE,
        )
    )
    return scanned.derive(fresh="coalesce(claimable, 0) <= used_before")


def _apply_deferrals(
    batch: pa.RecordBatch, books: list[range], states: list
) -> pa.RecordBatch:
    sales = list(zip(*(to_list(batch[column]) for column in _DEFERRAL_INPUT_COLUMNS)))
    states[:] = [
        state or _DeferralState(batch["used_before"][book.start].as_py())
        for book, state in zip(books, states)
    ]
    replaced, basis_added = zip(
        *(
            state.settle(*sales[row_idx])
            for book, state in zip(books, states)
            for row_idx in book
        )
    )
    result = batch.select(_SALE_COLUMNS).append_column(
        "replaced", pa.array(replaced, batch["quantity_sold"].type)
    )
    return result.append_column("basis_added", pa.array(basis_added, pa.float64()))


def defer_wash_losses(
    priced: DataFrame,
    window_days: int = 30,
    exempt_assets: Sequence[str] = EXEMPT_ASSETS,
) -> DataFrame:
    """Restate every taxable sale, deferring wash-sale losses into the basis of the replacement units.

    Sales are processed in time order. A sale that is a loss after including `basis_added` claims the earliest
    unclaimed units purchased within `window_days` and still held after the sale, excluding its own lots. Each unit
    replaces at most one sold unit. The `replaced` share of the loss is reported as `loss_deferred` and added to the
    basis when those units are sold. Losses are therefore conserved: each is either recognized in an `adjusted_gain`
    or remains deferred in open lots.
    """
    lot_remainder = f"cast(lot_stop - start - quantity AS {QUANTITY})"
    sales = disposal_gains(
        taxable_matches(priced, exempt_assets, [_PURCHASED]),
        used=total("if(lot.purchased, quantity, NULL)"),
        left_in_own_lot=total(f"if(lot.purchased, {lot_remainder}, NULL)"),
    )
    with_purchases = _with_purchases_in_window(
        materialize(sales), priced, window_days
    ).select(*dict.fromkeys([*_SALE_COLUMNS, *_DEFERRAL_INPUT_COLUMNS]))
    with_purchases = materialize(with_purchases, group_by=ASSET_SOLD_KEY)
    with_offsets = (
        OrderedGroups.of(with_purchases, ASSET_SOLD_KEY, _SALE_ORDER)
        .scan(used_before=Sum("used", Rows.BEFORE))
        .rows
    )
    with_offsets = derive(
        with_offsets,
        **{
            column: f"cast({column} AS {TOTAL_QUANTITY})"
            for column in ("used_before", *_DEFERRAL_INPUT_COLUMNS[2:])
        },
    )
    schema = with_purchases.selectExpr(
        *_SALE_COLUMNS, "quantity_sold AS replaced", "0D AS basis_added"
    ).schema
    # Whether a sale is a loss depends on earlier deferrals into its basis, so dependent sales are processed sequentially.
    return derive(
        relay(
            propagate_size_stats(with_purchases, with_offsets),
            ASSET_SOLD_KEY,
            _SALE_ORDER,
            _apply_deferrals,
            schema,
            _mark_deferral_boundaries,
        ),
        loss_deferred=f"if(replaced > 0, (basis_added - net_gain) * {ratio('replaced', 'quantity_sold')}, 0)",
        adjusted_gain="net_gain - basis_added + loss_deferred",
    )
