"""Build the inventory and cost report, which list each transaction with its funding lots.

Column names follow the two sides of a transaction. A `founding` is a funding lot. `buy_cost` is the value received
(a sale's proceeds); `sell_cost` is the acquisition value of the units sold (its cost basis).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lotledger.distributed.joins import anti_join, lookup_join, with_group_aggregates
from lotledger.functions.columns import derive, named, union_by_name, struct
from lotledger.functions.money import ratio, worth
from lotledger.operators.lots import match_books_fifo, movements
from lotledger.operators.pricing import with_cost_prices
from lotledger.schemas import (
    INVENTORY_COLUMNS,
    TRADE_KEY,
    TRANSACTION_COLUMNS,
    require_columns,
)
from lotledger.sources.scratch import materialize

_LOT_COLUMNS = {
    "refid_foundings": "lot.refid",
    "time_founding": "lot.time",
    "quantity_pct": f"-100 * {ratio('quantity', 'amount_sell')}",
}


def _fund_oldest_first(
    transactions: DataFrame, lot_fields: Sequence[str], costs: dict[str, str]
) -> DataFrame:
    """Attach FIFO funding lots, passing sale and lot columns through the matching step to avoid a join."""
    extra_columns = [
        column for column in transactions.columns if column not in (*TRADE_KEY, "time")
    ]
    books = match_books_fifo(
        movements(transactions, extra_columns),
        [column for column in extra_columns if column not in lot_fields],
    )
    sale_columns = {
        column: f"sale.{column}" for column in ("refid", "time", *extra_columns)
    }
    sales = books.where("sale IS NOT NULL").derive(
        **sale_columns, **_LOT_COLUMNS, **costs
    )
    sales = sales.keep("lot", "quantity", *sale_columns, *_LOT_COLUMNS, *costs)
    sale_rows = (
        sales.subtotals("refid", **{f"{cost}_agg": cost for cost in costs})
        if costs
        else sales.rows
    )
    return union_by_name(sale_rows, transactions.where("asset_sell IS NULL"))


def _fund_as_allocated(
    transactions: DataFrame,
    allocations: DataFrame,
    lot_fields: Sequence[str],
    costs: dict[str, str],
) -> DataFrame:
    allocated = allocations.select(*TRADE_KEY, "refid_foundings", "quantity")
    lots = transactions.select(
        "account_id",
        *named(refid_foundings="refid", lot=struct(["refid", "time", *lot_fields])),
    )
    joined = lookup_join(
        lookup_join(allocated, lots, ["account_id", "refid_foundings"]),
        transactions,
        TRADE_KEY,
    )
    sale_rows = derive(joined, **_LOT_COLUMNS, **costs)
    if costs:
        sale_rows = with_group_aggregates(
            materialize(sale_rows),
            TRADE_KEY,
            **{f"{cost}_agg": f"sum({cost})" for cost in costs},
        )
    return union_by_name(sale_rows, anti_join(transactions, allocated, TRADE_KEY))


def _attach_funding_lots(
    transactions: DataFrame,
    allocations: DataFrame | None,
    lot_fields: Sequence[str] = (),
    **costs: str,
) -> DataFrame:
    """Build the inventory with `lot_fields` in the `lot` struct, plus `costs` and their per-sale `_agg` totals."""
    require_columns(transactions, TRANSACTION_COLUMNS, "transactions")
    if allocations is None:
        return _fund_oldest_first(transactions, lot_fields, costs)
    return _fund_as_allocated(transactions, allocations, lot_fields, costs)


def build_inventory(
    transactions: DataFrame, allocations: DataFrame | None = None
) -> DataFrame:
    """Return one row per transaction and funding lot. A deposit or unfunded sale has one row with null lot columns.

    Lots are matched FIFO unless `allocations` from another strategy are provided.
    """
    return _attach_funding_lots(transactions, allocations).select(*INVENTORY_COLUMNS)


def find_unfunded_disposals(inventory: DataFrame) -> DataFrame:
    """Return the sales in an inventory or cost report that have no matching lot."""
    unfunded = inventory.where("asset_sell IS NOT NULL AND refid_foundings IS NULL")
    return unfunded.select(*TRADE_KEY, "time", "asset_sell", "amount_sell")


def cost_report(priced: DataFrame, allocations: DataFrame | None = None) -> DataFrame:
    """Build the inventory with proceeds, basis and fees in EUR from transactions priced by `with_cost_prices`.

    A lot's fee is prorated by the lot's share of the sale. The `_agg` columns sum over a transaction's lots, treating
    unpriced lots as 0, and are null if the transaction's own proceeds or fee have no price.
    """
    require_columns(priced, ["price_buy", "fee_price"], "priced transactions")
    costs = {
        "sell_cost": worth("quantity", "lot.price_buy"),
        "sell_fee_cost": f"quantity_pct / 100 * {worth('lot.fee', 'lot.fee_price')}",
    }
    totals = {
        f"{cost}_agg": f"if(buy_cost + buy_fee_cost IS NULL, NULL, coalesce({cost}_agg, 0))"
        for cost in costs
    }
    return _attach_funding_lots(
        priced, allocations, ["price_buy", "fee_price", "fee"], **costs
    ).select(
        *INVENTORY_COLUMNS,
        *named(
            price_sell="lot.price_buy",
            fee_price_sell="lot.fee_price",
            fee_sell="lot.fee",
            price_buy="price_buy",
            fee_price_buy="fee_price",
            fee_buy="fee",
            buy_cost=worth("amount_buy", "price_buy"),
            buy_fee_cost=worth("fee", "fee_price"),
        ),
        *costs,
        *named(**totals),
    )


def value_inventory(inventory: DataFrame, price_book: DataFrame) -> DataFrame:
    """Build a cost report from an existing inventory, reusing its lot matches regardless of strategy."""
    require_columns(inventory, INVENTORY_COLUMNS, "inventory")
    priced = with_cost_prices(
        inventory.select(*TRANSACTION_COLUMNS).distinct(), price_book
    )
    return cost_report(
        materialize(priced), inventory.where("refid_foundings IS NOT NULL")
    )
