"""Annual exchange reporting of customer inflows and outflows by coin and category."""

from pyspark.sql import DataFrame

from lotledger.functions.assets import is_euro
from lotledger.functions.columns import derive, named, union_by_name
from lotledger.functions.money import total, worth
from lotledger.operators.lots import IS_LOT, movements_with_outflows
from lotledger.operators.pricing import with_prices
from lotledger.operators.transactions import pairs_to_transactions, select_outflows
from lotledger.schemas import TOTAL_QUANTITY

_CATEGORY = f"""
    CASE WHEN kind = 'outflow' THEN 'sent'
         WHEN NOT {IS_LOT} THEN if({is_euro("asset_buy")}, 'sold', 'swapped_out')
         WHEN asset_sell IS NULL THEN 'received'
         ELSE if({is_euro("asset_sell")}, 'bought', 'swapped_in')
    END"""
_IS_EURO_TRADE = "category IN ('bought', 'sold')"


def annual_activity(paired_legs: DataFrame, price_book: DataFrame) -> DataFrame:
    """Aggregate the `movements` count, `units` and EUR `gross_value` per account, year, coin and category.

    Coins are bought or sold for EUR, swapped in or out for other coins, or received or sent without consideration.
    Every movement counts in full, funded or not, and fees are ignored. EUR trades are valued at their EUR amount and
    other movements from the price book. Movements without a value contribute 0 and are counted as `unvalued`.
    """
    leg_columns = ("asset_buy", "amount_buy", "asset_sell", "amount_sell")
    movements_df = movements_with_outflows(
        pairs_to_transactions(paired_legs), select_outflows(paired_legs), leg_columns
    ).where(f"NOT {is_euro('asset')}")
    movements_df = derive(movements_df, category=_CATEGORY, tax_year="year(time)")
    euro_trades = derive(
        movements_df.where(_IS_EURO_TRADE),
        value=f"double(if({IS_LOT}, -amount_sell, amount_buy))",
    )
    priced = with_prices(
        movements_df.where(f"NOT {_IS_EURO_TRADE}"), price_book, price="asset"
    )
    valued = union_by_name(
        euro_trades, derive(priced, value=worth("quantity", "price"))
    )
    return valued.groupBy("account_id", "tax_year", "asset", "category").agg(
        *named(
            movements="count(*)",
            units=f"cast(sum(quantity) AS {TOTAL_QUANTITY})",
            gross_value=total("value"),
            unvalued="count_if(value IS NULL)",
        )
    )
