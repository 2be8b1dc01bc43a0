"""Realized gains per disposal and per asset sold.

Per-asset totals support two arithmetic modes:

* `default` follows the cost report. The sale fee is added to proceeds, a lot's fee is prorated by its share of each
  sale, a sale with unpriced proceeds or fee has no basis, and sales are deduplicated on proceeds, basis and both fees.
* `corrected` subtracts the sale fee, prorates a lot's fee over the whole lot, and counts every sale.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, GroupedData

from lotledger.distributed.joins import semi_join, lookup_join
from lotledger.errors import InputError
from lotledger.functions import exact
from lotledger.functions.assets import EXEMPT_ASSETS
from lotledger.functions.columns import derive, is_in, named, union_by_name
from lotledger.functions.money import ratio, total, worth
from lotledger.operators.lots import match_oldest_first, movements
from lotledger.schemas import INVENTORY_COLUMNS, TRADE_KEY, require_columns
from lotledger.sources.scratch import materialize
from lotledger.sources.sizes import propagate_size_stats

Arithmetic = Literal["default", "corrected"]

ASSET_SOLD_KEY = ("account_id", "asset_sell")

# Per-match valuation expressions, for use on the output of `taxable_matches`.
PROCEEDS = worth("sale.amount_buy", "sale.price_buy")
SALE_FEE = worth("sale.fee", "sale.fee_price")
BASIS = worth("quantity", "lot.price_buy")
SHARE_OF_SALE = ratio("quantity", "sale.quantity")
PRORATED_LOT_FEE = (
    f"{worth('lot.fee', 'lot.fee_price')} * {ratio('quantity', 'lot.quantity')}"
)

_AMOUNTS = ("proceeds", "sale_fee", "basis", "lot_fee")
_COST_FACTORS = ("amount_buy", "price_buy", "fee", "fee_price")
_FULLY_PRICED = " AND ".join(f"{factor} IS NOT NULL" for factor in _COST_FACTORS)
# Aggregates over a sale's matches, and the `_AMOUNTS` derived from them in default mode.
_LOT_TOTALS = {
    "cost": total(BASIS),
    "fee_share": total(f"{worth('lot.fee', 'lot.fee_price')} * {SHARE_OF_SALE}"),
    "first_lot": "min(lot.time)",
}
_SALE_AMOUNTS = {
    "proceeds": worth("amount_buy", "price_buy"),
    "sale_fee": worth("fee", "fee_price"),
    "basis": f"if({_FULLY_PRICED}, cost, NULL)",
    "lot_fee": f"if({_FULLY_PRICED}, fee_share, NULL)",
}
_DEDUP_AGGREGATES = {
    "time": "max(time)",
    "first_lot": "min(first_lot)",
    **{name: f"coalesce(max({name}), 0)" for name in _AMOUNTS},
}


def is_taxable_sale(exempt: Sequence[str]) -> str:
    """Build a SQL predicate matching transactions that sell a non-exempt asset."""
    return f"asset_sell IS NOT NULL AND NOT {is_in('asset_sell', exempt)}"


def taxable_movements(
    priced: DataFrame,
    exempt: Sequence[str] = EXEMPT_ASSETS,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the movements of non-exempt assets for transactions priced by `with_cost_prices`."""
    require_columns(priced, _COST_FACTORS, "priced transactions")
    movements_df = movements(priced, [*_COST_FACTORS, *extra_columns])
    return propagate_size_stats(
        movements_df, movements_df.where(f"NOT {is_in('asset', exempt)}")
    )


def taxable_matches(
    priced: DataFrame,
    exempt: Sequence[str] = EXEMPT_ASSETS,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the FIFO matches for every taxable sale, with the amounts and prices of both the sale and the lot."""
    return match_oldest_first(taxable_movements(priced, exempt, extra_columns)).where(
        "sale IS NOT NULL"
    )


def _group_by_sale(matches: DataFrame) -> GroupedData:
    sale_columns = {
        column: f"sale.{column}" for column in ("refid", "time", *_COST_FACTORS)
    }
    flattened = derive(
        matches, asset_sell="asset", quantity_sold="sale.quantity", **sale_columns
    )
    return flattened.groupBy(*ASSET_SOLD_KEY, "quantity_sold", *sale_columns)


def disposal_gains(matches: DataFrame, **extra_aggs: str) -> DataFrame:
    """Compute each sale's proceeds, basis, fees and gain, plus any `extra_aggs` over its matches.

    Unpriced amounts and unfunded units count as 0. `gross_gain` is before fees, and null unless the sale is fully priced.
    """
    sales = _group_by_sale(matches).agg(
        *named(basis=total(BASIS), lot_fee=total(PRORATED_LOT_FEE), **extra_aggs)
    )
    valued = derive(
        sales,
        proceeds=f"coalesce({worth('amount_buy', 'price_buy')}, 0)",
        sale_fee=f"coalesce({worth('fee', 'fee_price')}, 0)",
        gross_gain=f"if({_FULLY_PRICED}, proceeds - basis, NULL)",
        net_gain="proceeds - basis - sale_fee - lot_fee",
    )
    return valued.select(
        *TRADE_KEY,
        "time",
        "asset_sell",
        "quantity_sold",
        "gross_gain",
        *_AMOUNTS,
        "net_gain",
        *extra_aggs,
    )


def _aggregate_lot_costs(matches: DataFrame) -> DataFrame:
    """Sum lot costs and fees per sale, both as doubles and as exact-arithmetic terms."""
    exact_terms = (
        *exact.product_terms("quantity", "lot.price_buy"),
        *exact.weighted_digits(
            *exact.product_terms("lot.fee", "lot.fee_price"), "quantity"
        ),
    )
    return _group_by_sale(matches).agg(
        *named(
            **_LOT_TOTALS,
            fee_of_units=total(PRORATED_LOT_FEE),
            **dict(
                zip(
                    ("coarse", "fine", "high", "middle", "low"), map(total, exact_terms)
                )
            ),
        )
    )


def _distinct_sales(matches: DataFrame) -> DataFrame:
    """Deduplicate sales on the four default-mode amounts, adding `corrected_` sums that include the duplicates.

    Amounts of any magnitude are compared exactly, since doubles could merge distinct sales or miss true duplicates.
    """
    sales = derive(
        _aggregate_lot_costs(matches),
        **_SALE_AMOUNTS,
        **exact.long_division("fee_quotient", "high", "middle", "low", "quantity_sold"),
    )
    dedup_key = named(
        exact_proceeds=exact.amount(*exact.product_terms("amount_buy", "price_buy")),
        exact_sale_fee=exact.amount(*exact.product_terms("fee", "fee_price")),
        exact_costs=f"if({_FULLY_PRICED}, struct({exact.amount('coarse', 'fine')}, fee_quotient), NULL)",
    )
    groups = sales.groupBy(*ASSET_SOLD_KEY, *dedup_key)
    corrected = zip(_AMOUNTS, ("proceeds", "sale_fee", "cost", "fee_of_units"))
    return groups.agg(
        *named(
            **_DEDUP_AGGREGATES,
            **{f"corrected_{name}": total(column) for name, column in corrected},
        )
    )


def _deduplicate_materialized_sales(matches: DataFrame) -> DataFrame:
    """Compute the same four amounts as `_distinct_sales`, optimized for matches that are cheap to read twice.

    Duplicates have equal proceeds, even after Spark rounds the decimal product. The expensive exact comparison is
    therefore only needed for sales that share their rounded proceeds with another sale.
    """
    blocking_key = (*ASSET_SOLD_KEY, "rounded_proceeds")
    sales = _group_by_sale(matches).agg(*named(**_LOT_TOTALS))
    valued = derive(
        sales, **_SALE_AMOUNTS, rounded_proceeds="try_multiply(amount_buy, price_buy)"
    )
    groups = materialize(
        valued.groupBy(*blocking_key).agg(*named(**_DEDUP_AGGREGATES, sales="count(*)"))
    )
    keyed = derive(
        matches,
        asset_sell="asset",
        rounded_proceeds="try_multiply(sale.amount_buy, sale.price_buy)",
    )
    deduplicated = _distinct_sales(
        semi_join(keyed, groups.where("sales > 1"), blocking_key)
    )
    return union_by_name(groups.where("sales = 1"), deduplicated).select(
        *ASSET_SOLD_KEY, *_DEDUP_AGGREGATES
    )


def _asset_total_exprs(fee_sign: str, prefix: str = "") -> dict[str, str]:
    proceeds, sale_fee, basis, lot_fee = (prefix + name for name in _AMOUNTS)
    return {
        "buy_cost": f"sum({proceeds} {fee_sign} {sale_fee})",
        "buy_fee_cost": f"sum({sale_fee})",
        "sell_cost": f"sum({basis} + {lot_fee})",
        "sell_fee_cost": f"sum({lot_fee})",
        "sell_time": "max(time)",
        "buy_time": "min(first_lot)",
        "gain": f"sum({proceeds} - {basis} {fee_sign} {sale_fee} - {lot_fee})",
    }


def realized_gains(matches: DataFrame, arithmetic: Arithmetic = "default") -> DataFrame:
    """Compute the reportable gain per account and asset sold, across all years.

    `buy_cost` is the proceeds and `sell_cost` the basis, each including its fees. `sell_time` is the latest sale and
    `buy_time` the earliest lot used.
    """
    if arithmetic == "default":
        sales = _distinct_sales(matches)
        totals = _asset_total_exprs("+")
    elif arithmetic == "corrected":
        sales = disposal_gains(matches, first_lot="min(lot.time)")
        totals = _asset_total_exprs("-")
    else:
        raise InputError(f"unknown arithmetic: {arithmetic}")
    return sales.groupBy(*ASSET_SOLD_KEY).agg(*named(**totals))


def compare_arithmetic(matches: DataFrame) -> DataFrame:
    """Return the corrected gains, with their difference from the default gains as `gain_change`."""
    default = _asset_total_exprs("+")
    corrected = _asset_total_exprs("-", "corrected_")
    gain_change = f"{corrected['gain']} - {default['gain']}"
    return (
        _distinct_sales(matches)
        .groupBy(*ASSET_SOLD_KEY)
        .agg(*named(**corrected, gain_change=gain_change))
    )


def gains_from_report(
    report: DataFrame,
    exempt: Sequence[str] = EXEMPT_ASSETS,
    arithmetic: Arithmetic = "default",
) -> DataFrame:
    """Compute `realized_gains` from a cost report built with any lot-matching strategy. The report is read twice."""
    require_columns(
        report,
        [*INVENTORY_COLUMNS, "price_buy", "fee_price_buy", "price_sell", "fee_sell"],
        "cost report",
    )
    sales = report.where(is_taxable_sale(exempt))
    if arithmetic == "corrected":
        lot_sizes = report.selectExpr(
            "account_id", "refid AS refid_foundings", "amount_buy AS lot_size"
        ).distinct()
        sales = lookup_join(sales, lot_sizes, ["account_id", "refid_foundings"])
    else:
        sales = derive(sales, lot_size="NULL")
    sale_fields = "refid, time, -amount_sell AS quantity, amount_buy, price_buy, fee, fee_price_buy AS fee_price"
    lot_fields = """time_founding AS time, lot_size AS quantity,
        price_sell AS price_buy, fee_sell AS fee, fee_price_sell AS fee_price"""
    matches = sales.selectExpr(
        "account_id",
        "asset_sell AS asset",
        f"struct({sale_fields}) AS sale",
        f"struct({lot_fields}) AS lot",
        "quantity",
    )
    if arithmetic == "default":
        return (
            _deduplicate_materialized_sales(matches)
            .groupBy(*ASSET_SOLD_KEY)
            .agg(*named(**_asset_total_exprs("+")))
        )
    return realized_gains(matches, arithmetic)
