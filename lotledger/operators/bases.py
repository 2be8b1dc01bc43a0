"""Alternative cost basis methods, each compared per tax year with FIFO matching at market prices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lotledger.distributed.joins import semi_join, lookup_join
from lotledger.distributed.ordered import OrderedGroups, Sum
from lotledger.functions.assets import EXEMPT_ASSETS, is_euro
from lotledger.functions.columns import derive, named, union_by_name
from lotledger.functions.money import ratio, total, worth
from lotledger.operators.gains import (
    disposal_gains,
    is_taxable_sale,
    taxable_matches,
    taxable_movements,
)
from lotledger.operators.statements import ACCOUNT_YEAR, with_tax_year
from lotledger.operators.strategies import (
    HIGHEST_COST_FIRST,
    NEWEST_FIRST,
    OLDEST_FIRST,
    bases_by_strategy,
)
from lotledger.schemas import TRADE_KEY

_LOT_KEY = ("account_id", "refid_foundings")


def gains_at_paid_prices(
    priced: DataFrame, exempt: Sequence[str] = EXEMPT_ASSETS
) -> DataFrame:
    """Compute annual net gains with lots bought in EUR valued at their purchase price instead of market price."""
    paid_price = f"if({is_euro('asset_sell')}, {ratio('-amount_sell', 'amount_buy')}, price_buy) AS paid"
    sales = disposal_gains(
        taxable_matches(priced, exempt, [paid_price]),
        paid=total(worth("quantity", "lot.paid")),
    )
    by_year = with_tax_year(sales).groupBy(*ACCOUNT_YEAR)
    return by_year.agg(
        *named(
            disposals="count(*)",
            basis_market="sum(basis)",
            basis_paid="sum(paid)",
            net_gain="sum(net_gain + basis - paid)",
            gain_change="sum(basis - paid)",
        )
    )


def _validate_claims(
    priced: DataFrame, filed: DataFrame, exempt: Sequence[str]
) -> DataFrame:
    claims = filed.where("refid_foundings IS NOT NULL").select(
        *TRADE_KEY, "refid_foundings", "quantity"
    )
    sales = priced.where(is_taxable_sale(exempt)).selectExpr(
        *TRADE_KEY, "time", "asset_sell", "-amount_sell AS sold"
    )
    lot_columns = named(refid_foundings="refid", since="time", bought="amount_buy")
    joined = lookup_join(
        claims.join(sales, list(TRADE_KEY)),
        priced.select("account_id", "asset_buy", "price_buy", *lot_columns),
        _LOT_KEY,
    )
    is_valid = "asset_buy = asset_sell AND since < time AND quantity > 0 AND quantity <= sold AND quantity <= bought"
    validated = derive(joined, refused=f"({is_valid}) IS NOT TRUE")
    for keys, order_by, limit_col in (
        (TRADE_KEY, ("since", "refid_foundings"), "sold"),
        (_LOT_KEY, ("time", "refid"), "bought"),
    ):
        ordered_claims = OrderedGroups.saved(validated, keys, [*order_by, "quantity"])
        running_totals = ordered_claims.scan(
            so_far=Sum("if(refused, NULL, quantity)")
        ).rows
        validated = derive(
            running_totals, refused=f"refused OR so_far > {limit_col}"
        ).drop("so_far")
    return validated


def gains_as_filed(
    priced: DataFrame, filed: DataFrame, exempt: Sequence[str] = EXEMPT_ASSETS
) -> DataFrame:
    """Compare the claimed cost basis of filed taxable sales with their FIFO basis, per account and year.

    Every filed row is a claim, including duplicates. A claim is marked `refused`, and contributes no basis, at the
    first of these checks that it fails:

    1. Its quantity is positive, exceeds neither the sale nor the lot, and comes from an earlier lot of the asset sold.
    2. The sale's running total of claims that passed check 1, ordered by lot time and refid, does not exceed the sale.
    3. The lot's running total of claims that passed check 2, ordered by sale time and refid, does not exceed the lot.

    Claims for the same sale and lot are ordered by ascending quantity.
    """
    validated = derive(
        _validate_claims(priced, filed, exempt),
        claimed=worth("if(refused, 0, quantity)", "price_buy"),
    )
    fifo_gains = semi_join(
        disposal_gains(taxable_matches(priced, exempt)), filed, TRADE_KEY
    )
    combined = union_by_name(
        fifo_gains.select("account_id", "time", "basis"),
        validated.select("account_id", "time", "refused", "claimed"),
    )
    by_year = with_tax_year(combined).groupBy(*ACCOUNT_YEAR)
    counts = named(
        disposals="count(basis)", claims="count(refused)", refused="count_if(refused)"
    )
    totals = by_year.agg(
        *counts, *named(basis_filed=total("claimed"), basis_fifo=total("basis"))
    )
    return derive(totals, gain_change="basis_fifo - basis_filed")


def compare_strategies(
    priced: DataFrame, exempt: Sequence[str] = EXEMPT_ASSETS
) -> DataFrame:
    """Compute annual proceeds and cost basis under FIFO, LIFO, highest cost first (HIFO) and average cost."""
    movements_df = taxable_movements(priced, exempt, ["price_buy AS price"])
    strategies = {
        "basis_fifo": OLDEST_FIRST,
        "basis_lifo": NEWEST_FIRST,
        "basis_highest": HIGHEST_COST_FIRST,
    }
    sale_columns = ("account_id", "time")
    proceeds = priced.where(is_taxable_sale(exempt)).select(
        *sale_columns, *named(proceeds=worth("amount_buy", "price_buy"))
    )
    amounts = union_by_name(
        proceeds, bases_by_strategy(movements_df, strategies, average="basis_average")
    )
    sums = {
        column: total(column)
        for column in amounts.columns
        if column not in sale_columns
    }
    return with_tax_year(amounts).groupBy(*ACCOUNT_YEAR).agg(*named(**sums))
