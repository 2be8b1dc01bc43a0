"""Summaries by tax year, which is the UTC calendar year."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lotledger.distributed.ordered import OrderedGroups, Rows, Sum
from lotledger.functions.assets import EXEMPT_ASSETS
from lotledger.functions.columns import derive, named, union_by_name
from lotledger.functions.money import HALF_CENT, round_float_noise, total, worth
from lotledger.operators.gains import (
    BASIS,
    PRORATED_LOT_FEE,
    PROCEEDS,
    SALE_FEE,
    SHARE_OF_SALE,
    is_taxable_sale,
)
from lotledger.operators.pricing import with_prices
from lotledger.schemas import QUANTITY, TRADE_KEY

ACCOUNT_YEAR = ("account_id", "tax_year")
LONG_TERM = "INTERVAL 365 DAYS"

_TERM = f"CASE WHEN lot IS NULL THEN 'unfunded' WHEN sale.time > lot.time + {LONG_TERM} THEN 'long' ELSE 'short' END"


def with_tax_year(df: DataFrame) -> DataFrame:
    """Add a `tax_year` column derived from `time`."""
    return derive(df, tax_year="year(time)")


def annual_statements(sales: DataFrame, rewards: DataFrame) -> DataFrame:
    """Aggregate gains, losses and staking income by account and year, from `disposal_gains` and valued rewards."""
    events = union_by_name(
        sales.select("account_id", "time", "proceeds", "net_gain"),
        rewards.where("time IS NOT NULL").select("account_id", "time", "reward_price"),
    )
    by_year = with_tax_year(events).groupBy(*ACCOUNT_YEAR)
    return by_year.agg(
        *named(
            disposals="count(net_gain)",
            proceeds=total("proceeds"),
            gains=total("greatest(net_gain, 0)"),
            losses=total("greatest(0, -net_gain)"),
            net_gain=total("net_gain"),
            rewards="count_if(net_gain IS NULL)",
            staking_income=total("reward_price"),
        )
    )


def carry_losses_forward(statements: DataFrame) -> DataFrame:
    """Offset each year's gain by unused losses from prior years.

    The loss carryforward is the drawdown of the cumulative net gain from its running maximum.
    """
    # Each account has at most one row per year, so these window partitions stay small.
    prior_window, running_window = (
        frame.window(["account_id"], ["tax_year"])
        for frame in (Rows.BEFORE, Rows.SO_FAR)
    )
    cumulative = derive(statements, earned=f"coalesce(sum(net_gain) {prior_window}, 0)")
    carryforwards = derive(cumulative, loss_in=f"max(earned) {running_window} - earned")
    return carryforwards.select(
        *ACCOUNT_YEAR,
        "net_gain",
        "loss_in",
        *named(
            taxable_gain="greatest(0, net_gain - loss_in)",
            loss_out="greatest(0, loss_in - net_gain)",
        ),
    )


def tax_lot_lines(matches: DataFrame) -> DataFrame:
    """Build tax form lines: one per sale and lot, plus one for any unfunded remainder of a sale.

    Proceeds and sale fees are prorated by quantity, so a sale's lines sum to its net gain.
    """
    unfunded_quantity = f"""cast(
        CASE WHEN lot IS NULL THEN sale.quantity
             WHEN start + quantity = sale_stop THEN sale.quantity - (sale_stop - sale_start)
        END AS {QUANTITY})"""
    lines_expr = f"inline(array(struct(lot, quantity), struct(NULL AS lot, {unfunded_quantity} AS quantity)))"
    lines = matches.selectExpr("account_id", "asset", "sale", lines_expr).where(
        "quantity > 0"
    )
    return lines.select(
        "account_id",
        *named(
            tax_year="year(sale.time)",
            refid="sale.refid",
            refid_foundings="lot.refid",
            asset_sell="asset",
            quantity="quantity",
            acquired_at="lot.time",
            sold_at="sale.time",
            term=_TERM,
            proceeds=f"coalesce({PROCEEDS}, 0) * {SHARE_OF_SALE}",
            basis=f"coalesce({BASIS}, 0)",
            fees=f"coalesce({SALE_FEE}, 0) * {SHARE_OF_SALE} + coalesce({PRORATED_LOT_FEE}, 0)",
            gain="proceeds - basis - fees",
        ),
    )


def gains_by_holding_period(matches: DataFrame) -> DataFrame:
    """Split each year's gains before fees into short-term, long-term and unfunded."""
    by_term = tax_lot_lines(matches).groupBy(*ACCOUNT_YEAR, "term")
    return by_term.agg(
        *named(
            pieces="count(*)",
            proceeds="sum(proceeds)",
            basis="sum(basis)",
            gain="sum(proceeds - basis)",
        )
    )


def gains_cube(sales: DataFrame) -> DataFrame:
    """Aggregate gains across accounts by year and asset, with subtotals for each dimension and a grand total."""
    sums = named(proceeds="sum(proceeds)", net_gain="sum(net_gain)")
    per_account = (
        with_tax_year(sales)
        .groupBy(*ACCOUNT_YEAR, "asset_sell")
        .agg(*named(disposals="count(*)"), *sums)
    )
    cube = per_account.cube("tax_year", "asset_sell").agg(
        *named(
            level="elt(int(grouping_id()) + 1, 'year_asset', 'year', 'asset', 'total')",
            disposals="sum(disposals)",
            accounts="count(DISTINCT account_id)",
        ),
        *sums,
    )
    return cube.select(
        "level",
        "tax_year",
        "asset_sell",
        "disposals",
        "accounts",
        "proceeds",
        "net_gain",
    )


def top_accounts(sales: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` accounts per year, ranked by net gain rounded to cents.

    Spark applies the rank filter in each partition before the shuffle, so a year's accounts are not all shuffled to
    a single task.
    """
    totals = (
        with_tax_year(sales)
        .groupBy(*ACCOUNT_YEAR)
        .agg(*named(disposals="count(*)", net_gain="sum(net_gain)"))
    )
    rank = f"row_number() OVER (PARTITION BY tax_year ORDER BY round({round_float_noise('net_gain')}, 2) DESC, account_id)"
    ranked = derive(totals, position=rank).where(f"position <= {top_n}")
    return ranked.select("tax_year", "position", "account_id", "disposals", "net_gain")


def fee_summary(transactions: DataFrame, price_book: DataFrame) -> DataFrame:
    """Aggregate fees and rebates by account, year and fee asset."""
    priced_fees = with_prices(
        transactions.where("fee != 0"), price_book, fee_price="fee_on"
    )
    grouped = with_tax_year(priced_fees).groupBy(*ACCOUNT_YEAR, "fee_on")
    return grouped.agg(
        *named(
            transactions="count(*)",
            fee_total="sum(fee)",
            fee_value=total(worth("fee", "fee_price")),
            unpriced="count_if(fee_price IS NULL)",
            max_fee_pct="max(fee_pct)",
        )
    )


def find_restatements(old_sales: DataFrame, new_sales: DataFrame) -> DataFrame:
    """Return the account-years whose disposal count changed, or whose net gain changed by more than half a cent."""
    combined = union_by_name(
        old_sales.selectExpr("account_id", "time", "net_gain AS old"),
        new_sales.selectExpr("account_id", "time", "net_gain AS new"),
    )
    aggs = named(
        old_disposals="count(old)",
        new_disposals="count(new)",
        old_gain=total("old"),
        new_gain=total("new"),
    )
    yearly = derive(
        with_tax_year(combined).groupBy(*ACCOUNT_YEAR).agg(*aggs),
        change="new_gain - old_gain",
    )
    return yearly.where(
        f"old_disposals != new_disposals OR abs({round_float_noise('change')}) > {HALF_CENT}"
    )


def sample_disposals(
    transactions: DataFrame,
    seed: int,
    one_in_n: int = 20,
    exempt_assets: Sequence[str] = EXEMPT_ASSETS,
) -> DataFrame:
    """Sample 1/`one_in_n` of the taxable disposals, stratified by year and asset and rounded up per stratum.

    Disposals are ordered by a seeded hash of their key, so the sample does not depend on input row order.
    """
    stratum_key = ("tax_year", "asset_sell")
    population = transactions.where(is_taxable_sale(exempt_assets)).select(
        *TRADE_KEY, "time", "asset_sell", "amount_sell"
    )
    hashed = derive(
        with_tax_year(population), ticket=f"xxhash64({int(seed)}L, account_id, refid)"
    )
    ranked = OrderedGroups.saved(hashed, stratum_key, ["ticket", *TRADE_KEY]).scan(
        ahead=Sum("1", Rows.BEFORE), stratum_size=Sum("1", Rows.ALL)
    )
    sampled = ranked.rows.where(f"ahead * {one_in_n} < stratum_size")
    return sampled.select(
        *TRADE_KEY, *stratum_key, "time", "amount_sell", "stratum_size"
    )
