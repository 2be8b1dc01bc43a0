"""Mark-to-market valuation of account holdings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import least

from lotledger.distributed.joins import lookup_join
from lotledger.distributed.ordered import OrderedGroups, Sum
from lotledger.functions import exact
from lotledger.functions.assets import EXEMPT_ASSETS
from lotledger.functions.columns import derive, is_in, named
from lotledger.functions.money import HALF_CENT, total, worth
from lotledger.functions.times import month_start
from lotledger.operators.ledger import BALANCE_CHANGE, deduplicate_entries, with_market
from lotledger.operators.lots import open_lots
from lotledger.operators.pricing import with_prices
from lotledger.schemas import BOOK_KEY, PRICE
from lotledger.sources.scratch import materialize
from lotledger.sources.sizes import propagate_size_stats

_LAST_PRICE = "max(struct(time, id, price)).price"


def latest_prices(ticks: DataFrame, asset_pairs: DataFrame) -> DataFrame:
    """Return each listed asset's current `price`: its pair's last trade price, or 1 if it has no pair."""
    last_prices = ticks.groupBy("pair").agg(*named(last_price=_LAST_PRICE))
    priced = lookup_join(asset_pairs, last_prices, ["pair"])
    return priced.selectExpr(
        "asset", f"if(pair IS NULL, cast(1 AS {PRICE}), last_price) AS price"
    )


def costed_open_lots(
    moves: DataFrame,
    price_book: DataFrame,
    exempt_assets: Sequence[str] = EXEMPT_ASSETS,
) -> DataFrame:
    """Return the open lots of taxable assets with their `lot_price`, defaulting to 0 if unknown."""
    taxable_moves = propagate_size_stats(
        moves, moves.where(f"NOT {is_in('asset', exempt_assets)}")
    )
    lots = with_prices(open_lots(taxable_moves), price_book, lot_price="asset")
    return derive(lots, lot_price=f"coalesce(lot_price, cast(0 AS {PRICE}))")


def unrealized_gains(lots: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute each book's unrealized gain by valuing its `costed_open_lots` at the `latest_prices`."""
    books = lots.groupBy(*BOOK_KEY).agg(
        *named(
            lots="count(*)",
            quantity="sum(quantity)",
            basis=total(worth("quantity", "lot_price")),
        )
    )
    priced = lookup_join(books, prices, ["asset"])
    return derive(
        priced, market_value=worth("quantity", "price"), gain="market_value - basis"
    )


def loss_harvest_plan(lots: DataFrame, prices: DataFrame) -> DataFrame:
    """For each book that can realize a loss, return how many open lots to sell now in FIFO order to maximize it."""
    priced = materialize(
        lookup_join(lots, prices, ["asset"]).where("price IS NOT NULL"),
        group_by=BOOK_KEY,
    )
    coarse, fine = exact.product_terms("quantity", "(price - lot_price)")
    running_totals = OrderedGroups.of(priced, BOOK_KEY, ["time", "refid"]).scan(
        lots=Sum("1"), sold=Sum("quantity"), coarse=Sum(coarse), fine=Sum(fine)
    )
    min_gain_expr = (
        f"min(struct({exact.amount('coarse', 'fine')} AS result, lots, sold))"
    )
    min_gains = running_totals.rows.groupBy(*BOOK_KEY, "price").agg(
        *named(best=min_gain_expr)
    )
    losses = min_gains.where(f"best.result < {exact.amount(str(-HALF_CENT), '0')}")
    return losses.selectExpr(
        *BOOK_KEY,
        "best.lots",
        "best.sold AS quantity",
        "price",
        f"{exact.to_double('best.result')} AS gain",
    )


def _forward_fill_months(
    changes: DataFrame, keys: Sequence[str], last_month: DataFrame
) -> DataFrame:
    """Forward-fill each row monthly until its key's next row. Expects at most one row per key and month."""
    next_change_expr = (
        f"lead(changed_in) OVER (PARTITION BY {', '.join(keys)} ORDER BY changed_in)"
    )
    spans = derive(changes, until=f"add_months({next_change_expr}, -1)")
    spans = spans.withColumn("until", least("until", last_month.scalar()))
    months_expr = (
        "if(changed_in <= until, sequence(changed_in, until, INTERVAL 1 MONTH), NULL)"
    )
    return spans.selectExpr("*", f"explode({months_expr}) AS month_start").drop(
        "changed_in", "until"
    )


def month_end_values(
    ledger: DataFrame, ticks: DataFrame, asset_pairs: DataFrame
) -> DataFrame:
    """Return each account's month-end market value for every month since its first entry."""
    month_columns = named(changed_in=month_start("time"))
    entries = deduplicate_entries(ledger.dropna(subset=["txid", "time", "asset"]))
    changes = materialize(
        entries.groupBy(*BOOK_KEY, *month_columns).agg(
            *named(change=f"sum({BALANCE_CHANGE})")
        )
    )
    last_month = changes.selectExpr("max(changed_in)")
    balances = derive(
        changes,
        holding="sum(change) OVER (PARTITION BY account_id, asset ORDER BY changed_in)",
    )
    holdings = with_market(
        _forward_fill_months(balances, BOOK_KEY, last_month), asset_pairs
    )
    closes = _forward_fill_months(
        ticks.groupBy("pair", *month_columns).agg(*named(close=_LAST_PRICE)),
        ["pair"],
        last_month,
    )
    priced = derive(
        lookup_join(holdings, closes, ["pair", "month_start"]),
        price="if(pricing = 'fiat', 1, close)",
    )
    return priced.groupBy("account_id", "month_start").agg(
        *named(
            assets="count_if(holding != 0)",
            unpriced="count_if(holding != 0 AND price IS NULL)",
            market_value=total(worth("holding", "price")),
        )
    )
