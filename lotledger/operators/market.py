"""Market data: candle aggregation, tick data quality checks and execution slippage."""

from pyspark.sql import DataFrame

from lotledger.distributed.copies import deduplicate
from lotledger.distributed.joins import lookup_join
from lotledger.distributed.ordered import OrderedGroups, Rows, Sum
from lotledger.distributed.ranges import with_range_sums
from lotledger.functions import exact
from lotledger.functions.assets import is_base_currency
from lotledger.functions.columns import derive, named
from lotledger.functions.money import ratio
from lotledger.functions.times import from_epoch, minute_epoch, period_epoch
from lotledger.operators.ledger import with_market
from lotledger.schemas import TRADE_KEY
from lotledger.sources.scratch import materialize

TICK_KEY = ("pair", "id")

# Bucket size for the rolling median. Buckets overlap at the boundaries so each tick can be compared to its neighbours.
_TICKS_PER_BUCKET = 1000


def deduplicate_ticks(ticks: DataFrame) -> DataFrame:
    """Deduplicate ticks by pair and id. Also supports streaming DataFrames."""
    return deduplicate(ticks.select(*TICK_KEY, "time", "price", "volume"), TICK_KEY)


def minute_candles(ticks: DataFrame) -> DataFrame:
    """Aggregate ticks into one candle per pair and traded minute. Also supports streaming DataFrames."""
    by_minute = deduplicate_ticks(ticks).groupBy(
        "pair", *named(timestamp=minute_epoch("time"))
    )
    return by_minute.agg(
        *named(
            open="min(struct(time, id, price)).price",
            high="max(price)",
            low="min(price)",
            close="max(struct(time, id, price)).price",
            volume="sum(volume)",
            trades="count(*)",
        )
    )


def daily_candles(candles: DataFrame) -> DataFrame:
    """Aggregate candles by day, forward-filling days without trades with the previous close."""
    by_day = candles.where(f"NOT {is_base_currency('asset')}").groupBy(
        "asset", *named(traded_on="date_from_unix_date(int(timestamp div 86400))")
    )
    daily = by_day.agg(
        *named(
            open="min_by(open, timestamp)",
            high="max(high)",
            low="min(low)",
            close="max_by(close, timestamp)",
            volume="sum(volume)",
            trades="sum(trades)",
            candles="count(*)",
        )
    )
    # There is at most one row per asset and day, so window partition size is bounded by the number of days.
    until_expr = "coalesce(lead(traded_on) OVER (PARTITION BY asset ORDER BY traded_on) - 1, traded_on)"
    filled = derive(daily, until=until_expr).selectExpr(
        "*", "explode(sequence(traded_on, until)) AS day"
    )
    fill_values = {
        "open": "close",
        "high": "close",
        "low": "close",
        "close": "close",
        "volume": 0,
        "trades": 0,
        "candles": 0,
    }
    value_exprs = (
        f"if(day = traded_on, {column}, {value}) AS {column}"
        for column, value in fill_values.items()
    )
    return filled.selectExpr("asset", "day", *value_exprs)


def find_tick_gaps(
    ticks: DataFrame, ledger: DataFrame, asset_pairs: DataFrame, hours: int = 6
) -> DataFrame:
    """Find gaps longer than `hours` between a pair's ticks and count the ledger entries priced across each gap.

    Such a gap cannot fit within a period of `hours`, so only the first and last tick of each period are needed.
    """
    minutes = hours * 60
    periods = ticks.groupBy("pair", *named(period=period_epoch("time", minutes))).agg(
        *named(gap_end="min(time)", latest="max(time)")
    )
    gaps = periods.selectExpr(
        "pair",
        "lag(latest) OVER (PARTITION BY pair ORDER BY period) AS gap_start",
        "gap_end",
    )
    gaps = gaps.where(f"gap_end > gap_start + INTERVAL {hours} HOURS")
    gap_periods_expr = f"sequence({period_epoch('gap_start', minutes)}, {period_epoch('gap_end', minutes)}, {minutes * 60})"
    entries = derive(
        with_market(ledger.select(*TRADE_KEY, "time", "asset"), asset_pairs).where(
            "pair IS NOT NULL"
        ),
        period=period_epoch("time", minutes),
        minute_start=from_epoch(minute_epoch("time")),
    )
    candidates = entries.join(
        gaps.selectExpr("*", f"explode({gap_periods_expr}) AS period"),
        ["pair", "period"],
    )
    gap_entries = (
        candidates.where("minute_start > gap_start AND minute_start <= gap_end")
        .drop("period")
        .distinct()
    )
    counts = gap_entries.groupBy("pair", "gap_start").agg(
        *named(entries="count(*)", accounts="count(DISTINCT account_id)")
    )
    return lookup_join(gaps, counts, ["pair", "gap_start"]).fillna(
        0, ["entries", "accounts"]
    )


def find_price_spikes(
    ticks: DataFrame, neighbours: int = 5, factor: float = 1.25
) -> DataFrame:
    """Find ticks above or below the rolling median price by a ratio greater than `factor`.

    The window covers the tick itself and `neighbours` ticks on each side.
    """
    trades = materialize(
        ticks.select(*TICK_KEY, "time", "price").distinct(), group_by=["pair"]
    )
    numbered = (
        OrderedGroups.of(trades, ["pair"], ["time", "id"])
        .scan(seq=Sum("1", Rows.BEFORE))
        .rows
    )
    buckets_expr = f"sequence((seq - {neighbours}) div {_TICKS_PER_BUCKET}, (seq + {neighbours}) div {_TICKS_PER_BUCKET})"
    window_spec = f"PARTITION BY pair, stretch ORDER BY seq ROWS BETWEEN {neighbours} PRECEDING AND {neighbours} FOLLOWING"
    windowed = derive(
        numbered.selectExpr("*", f"explode({buckets_expr}) AS stretch"),
        prices=f"collect_list(price) OVER ({window_spec})",
    )
    full_windows = windowed.where(
        f"stretch = seq div {_TICKS_PER_BUCKET} AND size(prices) = {2 * neighbours + 1}"
    )
    medians = full_windows.selectExpr(
        *trades.columns, f"get(sort_array(prices), {neighbours}) AS median_price"
    )
    return medians.where(
        f"price > {factor} * median_price OR {factor} * price < median_price"
    )


def execution_slippage(
    transactions: DataFrame, ticks: DataFrame, asset_pairs: DataFrame, minutes: int = 5
) -> DataFrame:
    """Compare each euro trade's execution price with the market VWAP within `minutes` before and after it."""
    is_buy = is_base_currency("asset_sell")
    trades = transactions.where(
        f"amount_buy > 0 AND {is_buy} != {is_base_currency('asset_buy')}"
    ).select(
        *TRADE_KEY,
        "time",
        *named(
            asset=f"if({is_buy}, asset_buy, asset_sell)",
            side=f"if({is_buy}, 'buy', 'sell')",
            paid_price=f"if({is_buy}, {ratio('-amount_sell', 'amount_buy')}, {ratio('amount_buy', '-amount_sell')})",
        ),
    )
    listed_trades = materialize(
        with_market(trades, asset_pairs).where("pair IS NOT NULL")
    )
    coarse, fine = exact.product_terms("volume", "price")
    sum_exprs = {"ticks": "1", "traded": "volume", "coarse": coarse, "fine": fine}
    windowed = with_range_sums(
        listed_trades,
        deduplicate_ticks(ticks),
        ["pair"],
        f"INTERVAL {minutes} MINUTES",
        **sum_exprs,
    )
    compared = derive(
        windowed,
        market_price=ratio("double(coarse) + double(fine)", "traded"),
        price_ratio=ratio("paid_price", "market_price"),
    )
    return compared.select(
        *TRADE_KEY,
        "asset",
        "side",
        "paid_price",
        "ticks",
        "market_price",
        "price_ratio",
    )
