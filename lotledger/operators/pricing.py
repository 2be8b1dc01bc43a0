"""EUR pricing of ledger entries from stored prices, market trades (ticks) and candles."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lotledger.distributed.asof import asof_join
from lotledger.distributed.blocks import Cuts
from lotledger.distributed.joins import semi_join, anti_join, lookup_join
from lotledger.distributed.threads import run_concurrently
from lotledger.functions.assets import is_base_currency
from lotledger.functions.columns import derive, named, union_by_name
from lotledger.functions.money import ratio, worth
from lotledger.functions.times import from_epoch, minute_epoch, whole_seconds
from lotledger.operators.ledger import with_market
from lotledger.schemas import PRICE, PRICE_KEY, TRADE_KEY, require_columns
from lotledger.sources.scratch import materialize

ENTRY_KEY = (*TRADE_KEY, "time", "asset")
# Bucketing key of a saved price book. All prices needed by one transaction share this key.
ACCOUNT_TIME_KEY = ("time", "account_id")
# Relative deviation from the stored price above which a source's price is counted in `far`.
DEVIATION_THRESHOLD = "0.01"

# There is at most one quote per minute; as-of joins search them in hourly buckets.
_SEARCH_SECONDS = 3600


def price_ranges(stored_prices: DataFrame) -> DataFrame:
    """Return the `low` and `high` stored price per account, asset and time. They differ where prices conflict."""
    validated = require_columns(
        stored_prices, [*PRICE_KEY, "price", "time_nearest"], "prices"
    )
    return (
        validated.dropna(subset=["asset", "time", "price"])
        .groupBy(*PRICE_KEY)
        .agg(
            *named(
                low="min(price)", high="max(price)", time_nearest="min(time_nearest)"
            )
        )
    )


def select_unambiguous_prices(ranges: DataFrame) -> DataFrame:
    """Select the keys in `price_ranges` that have a single distinct price."""
    return ranges.where("low = high").selectExpr(
        *PRICE_KEY, "low AS price", "time_nearest"
    )


def price_book(stored_prices: DataFrame) -> DataFrame:
    """Return one price per account, asset and time. Keys with conflicting prices are dropped and count as unpriced."""
    return select_unambiguous_prices(price_ranges(stored_prices))


def find_conflicting_prices(stored_prices: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the stored rows with conflicting prices for the same key, given their `price_ranges`."""
    conflicting_keys = materialize(ranges.where("low < high").select(*PRICE_KEY))
    return semi_join(
        stored_prices.where("price IS NOT NULL"), conflicting_keys, PRICE_KEY
    )


def price_conflicts(stored_prices: DataFrame) -> DataFrame:
    """Return the distinct price count and price range for each key with conflicting stored prices."""
    by_key = find_conflicting_prices(
        stored_prices, price_ranges(stored_prices)
    ).groupBy(*PRICE_KEY)
    return by_key.agg(
        *named(prices="count(DISTINCT price)", low="min(price)", high="max(price)")
    )


def with_prices(rows: DataFrame, book: DataFrame, **assets: str) -> DataFrame:
    """Add a price column for each `name="asset column"`, joining on account, asset and exact time."""
    require_columns(book, [*PRICE_KEY, "price"], "prices")
    for price_column, asset_column in assets.items():
        prices = book.selectExpr(
            "account_id", f"asset AS {asset_column}", "time", f"price AS {price_column}"
        )
        rows = lookup_join(rows, prices, ["account_id", asset_column, "time"])
    return rows


def with_bucketed_prices(
    transactions: DataFrame, book: DataFrame, **assets: str
) -> DataFrame:
    """Add prices like `with_prices`, from a price book bucketed by `ACCOUNT_TIME_KEY`.

    The book is not shuffled, and the transactions are shuffled only once. Each bucket runs as one task, so skewed keys
    with many transactions and few prices fall back to a regular join.
    """
    cuts = Cuts.find(transactions, ACCOUNT_TIME_KEY, ["refid"], spread=False)
    rows, skewed_rows = cuts.separate(transactions) if cuts else (transactions, None)
    for price_column, asset_column in assets.items():
        prices = book.selectExpr(
            *(f"{key} AS _{key}" for key in PRICE_KEY), f"price AS {price_column}"
        )
        # Compare assets with <= and >=: an equality would add a third join key and shuffle both sides.
        condition = f"time = _time AND account_id = _account_id AND {asset_column} <= _asset AND {asset_column} >= _asset"
        rows = rows.join(prices, expr(condition), "left").select(
            *rows.columns, price_column
        )
    return (
        union_by_name(rows, with_prices(skewed_rows, cuts.separate(book)[1], **assets))
        if cuts
        else rows
    )


def with_cost_prices(transactions: DataFrame, book: DataFrame) -> DataFrame:
    """Add the prices needed for cost basis: `price_buy` for the asset received and `fee_price` for the fee asset."""
    fee_in_buy_asset = "fee_on <=> asset_buy"
    fee_priced = with_prices(
        transactions.where(f"NOT {fee_in_buy_asset}"), book, fee_price="fee_on"
    )
    priced = with_prices(
        union_by_name(fee_priced, transactions.where(fee_in_buy_asset)),
        book,
        price_buy="asset_buy",
    )
    return priced.selectExpr(
        *transactions.columns,
        "price_buy",
        f"if({fee_in_buy_asset}, price_buy, fee_price) AS fee_price",
    )


def value_transactions(
    transactions: DataFrame, book: DataFrame, join_prices: Callable = with_prices
) -> DataFrame:
    """Add the price and value of each transaction's buy leg, sell leg and fee at the transaction time."""
    return derive(
        join_prices(transactions, book, price_buy="asset_buy", price_sell="asset_sell"),
        fee_price="if(fee_on = asset_buy, price_buy, price_sell)",
        value_buy=worth("amount_buy", "price_buy"),
        value_sell=worth("-amount_sell", "price_sell"),
        fee_value=worth("fee", "fee_price"),
    )


def price_keys(ledger: DataFrame) -> DataFrame:
    """Return the ledger's distinct (account, asset, time) keys, excluding any that contain a null."""
    return ledger.select(*PRICE_KEY).dropna().distinct()


def first_ticks(ticks: DataFrame) -> DataFrame:
    """Return the earliest tick per pair and minute. The result stays small regardless of tick volume."""
    require_columns(ticks, ["pair", "time", "id", "price"], "ticks")
    by_minute = ticks.groupBy("pair", *named(minute_epoch=minute_epoch("time")))
    earliest = by_minute.agg(*named(tick="min(struct(time, id, price))"))
    return earliest.select("pair", "minute_epoch", "tick.id", "tick.time", "tick.price")


def _apply_quotes(matched: DataFrame, par_condition: str) -> DataFrame:
    """Set the price to 1 where `par_condition` holds, and add the `time_delta` between each quote and its entry."""
    at_par = f"{par_condition} AND time IS NOT NULL"
    priced = derive(
        matched,
        price=f"if({at_par}, cast(1 AS {PRICE}), price)",
        time_nearest=f"if({at_par}, time, time_nearest)",
    )
    return derive(priced, time_delta=whole_seconds("time_nearest", "time"))


def unpriced_reason(is_priceable: str) -> str:
    """Build a SQL expression for the reason a `with_market` row has no tick price; null if it has one."""
    return f"""
        CASE WHEN time IS NULL THEN 'no_time'
             WHEN pricing = 'unmapped' THEN 'unmapped_asset'
             WHEN ({is_priceable}) IS NOT TRUE THEN 'no_tick'
        END"""


def with_tick_prices(
    rows: DataFrame, minute_ticks: DataFrame, asset_pairs: DataFrame
) -> DataFrame:
    """Price each row's `asset` from the first tick at or after the start of its minute, with no lookahead limit.

    `minute_ticks` is the output of `first_ticks`. Adds `price`, `time_nearest`, `time_delta`, and a `reason` for
    unpriced rows.
    """
    lookups = derive(with_market(rows, asset_pairs), minute_epoch=minute_epoch("time"))
    quotes = minute_ticks.selectExpr(
        "pair", "minute_epoch", "price", "time AS time_nearest"
    )
    matched = asof_join(
        lookups.where("pair IS NOT NULL"),
        quotes,
        ["pair"],
        "minute_epoch",
        "forward",
        _SEARCH_SECONDS,
    )
    priced = _apply_quotes(
        union_by_name(matched, lookups.where("pair IS NULL")), "pricing = 'fiat'"
    )
    reason_expr = f"{unpriced_reason('price IS NOT NULL')} AS reason"
    return priced.selectExpr(
        *rows.columns, "price", "time_delta", "time_nearest", reason_expr
    )


def with_candle_prices(rows: DataFrame, candles: DataFrame) -> DataFrame:
    """Price each row's `asset` at the close of the candle nearest to the start of its minute."""
    lookups = derive(rows, timestamp=minute_epoch("time"))
    quotes = candles.selectExpr(
        "asset",
        "timestamp",
        "close AS price",
        f"{from_epoch('timestamp')} AS time_nearest",
    )
    is_base = f"({is_base_currency('asset')}) IS TRUE"
    matched = asof_join(
        lookups.where(f"NOT {is_base}"),
        quotes,
        ["asset"],
        "timestamp",
        "nearest",
        _SEARCH_SECONDS,
    )
    priced = _apply_quotes(union_by_name(matched, lookups.where(is_base)), is_base)
    return priced.select(*rows.columns, "price", "time_delta", "time_nearest")


def entry_prices_from_ticks(
    ledger: DataFrame, ticks: DataFrame, asset_pairs: DataFrame
) -> DataFrame:
    """Price each distinct (account, refid, time, asset) using `with_tick_prices`."""
    entries = require_columns(ledger, ENTRY_KEY, "ledger").select(*ENTRY_KEY)
    return with_tick_prices(entries, first_ticks(ticks), asset_pairs).distinct()


def entry_prices_from_candles(ledger: DataFrame, candles: DataFrame) -> DataFrame:
    """Price each distinct (account, refid, time, asset) using `with_candle_prices`, adding a `reason` if unpriced."""
    priced = with_candle_prices(
        require_columns(ledger, ENTRY_KEY, "ledger").select(*ENTRY_KEY), candles
    ).distinct()
    return derive(
        priced,
        reason="CASE WHEN time IS NULL THEN 'no_time' WHEN price IS NULL THEN 'no_candle' END",
    )


def unpriced_entries(entry_prices: DataFrame) -> DataFrame:
    """Return the entries that could not be priced from ticks or candles, with the reason."""
    return entry_prices.where("price IS NULL").select(*ENTRY_KEY, "reason")


def look_up_prices(
    keys: DataFrame, minute_ticks: DataFrame, asset_pairs: DataFrame, candles: DataFrame
) -> DataFrame:
    """Price each key from ticks, falling back to candles, and record the `source`: ticks, candles or none."""
    columns = [*PRICE_KEY, "price", "time_nearest"]
    tick_prices = materialize(
        with_tick_prices(keys, minute_ticks, asset_pairs).select(*columns)
    )
    candle_prices = with_candle_prices(
        tick_prices.where("price IS NULL").select(*PRICE_KEY), candles
    )
    matched = tick_prices.where("price IS NOT NULL").selectExpr(
        *columns, "'ticks' AS source"
    )
    return matched.unionByName(
        candle_prices.selectExpr(
            *columns, "if(price IS NULL, 'none', 'candles') AS source"
        )
    )


def compare_sources(
    book: DataFrame,
    ledger: DataFrame,
    minute_ticks: DataFrame,
    asset_pairs: DataFrame,
    candles: DataFrame,
) -> DataFrame:
    """Summarize, per asset, how ledger entries' tick and candle prices deviate from their positive stored prices."""
    stored_prices = materialize(
        book.where("price > 0").selectExpr(*PRICE_KEY, "price AS stored_price")
    )
    ledger_prices = materialize(
        semi_join(stored_prices, ledger, PRICE_KEY).drop("account_id")
    )
    source_prices = run_concurrently(
        book.sparkSession,
        lambda: derive(
            with_tick_prices(ledger_prices, minute_ticks, asset_pairs), source="'ticks'"
        ),
        lambda: derive(with_candle_prices(ledger_prices, candles), source="'candles'"),
    )
    abs_diff_expr = "abs(price - stored_price)"
    deviations = (
        union_by_name(*source_prices)
        .groupBy("asset", "source")
        .agg(
            *named(
                compared="count(price)",
                mean_deviation=f"avg({ratio(abs_diff_expr, 'stored_price')})",
                max_deviation=f"max({ratio(abs_diff_expr, 'stored_price')})",
                far=f"count_if({abs_diff_expr} > {DEVIATION_THRESHOLD} * stored_price)",
            )
        )
    )
    counts = stored_prices.groupBy("asset").agg(*named(stored="count(*)"))
    expected = counts.selectExpr(
        "asset", "explode(array('ticks', 'candles')) AS source", "stored"
    )
    return lookup_join(expected, deviations, ["asset", "source"]).fillna(
        0, ["compared", "far"]
    )


def build_request_backlog(
    ledger: DataFrame, book: DataFrame, asset_pairs: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return the distinct (pair, minute) keys that unpriced entries need and that no saved request has priced."""
    unpriced = with_market(
        anti_join(price_keys(ledger), book, PRICE_KEY), asset_pairs
    ).where("pair IS NOT NULL")
    required_minutes = unpriced.groupBy("pair", *named(since=minute_epoch("time"))).agg(
        *named(lookups="count(*)", accounts="count(DISTINCT account_id)")
    )
    request_status = lookup_join(
        required_minutes,
        requests.select("pair", "since", "attempts", "price"),
        ["pair", "since"],
    )
    return request_status.where("price IS NULL").drop("price").fillna(0, ["attempts"])
