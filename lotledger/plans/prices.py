"""Queries that price ledger entries from each available price source."""

from pyspark.sql import DataFrame, SparkSession

from lotledger.distributed.threads import run_concurrently
from lotledger.jobs import imports, reports
from lotledger.jobs.maintenance import PriceStore
from lotledger.jobs.prepared import Prepared
from lotledger.operators import estimates, pricing
from lotledger.operators.transactions import pairs_to_transactions, build_transactions
from lotledger.plans.inputs import Inputs
from lotledger.schemas import TRADE_KEY
from lotledger.sources.responses import parse_responses, resolve_request_prices
from lotledger.sources.scratch import materialize

_PRICE_COLUMNS = (
    "price_buy",
    "price_sell",
    "fee_price",
    "value_buy",
    "value_sell",
    "fee_value",
)
_PRICED_COLUMNS = (
    *TRADE_KEY,
    "time",
    "asset_buy",
    "asset_sell",
    "fee_on",
    *_PRICE_COLUMNS,
)


def stored_prices_csv_import(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Import uploaded price files as typed prices with their source line numbers."""
    inputs = Inputs(spark, folder, output)
    return imports.import_price_files(inputs.uploads, inputs.output)["prices"]


def price_book(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Save and return one valid stored price per account, asset and timestamp."""
    inputs = Inputs(spark, folder, output)
    return reports.save_price_book(inputs.stored_prices, inputs.output)["price_book"]


def priced_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the price and value of each transaction's buy leg, sell leg and fee."""
    inputs = Inputs(spark, folder)
    valued_transactions = pricing.value_transactions(
        build_transactions(inputs.ledger), inputs.price_book
    )
    return valued_transactions.select(*_PRICED_COLUMNS)


def ledger_prices_from_ticks(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Price each entry using the first tick at or after the start of its minute."""
    inputs = Inputs(spark, folder, output)
    return reports.save_tick_prices(
        inputs.ledger, inputs.ticks, inputs.asset_pairs, inputs.output
    )


def ledger_prices_from_candles(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Price each entry using the closing price of the nearest candle."""
    inputs = Inputs(spark, folder, output)
    return reports.save_candle_prices(inputs.ledger, inputs.candles, inputs.output)[
        "prices"
    ]


def price_store_backfill(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Create the price store, backfill missing prices from ticks and then candles, and return the result."""
    inputs = Inputs(spark, folder, output)
    store = PriceStore(spark, inputs.output)
    store.create(inputs.stored_prices)
    store.backfill(inputs.ledger, inputs.ticks, inputs.asset_pairs, inputs.candles)
    return store.read()


def price_source_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the deviation of tick and candle prices from stored prices, per asset."""
    inputs = Inputs(spark, folder)
    return pricing.compare_sources(
        inputs.price_book,
        inputs.ledger,
        inputs.first_ticks,
        inputs.asset_pairs,
        inputs.candles,
    )


def approx_price_staleness(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the time difference between entries and their matched ticks and candles, per asset."""
    inputs = Inputs(spark, folder)
    tick_prices, candle_prices = run_concurrently(
        spark,
        lambda: pricing.entry_prices_from_ticks(
            inputs.ledger, inputs.ticks, inputs.asset_pairs
        ),
        lambda: pricing.entry_prices_from_candles(inputs.ledger, inputs.candles),
    )
    return estimates.estimate_price_staleness(tick_prices, candle_prices)


def request_prices(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Save and return the resolved price of each price service request, after all retries."""
    inputs = Inputs(spark, folder, output)
    return imports.save_price_request_outcomes(inputs.responses, inputs.output)[
        "requests"
    ]


def price_request_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return pending price requests, deduplicated so that each pair and minute is fetched only once."""
    inputs = Inputs(spark, folder)
    requests = resolve_request_prices(parse_responses(inputs.responses))
    return pricing.build_request_backlog(
        inputs.ledger, inputs.price_book, inputs.asset_pairs, requests
    )


def priced_transactions_prepared(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Save the ledger and price book as bucketed tables, then price transactions without reshuffling either table."""
    inputs = Inputs(spark, folder, output)
    prepared = Prepared.save(inputs.ledger, inputs.stored_prices, inputs.output)
    trades = materialize(
        pairs_to_transactions(prepared.pair_legs()), group_by=pricing.ACCOUNT_TIME_KEY
    )
    return pricing.value_transactions(
        trades, prepared.price_book, pricing.with_bucketed_prices
    ).select(*_PRICED_COLUMNS)
