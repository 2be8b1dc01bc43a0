"""Queries for market ticks and candles."""

from pyspark.sql import DataFrame, SparkSession

from lotledger.jobs import imports, reports
from lotledger.jobs.maintenance import TickArchive
from lotledger.operators import market
from lotledger.operators.transactions import build_transactions
from lotledger.plans.inputs import Inputs


def candle_import(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Import and return the valid candles for each asset, including the base currency."""
    inputs = Inputs(spark, folder, output)
    run = imports.import_candles(
        inputs.candle_lines, inputs.candle_sources, inputs.output
    )
    return run["candles"]


def daily_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Return one candle per asset and day, including days without trades."""
    return market.daily_candles(Inputs(spark, folder).candles)


def tick_response_import(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Import ticks from saved price service responses."""
    inputs = Inputs(spark, folder, output)
    return imports.import_tick_responses(inputs.responses, inputs.output)["ticks"]


def tick_archive_merge(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Create the tick archive, merge in ticks from service responses without duplicates and return the result."""
    inputs = Inputs(spark, folder, output)
    archive = TickArchive(spark, inputs.output)
    archive.create(inputs.ticks)
    archive.add(inputs.responses)
    return archive.read()


def first_tick_per_minute(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Save and return a lookup table of the first tick per pair and minute."""
    inputs = Inputs(spark, folder, output)
    return reports.save_first_ticks(inputs.ticks, inputs.output)["first_ticks"]


def tick_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps longer than six hours in the tick history, with the entries priced across them."""
    inputs = Inputs(spark, folder)
    return market.find_tick_gaps(inputs.ticks, inputs.ledger, inputs.asset_pairs)


def tick_price_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find outlier tick prices that would distort a valuation."""
    return market.find_price_spikes(Inputs(spark, folder).ticks)


def execution_slippage(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each euro trade's execution price with market prices around the time of the trade."""
    inputs = Inputs(spark, folder)
    return market.execution_slippage(
        build_transactions(inputs.ledger), inputs.ticks, inputs.asset_pairs
    )
