"""Streaming jobs that each run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from lotledger.plans.inputs import Inputs
from lotledger.streaming import aggregates, books, ingest, pricing


def stream_export_ingest(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest a stream of uploads into a deduplicated ledger."""
    inputs = Inputs(spark, folder, output)
    return ingest.start_uploads_stream(
        inputs.stream(Inputs.uploads), inputs.output, every
    ).finish()


def stream_trade_pairing(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Build transactions from legs that arrive separately and out of order."""
    inputs = Inputs(spark, folder, output)
    return books.start_transactions_stream(
        inputs.stream(Inputs.ledger), inputs.output, every
    ).finish()


def stream_fifo_allocations(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update FIFO allocations as entries arrive."""
    inputs = Inputs(spark, folder, output)
    return books.start_allocations_stream(
        inputs.stream(Inputs.ledger), inputs.output, every
    ).finish()


def stream_positions(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update positions per account and asset as entries arrive."""
    inputs = Inputs(spark, folder, output)
    return aggregates.start_positions_stream(
        inputs.stream(Inputs.ledger), inputs.output, every
    ).finish()


def stream_minute_candles(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Aggregate the tick stream into one-minute candles."""
    inputs = Inputs(spark, folder, output)
    return aggregates.start_minute_candles_stream(
        inputs.stream(Inputs.ticks), inputs.output, every
    ).finish()


def stream_entry_pricing(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Price streaming ledger entries from the tick stream."""
    inputs = Inputs(spark, folder, output)
    entries = inputs.stream(Inputs.ledger)
    ticks = inputs.stream(Inputs.ticks)
    return pricing.start_entry_prices_stream(
        entries, ticks, inputs.asset_pairs, inputs.output, every
    ).finish()


def stream_staking_income(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update monthly staking income as rewards arrive."""
    inputs = Inputs(spark, folder, output)
    entries = inputs.stream(Inputs.ledger)
    return aggregates.start_staking_income_stream(
        entries, inputs.stored_prices, inputs.output, every
    ).finish()
