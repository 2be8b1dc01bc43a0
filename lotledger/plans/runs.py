"""End-to-end tax job entry points for each input type."""

from pyspark.sql import DataFrame, SparkSession

from lotledger.jobs.prepared import Prepared
from lotledger.jobs.tax_run import (
    run_taxes_from_paths,
    run_taxes_on_candles,
    run_taxes_on_prepared,
    run_taxes_on_ticks,
    run_taxes_on_uploads,
    summarize_run,
)
from lotledger.plans.inputs import Inputs


def tax_run(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Save and audit the cost report, gains and rewards for all ledgers, and return a per-account summary."""
    inputs = Inputs(spark, folder, output)
    ledger_path = inputs.location(Inputs.ledger)
    prices_path = inputs.location(Inputs.stored_prices)
    return run_taxes_from_paths(spark, ledger_path, prices_path, inputs.output)


def tax_run_prepared(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Save the ledger and prices as bucketed tables for reuse, run the job on them and return a summary."""
    inputs = Inputs(spark, folder, output)
    prepared = Prepared.save(
        inputs.ledger, inputs.stored_prices, f"{inputs.output}/prepared"
    )
    return summarize_run(
        run_taxes_on_prepared(prepared, inputs.output), prepared.ledger
    )


def tax_run_from_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the job on uploaded ledger and price files, and return the saved gains."""
    inputs = Inputs(spark, folder, output)
    return run_taxes_on_uploads(inputs.uploads, inputs.output)["realized_gains"]


def tax_run_tick_prices(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the job with prices from market ticks, and return the saved gains."""
    inputs = Inputs(spark, folder, output)
    run = run_taxes_on_ticks(
        inputs.ledger, inputs.ticks, inputs.asset_pairs, inputs.output
    )
    return run["realized_gains"]


def tax_run_candle_prices(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the job with prices from downloaded candles, and return the saved gains."""
    inputs = Inputs(spark, folder, output)
    run = run_taxes_on_candles(
        inputs.ledger, inputs.candle_lines, inputs.candle_sources, inputs.output
    )
    return run["realized_gains"]
