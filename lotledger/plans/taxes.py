"""Queries for cost basis, realized gains, staking income and tax filings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lotledger.distributed.threads import run_concurrently
from lotledger.functions.assets import EXEMPT_ASSETS
from lotledger.jobs import reports
from lotledger.jobs.maintenance import GainsStore
from lotledger.operators import (
    bases,
    estimates,
    gains,
    inventory,
    lineage,
    staking,
    statements,
    wash_sales,
)
from lotledger.operators.revisions import apply_revisions
from lotledger.operators.transactions import build_transactions
from lotledger.plans.inputs import Inputs


def cost_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Save and return proceeds, cost basis and fees in EUR per transaction and funding lot."""
    inputs = Inputs(spark, folder, output)
    return reports.save_cost_report(inputs.ledger, inputs.stored_prices, inputs.output)[
        "cost_report"
    ]


def report_csv_export(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the cost report to CSV and read back its main columns."""
    inputs = Inputs(spark, folder, output)
    exported_report = reports.export_report_csv(
        inventory.cost_report(inputs.priced), inputs.output
    )
    columns = (
        "refid",
        "refid_foundings",
        "time",
        "asset_buy",
        "asset_sell",
        "quantity",
        "buy_cost",
        "sell_cost",
    )
    return exported_report.select("account_id", "row_no", *columns)


def realized_gains(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    exempt: Sequence[str] = EXEMPT_ASSETS,
) -> DataFrame:
    """Save and return the reportable gain per account and asset sold."""
    inputs = Inputs(spark, folder, output)
    run = reports.save_realized_gains(
        inputs.ledger, inputs.stored_prices, inputs.output, exempt
    )
    return run["realized_gains"]


def realized_gains_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Compute gains per asset with corrected arithmetic and compare them with the default calculation."""
    return gains.compare_arithmetic(Inputs(spark, folder).matches)


def disposal_gains(spark: SparkSession, folder: str) -> DataFrame:
    """Return proceeds, cost basis, fees and gain for each taxable disposal."""
    return Inputs(spark, folder).sales


def staking_rewards(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Save and return each staking reward in EUR, with totals per account and staked asset."""
    inputs = Inputs(spark, folder, output)
    run = reports.save_staking_rewards(
        inputs.ledger, inputs.stored_prices, inputs.output
    )
    return run["staking_rewards"]


def annual_tax_statement(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Save and return one statement per account and tax year, with gains, losses and staking income."""
    inputs = Inputs(spark, folder, output)
    return reports.save_annual_statements(
        inputs.ledger, inputs.stored_prices, inputs.output
    )


def loss_carryforward(spark: SparkSession, folder: str) -> DataFrame:
    """Offset each year's gain with unused losses carried forward from earlier years."""
    inputs = Inputs(spark, folder)
    rewards = staking.value_rewards(inputs.ledger, inputs.price_book)
    return statements.carry_losses_forward(
        statements.annual_statements(inputs.sales, rewards)
    )


def gains_by_holding_period(spark: SparkSession, folder: str) -> DataFrame:
    """Split each year's gains into short-term, long-term and unfunded."""
    return statements.gains_by_holding_period(Inputs(spark, folder).matches)


def lot_strategy_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare annual cost basis across four lot selection strategies."""
    return bases.compare_strategies(Inputs(spark, folder).priced)


def gains_at_paid_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Compute annual net gains using purchase price instead of market value as the basis of lots bought with euros."""
    return bases.gains_at_paid_prices(Inputs(spark, folder).priced)


def gains_as_filed(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the difference in annual gains between filed allocations and FIFO matching."""
    inputs = Inputs(spark, folder)
    return bases.gains_as_filed(
        inputs.of_accounts_in(inputs.filed_allocations).priced, inputs.filed_allocations
    )


def tax_lot_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Return one tax form line per sale and lot, with dates, term, proceeds, cost basis, fees and gain."""
    return statements.tax_lot_lines(Inputs(spark, folder).matches)


def gains_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate gains across all accounts by year and asset, with subtotals and a grand total."""
    return statements.gains_cube(Inputs(spark, folder).sales)


def top_gain_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten accounts by gain for each tax year."""
    return statements.top_accounts(Inputs(spark, folder).sales)


def approx_gain_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of disposal gains per year and asset."""
    return estimates.estimate_gain_quantiles(Inputs(spark, folder).sales)


def fee_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize fees paid per account, year and fee asset."""
    inputs = Inputs(spark, folder)
    return statements.fee_summary(build_transactions(inputs.ledger), inputs.price_book)


def wash_sale_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag sales at a loss where the same asset was bought within 30 days before or after the sale."""
    return wash_sales.flag_wash_sales(Inputs(spark, folder).priced)


def wash_sale_basis_adjustment(spark: SparkSession, folder: str) -> DataFrame:
    """Restate taxable sales, deferring wash sale losses into the cost basis of replacement lots."""
    return wash_sales.defer_wash_losses(Inputs(spark, folder).priced)


def carryover_basis_gains(spark: SparkSession, folder: str) -> DataFrame:
    """Compute gains treating coin swaps as nontaxable, with cost basis carried over until a sale for euros."""
    return lineage.carryover_gains(Inputs(spark, folder).priced)


def gains_incremental_refresh(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Create the gains store, recompute only the accounts affected by revisions and return the result."""
    inputs = Inputs(spark, folder, output)
    store = GainsStore(spark, inputs.output)
    store.create(inputs.ledger, inputs.stored_prices)
    revised_ledger = apply_revisions(
        inputs.of_accounts_in(inputs.revisions).ledger, inputs.revisions
    )
    store.refresh(revised_ledger, inputs.stored_prices, inputs.revisions)
    return store.read()


def gains_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Find tax years whose reported result changes because of late-arriving or corrected entries."""
    inputs = Inputs(spark, folder)
    affected_inputs = inputs.of_accounts_in(inputs.revisions)

    def compute_revised_sales() -> DataFrame:
        priced = reports.priced_transactions(
            apply_revisions(affected_inputs.ledger, inputs.revisions),
            affected_inputs.stored_prices,
        )
        return gains.disposal_gains(gains.taxable_matches(priced))

    return statements.find_restatements(
        *run_concurrently(spark, lambda: affected_inputs.sales, compute_revised_sales)
    )


def annual_activity_filing(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Report the quantity and value bought, sold, swapped, received and sent per customer, coin and year."""
    inputs = Inputs(spark, folder, output)
    return reports.save_activity_filing(
        inputs.ledger, inputs.stored_prices, inputs.output
    )["filing"]
