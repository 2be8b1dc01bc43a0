"""Audit queries for ledgers, prices and filed allocations."""

from pyspark.sql import DataFrame, SparkSession

from lotledger.operators import audits, lots, pricing, statements, transactions
from lotledger.plans.inputs import Inputs
from lotledger.sources.scratch import materialize


def audit_overallocation(spark: SparkSession, folder: str) -> DataFrame:
    """Find lots whose filed allocations exceed the acquired quantity."""
    inputs = Inputs(spark, folder)
    return audits.find_overallocated_lots(
        inputs.filed_allocations, transactions.build_transactions(inputs.ledger)
    )


def audit_lot_timing(spark: SparkSession, folder: str) -> DataFrame:
    """Find filed allocations whose lot was not acquired strictly before the sale."""
    return audits.find_mistimed_allocations(Inputs(spark, folder).filed_allocations)


def audit_filed_against_fifo(spark: SparkSession, folder: str) -> DataFrame:
    """Return the differences between filed allocations and FIFO allocations."""
    inputs = Inputs(spark, folder)
    filer_inputs = inputs.of_accounts_in(inputs.filed_allocations)
    return audits.diff_filed_allocations(
        inputs.filed_allocations, lots.fifo_allocations(filer_inputs.transactions)
    )


def audit_shortfall(spark: SparkSession, folder: str) -> DataFrame:
    """Find disposals that are not fully covered by earlier lots."""
    return lots.find_shortfalls(Inputs(spark, folder).movements)


def missing_opening_lots(spark: SparkSession, folder: str) -> DataFrame:
    """Return the opening balance that the owner must document for each oversold book."""
    return lots.missing_opening_lots(Inputs(spark, folder).movements)


def audit_missing_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Find entries that cannot be priced from market ticks, with the reason for each."""
    inputs = Inputs(spark, folder)
    return audits.find_unpriceable_entries(
        inputs.ledger, inputs.ticks, inputs.asset_pairs
    )


def audit_price_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find conflicting stored prices and count the transactions they leave unpriced."""
    inputs = Inputs(spark, folder)
    conflicts = materialize(pricing.price_conflicts(inputs.stored_prices))
    return audits.compute_conflict_impact(
        conflicts, transactions.build_transactions(inputs.ledger)
    )


def audit_timestamps(
    spark: SparkSession, folder: str, zone: str = "Europe/Berlin"
) -> DataFrame:
    """Find entries whose minute is ambiguous or nonexistent when interpreted as local time in `zone`."""
    return audits.find_dst_conflicts(Inputs(spark, folder).ledger, zone)


def audit_trade_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Find trades where leg pairing loses information: mismatched timestamps or a dropped fee."""
    return transactions.find_lossy_pairings(
        transactions.pair_legs(Inputs(spark, folder).ledger)
    )


def audit_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Find entries whose reported balance indicates missing or altered history."""
    return audits.find_balance_discrepancies(Inputs(spark, folder).ledger)


def disposal_audit_sample(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Return a reproducible 5% sample of taxable disposals, stratified by year and asset, for manual review."""
    return statements.sample_disposals(
        transactions.build_transactions(Inputs(spark, folder).ledger), seed
    )


def holdings_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each book's open lots with the account's actual holdings and explain the difference."""
    ledger = Inputs(spark, folder).ledger
    return audits.reconcile_holdings(
        ledger, materialize(transactions.pair_legs(ledger), group_by=["account_id"])
    )
