"""Queries for ledger ingestion and trade leg pairing."""

from pyspark.sql import DataFrame, SparkSession

from lotledger.jobs import imports, reports
from lotledger.jobs.maintenance import LedgerStore
from lotledger.operators import ledger, transactions
from lotledger.plans.inputs import Inputs
from lotledger.sources.uploads import validate_uploads


def ledger_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Normalize the ledger, save it for downstream jobs and return it."""
    inputs = Inputs(spark, folder, output)
    return imports.load_ledger(inputs.ledger, inputs.output)["entries"]


def ledger_csv_import(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Import uploaded ledger files as typed entries with their source line numbers."""
    inputs = Inputs(spark, folder, output)
    return imports.import_ledger_files(inputs.uploads, inputs.output)["entries"]


def export_file_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each uploaded file and count its dropped lines."""
    return validate_uploads(Inputs(spark, folder).uploads)


def ledger_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Create the ledger store, upsert the revisions and return the result."""
    inputs = Inputs(spark, folder, output)
    store = LedgerStore(spark, inputs.output)
    store.create(inputs.ledger)
    store.revise(inputs.revisions)
    return store.read()


def account_assets(spark: SparkSession, folder: str) -> DataFrame:
    """List each account's assets with their staking status and pricing method."""
    inputs = Inputs(spark, folder)
    return ledger.account_assets(inputs.ledger, inputs.asset_pairs)


def trade_transactions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Save and return one transaction per refid, each with a single fee."""
    inputs = Inputs(spark, folder, output)
    return reports.save_transactions(inputs.ledger, inputs.output)["transactions"]


def rejected_refids(spark: SparkSession, folder: str) -> DataFrame:
    """Find refids whose legs cannot form a single transaction, with the rejection reason."""
    inputs = Inputs(spark, folder)
    return transactions.rejected_refids(
        inputs.ledger, transactions.pair_legs(inputs.ledger)
    )


def leg_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return all combinations of buy and sell legs within each refid."""
    return transactions.leg_pairs(Inputs(spark, folder).ledger)
