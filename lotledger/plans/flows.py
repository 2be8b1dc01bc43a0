"""Queries that trace the source of funds within and across accounts."""

from pyspark.sql import DataFrame, SparkSession

from lotledger.operators import lineage, transactions, transfers
from lotledger.plans.inputs import Inputs
from lotledger.sources.scratch import materialize


def funding_chain_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each transaction back through its funding lots to the original inflows."""
    return lineage.chain_depths(Inputs(spark, folder).transactions)


def funding_origin_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each transaction by source of funds: euro deposits, coin inflows, staking or unknown."""
    inputs = Inputs(spark, folder)
    transactions_with_type = transactions.pairs_to_transactions(
        transactions.pair_legs(inputs.ledger), type="buy.type"
    )
    return lineage.origin_shares(materialize(transactions_with_type))


def transfer_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Match coin withdrawals to the corresponding deposits in other accounts."""
    return transfers.match_transfers(Inputs(spark, folder).ledger)


def linked_account_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group accounts that are connected by coin transfers."""
    inputs = Inputs(spark, folder)
    return transfers.group_linked_accounts(
        inputs.ledger, transfers.match_transfers(inputs.ledger)
    )


def cross_account_basis_transfer(spark: SparkSession, folder: str) -> DataFrame:
    """Restate taxable sales, carrying over the acquisition date and cost basis of transferred coins."""
    inputs = Inputs(spark, folder)
    paired = materialize(transactions.pair_legs(inputs.ledger))
    return transfers.carry_over_transfer_basis(
        paired, inputs.price_book, transfers.match_transfers(inputs.ledger)
    )
