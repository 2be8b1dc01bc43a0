"""Queries that match disposals to lots using different lot selection strategies."""

from pyspark.sql import DataFrame, SparkSession

from lotledger.jobs import reports
from lotledger.jobs.closing import ClosedYears, Scope
from lotledger.operators import ledger, lots, revisions, strategies, transactions
from lotledger.operators.matchers import TRANSACTION_DETAILS, LongTermHighestCostFirst
from lotledger.operators.strategies import HIGHEST_COST_FIRST, NEWEST_FIRST, LotStrategy
from lotledger.plans.inputs import Inputs
from lotledger.sources.scratch import materialize
from lotledger.sources.sizes import propagate_size_stats


def asset_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Return each book's lots and disposals in matching order, with a running balance."""
    return lots.stock_history(Inputs(spark, folder).movements)


def fifo_allocations(spark: SparkSession, folder: str) -> DataFrame:
    """Match each disposal to earlier open lots of the same asset in FIFO order."""
    return lots.fifo_allocations(Inputs(spark, folder).transactions)


def fifo_inventory(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Save and return each transaction with its funding lots."""
    inputs = Inputs(spark, folder, output)
    return reports.save_inventory(inputs.ledger, inputs.output)["inventory"]


def lot_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Return the consumed and remaining quantity of each lot."""
    return lots.lot_balances(lots.match_oldest_first(Inputs(spark, folder).movements))


def fifo_with_withdrawals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute FIFO allocations where withdrawals also consume lots, so withdrawn coins cannot be sold."""
    inputs = Inputs(spark, folder)
    paired = materialize(transactions.pair_legs(inputs.ledger), group_by=["account_id"])
    movements = lots.movements_with_outflows(
        transactions.pairs_to_transactions(paired), transactions.select_outflows(paired)
    )
    return lots.matches_to_allocations(
        lots.match_oldest_first(propagate_size_stats(paired, movements, times=2)),
        kind="sale.kind",
    )


def fifo_staking_folded(spark: SparkSession, folder: str) -> DataFrame:
    """Compute FIFO allocations with each coin and its staked variant in one book, preserving acquisition dates."""
    inputs = Inputs(spark, folder)
    merged_ledger = ledger.merge_staked_assets(inputs.ledger)
    return lots.fifo_allocations(
        materialize(
            transactions.build_transactions(merged_ledger), group_by=["account_id"]
        )
    )


def custom_matcher_lifo(
    spark: SparkSession, folder: str, strategy: LotStrategy = NEWEST_FIRST
) -> DataFrame:
    """Return audited allocations from a custom matcher (LIFO by default)."""
    movements = lots.movements(Inputs(spark, folder).transactions, TRANSACTION_DETAILS)
    return strategies.allocate_audited(movements, strategy).drop("lot_price")


def custom_matcher_by_asset(
    spark: SparkSession, folder: str, strategy: LotStrategy = LongTermHighestCostFirst
) -> DataFrame:
    """Return audited allocations from a matcher that selects lots by asset, cost and holding period."""
    return custom_matcher_lifo(spark, folder, strategy)


def highest_cost_allocations(spark: SparkSession, folder: str) -> DataFrame:
    """Match each disposal to the highest-cost available lots (HIFO) to reduce realized gains."""
    return strategies.allocate(
        Inputs(spark, folder).priced_movements, HIGHEST_COST_FIRST
    )


def average_cost_basis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each disposal's cost basis from the moving average cost of its book."""
    return strategies.average_cost(Inputs(spark, folder).priced_movements)


def _close_ledger_years(inputs: Inputs) -> ClosedYears:
    """Run the year-end close, treating the ledger as complete for the accounts and years it contains."""
    years = inputs.ledger.selectExpr("collect_set(year(time))").first()[0]
    closed_years = ClosedYears(inputs.spark, inputs.output)
    closed_years.close(
        transactions.build_transactions(inputs.ledger),
        whole=Scope(inputs.ledger, years),
    )
    return closed_years


def year_end_lot_rollover(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the open lots at each year end, rolled forward from the previous year's close."""
    return _close_ledger_years(Inputs(spark, folder, output)).read()


def closed_year_restatement(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Restate closed years for accounts with revisions and compare the closing lots before and after."""
    inputs = Inputs(spark, folder, output)
    closed_years = _close_ledger_years(inputs)
    affected_inputs = inputs.of_accounts_in(inputs.revisions)
    original_lots = closed_years.read()
    revised_ledger = revisions.apply_revisions(affected_inputs.ledger, inputs.revisions)
    closed_years.restate(
        transactions.build_transactions(revised_ledger), accounts=inputs.revisions
    )
    return lots.diff_closing_lots(original_lots, closed_years.read())
