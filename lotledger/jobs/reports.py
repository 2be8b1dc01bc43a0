"""Jobs that each run one accounting step and save its result along with any rejected records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lotledger.distributed.ordered import OrderedGroups, Sum
from lotledger.distributed.threads import run_concurrently
from lotledger.functions.assets import EXEMPT_ASSETS
from lotledger.jobs.outputs import AccountPartitionedOutput, Outputs, new_run
from lotledger.operators import (
    activity,
    gains,
    inventory,
    pricing,
    staking,
    statements,
    transactions,
)
from lotledger.schemas import STORED_PRICES
from lotledger.sources.buckets import compute_bucket_count
from lotledger.sources.files import read_written_csv, write_csv
from lotledger.sources.scratch import materialize, scratch_scope
from lotledger.sources.sizes import get_row_count_upper_bound
from lotledger.sources.store import Export


def priced_transactions(ledger: DataFrame, stored_prices: DataFrame) -> DataFrame:
    """Build transactions, price them using `with_cost_prices`, and materialize the result for downstream steps."""
    priced_transactions = pricing.with_cost_prices(
        transactions.build_transactions(ledger), pricing.price_book(stored_prices)
    )
    return materialize(priced_transactions, group_by=["account_id"])


def save_transactions(ledger: DataFrame, output: str) -> Outputs:
    """Save the `transactions` and `rejected_refids` tables."""
    with new_run(ledger.sparkSession, output) as run:
        paired_legs = materialize(transactions.pair_legs(ledger))
        run_concurrently(
            run.spark,
            lambda: run.save(
                transactions=transactions.pairs_to_transactions(paired_legs)
            ),
            lambda: run.save(
                rejected_refids=transactions.rejected_refids(ledger, paired_legs)
            ),
        )
    return run


def save_inventory(ledger: DataFrame, output: str) -> Outputs:
    """Save the FIFO `inventory` and `unfunded_disposals` tables."""
    with new_run(ledger.sparkSession, output) as run:
        trades = materialize(
            transactions.build_transactions(ledger), group_by=["account_id"]
        )
        run.save(inventory=inventory.build_inventory(trades))
        run.save(unfunded_disposals=inventory.find_unfunded_disposals(run["inventory"]))
    return run


def save_price_book(stored_prices: DataFrame, output: str) -> Outputs:
    """Save the `price_book` table and the `price_conflicts` excluded from it."""
    with new_run(stored_prices.sparkSession, output) as run:
        price_ranges = materialize(pricing.price_ranges(stored_prices))
        conflicts = pricing.find_conflicting_prices(stored_prices, price_ranges)
        run.save(
            price_book=pricing.select_unambiguous_prices(price_ranges),
            price_conflicts=conflicts,
        )
    return run


def save_cost_report(
    ledger: DataFrame, stored_prices: DataFrame, output: str
) -> Outputs:
    """Save the `cost_report` table."""
    with new_run(ledger.sparkSession, output) as run:
        run.save(
            cost_report=inventory.cost_report(
                priced_transactions(ledger, stored_prices)
            )
        )
    return run


def save_realized_gains(
    ledger: DataFrame,
    stored_prices: DataFrame,
    output: str,
    exempt_assets: Sequence[str] = EXEMPT_ASSETS,
    arithmetic: gains.Arithmetic = "default",
) -> Outputs:
    """Save the `realized_gains` table."""
    with new_run(ledger.sparkSession, output) as run:
        matches = gains.taxable_matches(
            priced_transactions(ledger, stored_prices), exempt_assets
        )
        run.save(realized_gains=gains.realized_gains(matches, arithmetic))
    return run


def save_staking_rewards(
    ledger: DataFrame, stored_prices: DataFrame, output: str
) -> Outputs:
    """Save the `staking_rewards` table."""
    with new_run(ledger.sparkSession, output) as run:
        run.save(
            staking_rewards=staking.staking_rewards(
                ledger, pricing.price_book(stored_prices)
            )
        )
    return run


def save_annual_statements(
    ledger: DataFrame, stored_prices: DataFrame, output: str
) -> DataFrame:
    """Save the annual statements partitioned by tax year, then read them back and return them."""
    spark = ledger.sparkSession
    with new_run(spark, output) as run:
        disposal_gains = gains.disposal_gains(
            gains.taxable_matches(priced_transactions(ledger, stored_prices))
        )
        annual_statements = statements.annual_statements(
            disposal_gains,
            staking.value_rewards(ledger, pricing.price_book(stored_prices)),
        )
        annual_statements.write.partitionBy("tax_year").parquet(
            f"{run.folder}/statements"
        )
    return (
        spark.read.schema(annual_statements.schema)
        .parquet(f"{run.folder}/statements")
        .select(*annual_statements.columns)
    )


def save_activity_filing(
    ledger: DataFrame, stored_prices: DataFrame, output: str
) -> Outputs:
    """Save the annual `filing` for all customers, partitioned by tax year, and the `rejected_refids` it excludes."""
    with new_run(ledger.sparkSession, output) as run:
        paired_legs = materialize(transactions.pair_legs(ledger))
        filing = activity.annual_activity(
            paired_legs, pricing.price_book(stored_prices)
        )
        filing = materialize(filing, group_by=["account_id"])
        run.save(
            filing=AccountPartitionedOutput(
                filing,
                compute_bucket_count(run.spark, get_row_count_upper_bound(filing)),
                year="tax_year",
            ),
            rejected_refids=transactions.rejected_refids(ledger, paired_legs),
        )
    return run


def save_tick_prices(
    ledger: DataFrame, ticks: DataFrame, asset_pairs: DataFrame, output: str
) -> DataFrame:
    """Price every entry from market trades, save the prices as `prices.csv`, then read them back and return them.

    Entries with no matching price are saved as `unpriced_entries`.
    """
    spark = ledger.sparkSession
    with new_run(spark, output) as run:
        priced_entries = materialize(
            pricing.entry_prices_from_ticks(ledger, ticks, asset_pairs)
        )
        prices = priced_entries.select(*STORED_PRICES)
        run_concurrently(
            spark,
            lambda: write_csv(prices, f"{run.folder}/prices.csv"),
            lambda: run.save(unpriced_entries=pricing.unpriced_entries(priced_entries)),
        )
    return read_written_csv(spark, f"{run.folder}/prices.csv", prices.schema)


def save_candle_prices(ledger: DataFrame, candles: DataFrame, output: str) -> Outputs:
    """Price every entry from the nearest candle and save the `prices` table with the `STORED_PRICES` schema."""
    with new_run(ledger.sparkSession, output) as run:
        run.save(
            prices=pricing.entry_prices_from_candles(ledger, candles).select(
                *STORED_PRICES
            )
        )
    return run


def save_first_ticks(ticks: DataFrame, output: str) -> Outputs:
    """Save the `first_ticks` lookup table."""
    with new_run(ticks.sparkSession, output) as run:
        run.save(first_ticks=pricing.first_ticks(ticks))
    return run


def export_report_csv(report: DataFrame, output: str) -> DataFrame:
    """Export a cost report as CSV, sorted and numbered by refid within each account, then read it back and return it.

    The files replace the previous export in `<output>/current`.
    """
    spark = report.sparkSession
    export = Export(spark, output)
    with export.replace() as folder, scratch_scope(spark):
        by_account = OrderedGroups.saved(
            report, ["account_id"], ["refid", "refid_foundings"]
        )
        numbered_rows = by_account.scan(row_no=Sum("1")).rows.select(
            "account_id", "row_no", *report.drop("account_id").columns
        )
        write_csv(
            numbered_rows.orderBy("account_id", "row_no"), f"{folder}/cost_report.csv"
        )
    return read_written_csv(
        spark, f"{export.folder}/cost_report.csv", numbered_rows.schema
    )
