"""End-to-end tax job: build an audited cost report, realized gains and staking rewards from ledgers and prices.

A run saves `cost_report`, `realized_gains` and `staking_rewards`, plus error tables for manual review:
`rejected_refids`, `price_conflicts`, `unfunded_disposals`, `audit_violations` and, for text input, `quarantine`.
All tables are published atomically, and only if the saved report passes its audits. The three results are partitioned
by account bucket (cost report and rewards also by year), so `Outputs.of_account` reads a statement from one partition.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lotledger.distributed.joins import anti_join
from lotledger.distributed.threads import run_concurrently
from lotledger.functions.assets import EXEMPT_ASSETS, STAKED_SUFFIX
from lotledger.functions.columns import derive, named, union_by_name
from lotledger.functions.money import total
from lotledger.jobs.outputs import AccountPartitionedOutput, Outputs, new_run
from lotledger.jobs.prepared import Prepared
from lotledger.operators import (
    audits,
    gains,
    inventory,
    lots,
    pricing,
    staking,
    transactions,
)
from lotledger.operators.matchers import TRANSACTION_DETAILS
from lotledger.operators.strategies import LotStrategy, allocate
from lotledger.schemas import LEDGER, PRICE_KEY, STORED_PRICES, require_columns
from lotledger.sources.buckets import compute_bucket_count
from lotledger.sources.candles import (
    build_asset_candles,
    get_invalid_candle_lines,
    parse_candle_lines,
)
from lotledger.sources.exports import (
    CsvReadOptions,
    get_quarantine_records,
    read_csv,
    read_input,
)
from lotledger.sources.files import write_csv
from lotledger.sources.lines import LEDGER_FILE, PRICES_FILE, to_table_rows, bad_lines
from lotledger.sources.scratch import materialize
from lotledger.sources.sizes import get_row_count_upper_bound, propagate_size_stats
from lotledger.sources.store import Export, VersionedTable
from lotledger.sources.uploads import parse_uploads


@dataclass(frozen=True)
class TaxRules:
    """Configuration for a tax run. Lot matching defaults to FIFO when no `strategy` is set."""

    exempt: Sequence[str] = EXEMPT_ASSETS
    arithmetic: gains.Arithmetic = "default"
    strategy: LotStrategy | None = None
    staked_suffix: str = STAKED_SUFFIX


DEFAULT_RULES = TaxRules()

_ERROR_COUNTS = {
    "bad_files": "count_if(line_no = 1 AND reason IS NOT NULL)",
    "bad_lines": "count_if(line_no > 1 AND reason IS NOT NULL)",
}


def _save_costs(
    run: Outputs, priced_transactions: DataFrame, rules: TaxRules, num_buckets: int
) -> None:
    priced_transactions = materialize(priced_transactions, group_by=["account_id"])
    movements = lots.movements(
        priced_transactions, [*TRANSACTION_DETAILS, "price_buy AS price"]
    )
    allocations = (
        materialize(allocate(movements, rules.strategy)) if rules.strategy else None
    )
    run.save(
        cost_report=AccountPartitionedOutput(
            inventory.cost_report(priced_transactions, allocations),
            num_buckets,
            "year(time)",
        )
    )
    report = run["cost_report"]
    run.save(
        realized_gains=AccountPartitionedOutput(
            gains.gains_from_report(report, rules.exempt, rules.arithmetic), num_buckets
        ),
        unfunded_disposals=inventory.find_unfunded_disposals(report),
        audit_violations=audits.find_allocation_violations(report, movements),
    )
    audits.fail_on_violations(run["audit_violations"])


def _save_results(
    run: Outputs,
    ledger: DataFrame,
    paired_legs: DataFrame,
    priced_transactions: DataFrame,
    price_book: DataFrame,
    rules: TaxRules,
    build_error_tables: Callable[[], dict[str, DataFrame]],
) -> None:
    num_buckets = compute_bucket_count(
        run.spark, get_row_count_upper_bound(paired_legs)
    )

    def save_rewards() -> None:
        rewards = staking.staking_rewards(ledger, price_book, rules.staked_suffix)
        run.save(
            staking_rewards=AccountPartitionedOutput(rewards, num_buckets, "year(time)")
        )

    run_concurrently(
        run.spark,
        lambda: _save_costs(run, priced_transactions, rules, num_buckets),
        save_rewards,
        lambda: run.save(
            rejected_refids=transactions.rejected_refids(ledger, paired_legs)
        ),
        lambda: run.save(**build_error_tables()),
    )


def _save_reports(
    run: Outputs,
    ledger: DataFrame,
    stored_prices: DataFrame,
    rules: TaxRules,
    quarantine: DataFrame | None,
) -> None:
    paired_legs, price_ranges = run_concurrently(
        run.spark,
        lambda: materialize(transactions.pair_legs(ledger), group_by=["account_id"]),
        lambda: materialize(pricing.price_ranges(stored_prices)),
    )

    def build_error_tables() -> dict[str, DataFrame]:
        quarantine_tables = {} if quarantine is None else {"quarantine": quarantine}
        return {
            "price_conflicts": pricing.find_conflicting_prices(
                stored_prices, price_ranges
            ),
            **quarantine_tables,
        }

    price_book = pricing.select_unambiguous_prices(price_ranges)
    priced_transactions = pricing.with_cost_prices(
        transactions.pairs_to_transactions(paired_legs), price_book
    )
    _save_results(
        run,
        ledger,
        paired_legs,
        priced_transactions,
        price_book,
        rules,
        build_error_tables,
    )


def run_taxes(
    ledger: DataFrame,
    stored_prices: DataFrame,
    output: str,
    rules: TaxRules = DEFAULT_RULES,
    quarantine: DataFrame | None = None,
) -> Outputs:
    """Run the job on a raw ledger and stored prices. Unparseable records passed in `quarantine` are also saved."""
    require_columns(ledger, LEDGER, "ledger")
    require_columns(stored_prices, STORED_PRICES, "prices")
    with new_run(ledger.sparkSession, output) as run:
        _save_reports(run, ledger, stored_prices, rules, quarantine)
    return run


def run_taxes_on_prepared(
    prepared: Prepared, output: str, rules: TaxRules = DEFAULT_RULES
) -> Outputs:
    """Run the job on `Prepared` inputs. Pairing and pricing do not shuffle the bucketed ledger or price book."""
    price_book = prepared.price_book
    with new_run(price_book.sparkSession, output) as run:
        paired_legs = materialize(prepared.pair_legs(), group_by=["account_id"])
        trades = propagate_size_stats(
            paired_legs, transactions.pairs_to_transactions(paired_legs)
        )
        priced_transactions = pricing.with_bucketed_prices(
            trades, price_book, price_buy="asset_buy", fee_price="fee_on"
        )
        error_tables = {"price_conflicts": prepared.price_conflicts}
        _save_results(
            run,
            prepared.ledger,
            paired_legs,
            priced_transactions,
            price_book,
            rules,
            lambda: error_tables,
        )
    return run


def run_taxes_from_paths(
    spark: SparkSession,
    ledger_location: str,
    prices_location: str,
    output: str,
    rules: TaxRules = DEFAULT_RULES,
    csv: CsvReadOptions = CsvReadOptions(),
) -> DataFrame:
    """Run the job on two Parquet or CSV inputs (files, directories or globs) and return the `summarize_run` result.

    If either input is CSV, the summary also counts `bad_files` and `bad_lines` per account. Errors with no known
    account are counted under a null `account_id`.
    """
    ledger = read_input(spark, ledger_location, LEDGER_FILE, csv)
    prices = read_input(spark, prices_location, PRICES_FILE, csv)
    run = run_taxes(
        ledger.rows, prices.rows, output, rules, get_quarantine_records(ledger, prices)
    )
    if "quarantine" not in run:
        return summarize_run(run, ledger.rows)
    return summarize_run(
        run,
        union_by_name(ledger.rows.select("account_id"), run["quarantine"]),
        **_ERROR_COUNTS,
    )


def run_taxes_on_csv(
    spark: SparkSession,
    ledger_location: str,
    prices_location: str,
    output: str,
    csv: CsvReadOptions,
    rules: TaxRules = DEFAULT_RULES,
) -> DataFrame:
    """Run the job on CSV files from multiple accounts.

    Returns the `summarize_run` result for every account with a file, plus `files`, `bad_files` and `bad_lines` counts.
    """
    ledger, prices = run_concurrently(
        spark,
        lambda: read_csv(spark, ledger_location, LEDGER_FILE, csv),
        lambda: read_csv(spark, prices_location, PRICES_FILE, csv),
    )
    run = run_taxes(
        ledger.rows, prices.rows, output, rules, get_quarantine_records(ledger, prices)
    )
    lines_with_account = union_by_name(ledger.lines, prices.lines).where(
        "account_id IS NOT NULL"
    )
    return summarize_run(
        run, lines_with_account, files="count_if(line_no = 1)", **_ERROR_COUNTS
    )


def run_taxes_on_uploads(
    uploads: DataFrame, output: str, rules: TaxRules = DEFAULT_RULES
) -> Outputs:
    """Run the job on CSV uploads, merging each account's overlapping files. Invalid input is saved to `quarantine`."""
    entry_lines, price_lines = (
        parse_uploads(uploads, kind) for kind in (LEDGER_FILE, PRICES_FILE)
    )
    spark = uploads.sparkSession
    with new_run(spark, output) as run:
        entries, prices = run_concurrently(
            spark, lambda: materialize(entry_lines), lambda: materialize(price_lines)
        )
        quarantine = bad_lines(entries).unionByName(bad_lines(prices))
        _save_reports(
            run,
            to_table_rows(entries, LEDGER_FILE),
            to_table_rows(prices, PRICES_FILE),
            rules,
            quarantine,
        )
    return run


def _run_on_market_prices(
    ledger: DataFrame,
    look_up_prices: Callable[[DataFrame], DataFrame],
    output: str,
    rules: TaxRules,
    quarantine: DataFrame | None,
) -> Outputs:
    lookup_keys = require_columns(ledger, LEDGER, "ledger").select(*pricing.ENTRY_KEY)
    spark = ledger.sparkSession
    price_table = VersionedTable(spark, f"{output}/prices", pricing.ENTRY_KEY)
    with new_run(spark, output) as run:
        if price_table.exists():
            lookup_keys = materialize(
                anti_join(
                    lookup_keys,
                    price_table.read().where("price IS NOT NULL"),
                    PRICE_KEY,
                )
            )
        lookup_results = materialize(look_up_prices(lookup_keys))
        run_concurrently(
            spark,
            lambda: price_table.merge(lookup_results.select(*STORED_PRICES)),
            lambda: run.save(unpriced_entries=pricing.unpriced_entries(lookup_results)),
        )
        _save_reports(run, ledger, price_table.read(), rules, quarantine)
    return run


def run_taxes_on_ticks(
    ledger: DataFrame,
    ticks: DataFrame,
    asset_pairs: DataFrame,
    output: str,
    rules: TaxRules = DEFAULT_RULES,
    quarantine: DataFrame | None = None,
) -> Outputs:
    """Run the job with prices from market trades. Entries with no matching price are saved as `unpriced_entries`.

    Prices are saved first, to the `<output>/prices` table. A rerun, after an interruption or with new ledger entries,
    reuses them and looks up only the missing prices.
    """
    return _run_on_market_prices(
        ledger,
        lambda keys: pricing.entry_prices_from_ticks(keys, ticks, asset_pairs),
        output,
        rules,
        quarantine,
    )


def run_taxes_on_candles(
    ledger: DataFrame,
    candle_lines: DataFrame,
    candle_sources: DataFrame,
    output: str,
    rules: TaxRules = DEFAULT_RULES,
    quarantine: DataFrame | None = None,
) -> Outputs:
    """Like `run_taxes_on_ticks`, but price each entry from its nearest candle. Invalid lines are quarantined."""
    parsed_lines = materialize(parse_candle_lines(candle_lines))
    candles = build_asset_candles(parsed_lines, candle_sources)
    invalid_lines = derive(get_invalid_candle_lines(parsed_lines), kind="'candles'")
    quarantine = (
        invalid_lines
        if quarantine is None
        else union_by_name(quarantine, invalid_lines)
    )
    return _run_on_market_prices(
        ledger,
        lambda keys: pricing.entry_prices_from_candles(keys, candles),
        output,
        rules,
        quarantine,
    )


def export_results_csv(run: Outputs, output: str) -> str:
    """Overwrite the export at `output` with the run's three result tables as CSV, sorted by account. Return its path."""
    export = Export(run.spark, output)
    with export.replace() as folder:
        for name in ("cost_report", "realized_gains", "staking_rewards"):
            df = run[name]
            write_csv(df.orderBy(*df.columns[:2]), f"{folder}/{name}.csv")
    return export.folder


def summarize_run(run: Outputs, accounts: DataFrame, **aggregates: str) -> DataFrame:
    """Summarize a run for each account in `accounts`: any `aggregates` over its rows, counts, totals and audit status."""
    combined = union_by_name(
        accounts if aggregates else accounts.select("account_id"),
        run["cost_report"].selectExpr("account_id", "1 AS report_rows"),
        run["realized_gains"].selectExpr("account_id", "1 AS gain_rows", "gain"),
        run["staking_rewards"].selectExpr(
            "account_id", "1 AS reward_rows", "reward_price"
        ),
        run["rejected_refids"].selectExpr("account_id", "1 AS rejected"),
        run["audit_violations"].selectExpr("account_id", "1 AS violation"),
    )
    count_exprs = {
        column: f"count({column})"
        for column in ("report_rows", "gain_rows", "reward_rows", "rejected")
    }
    sum_exprs = {"total_gain": total("gain"), "total_rewards": total("reward_price")}
    agg_exprs = named(
        **aggregates, **count_exprs, **sum_exprs, audits_passed="count(violation) = 0"
    )
    return combined.groupBy("account_id").agg(*agg_exprs)
