"""End-to-end tests of the tax job on the worked example. Expected results were computed by hand."""

from datetime import datetime
from types import SimpleNamespace

import pytest

from lotledger import cli, schemas
from lotledger.errors import AuditError, InputError
from lotledger.jobs import reports, tax_run
from lotledger.jobs.outputs import Outputs
from lotledger.jobs.tax_run import TaxRules
from lotledger.operators import gains, inventory, pricing
from lotledger.operators.strategies import NEWEST_FIRST
from lotledger.sources.exports import read_csv
from lotledger.sources.lines import LEDGER_FILE
from lotledger.sources.store import VersionedTable, VersionStore
from tests import worked_example
from tests.builders import make_df, write_table
from tests.compare import assert_same_rows

COST_COLUMNS = ("buy_cost", "buy_fee_cost", "sell_cost", "sell_fee_cost")


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("example")
    (folder / "ledger.csv").write_text(worked_example.LEDGER_CSV)
    return folder


@pytest.fixture(scope="module")
def ledger(spark, folder):
    return read_csv(spark, str(folder / "ledger.csv"), LEDGER_FILE).rows


@pytest.fixture(scope="module")
def market(spark):
    ticks_df = make_df(spark, schemas.TICKS, worked_example.TICKS)
    return ticks_df, make_df(spark, schemas.ASSET_PAIRS, worked_example.ASSET_PAIRS)


@pytest.fixture(scope="module")
def run(ledger, market, folder):
    return tax_run.run_taxes_on_ticks(ledger, *market, str(folder / "run"))


@pytest.fixture(scope="module")
def prices(spark, run, folder):
    return VersionedTable(
        spark, str(folder / "run" / "prices"), pricing.ENTRY_KEY
    ).read()


def test_cost_report(run):
    report_df = run["cost_report"].select(
        "refid", "refid_foundings", "quantity", "quantity_pct", "fee_pct", *COST_COLUMNS
    )
    assert_same_rows(
        report_df,
        [
            ("D1", None, None, None, 0, 1000, 0, None, None),
            ("T1", "D1", 200, 100, 1.010101, 200, 2, 200, 0),
            ("T2", "D1", 450, 100, 0.671141, 450, 3, 450, 0),
            ("T3", "T1", 2, 50, 0.497512, 800, 4, 200, 1),
            ("T3", "T2", 2, 50, 0.497512, 800, 4, 300, 1.5),
            ("T4", "T2", 1, 50, 0.502513, 500, 2.5, 150, 1.5),
            ("S1", None, None, None, 0, 6, 0, None, None),
            ("S2", None, None, None, 0, 6, 0, None, None),
        ],
    )


def test_gains_rewards_and_summary(run, ledger):
    last_sale_time = datetime(2021, 1, 5, 10, 0, 30)
    first_lot_time = datetime(2021, 1, 2, 10, 0, 30)
    assert_same_rows(
        run["realized_gains"],
        [(0, "XETH", 1306.5, 6.5, 654, 4, last_sale_time, first_lot_time, 652.5)],
    )
    rewards_df = run["staking_rewards"].select(
        "refid", "reward_price", "reward_price_total"
    )
    assert_same_rows(rewards_df, [("S1", 6, 12), ("S2", 6, 12)])
    assert_same_rows(
        tax_run.summarize_run(run, ledger), [(0, 8, 1, 2, 0, 652.5, 12, True)]
    )


def test_corrected_arithmetic_and_exempt_assets(run):
    corrected_df = gains.gains_from_report(run["cost_report"], arithmetic="corrected")
    assert_same_rows(
        corrected_df.select(*COST_COLUMNS, "gain"), [(1293.5, 6.5, 655, 5, 638.5)]
    )
    euro_gains_df = gains.gains_from_report(run["cost_report"], exempt=["XETH", "it's"])
    assert_same_rows(euro_gains_df.select("asset_sell", "gain"), [("ZEUR", 5)])


def test_saved_inventory_is_valued_without_rematching_lots(run, prices):
    inventory_df = run["cost_report"].select(*schemas.INVENTORY_COLUMNS)
    assert_same_rows(
        inventory.value_inventory(inventory_df, pricing.price_book(prices)),
        run["cost_report"],
    )


def test_rerun_reuses_saved_prices(spark, run, ledger, market, folder):
    ticks_df, asset_pairs_df = market
    tax_run.run_taxes_on_ticks(
        ledger, ticks_df.limit(0), asset_pairs_df, str(folder / "run")
    )
    rerun = Outputs.current(spark, str(folder / "run"))
    assert rerun.folder != run.folder
    for name in (
        "cost_report",
        "realized_gains",
        "staking_rewards",
        "unpriced_entries",
    ):
        assert_same_rows(rerun[name], run[name])


def test_failed_audit_keeps_previous_run_current(spark, ledger, prices, output):
    def overdraw_first_lot(asset):
        lots = []
        return SimpleNamespace(
            acquire=lots.append, dispose=lambda sale: [(lots[0], sale.quantity)]
        )

    valid_run = tax_run.run_taxes(
        ledger, prices, output, TaxRules(strategy=NEWEST_FIRST)
    )
    with pytest.raises(AuditError, match="overdrawn"):
        tax_run.run_taxes(ledger, prices, output, TaxRules(strategy=overdraw_first_lot))
    current_run = Outputs.current(spark, output)
    assert current_run.folder == valid_run.folder
    sales_df = (
        current_run["cost_report"]
        .where("asset_sell = 'XETH'")
        .select("refid", "refid_foundings", "sell_cost")
    )
    assert_same_rows(
        sales_df, [("T3", "T2", 450), ("T3", "T1", 100), ("T4", "T1", 100)]
    )


def test_errors_identify_missing_inputs_and_columns(
    spark, ledger, prices, folder, output
):
    with pytest.raises(InputError, match="ledger lacks the columns: txid, fee"):
        tax_run.run_taxes(ledger.drop("fee", "txid"), prices, output)
    with pytest.raises(InputError, match="missing input: prices"):
        reports.save_staking_rewards(ledger, None, output)
    with pytest.raises(InputError, match="missing input: inventory"):
        inventory.value_inventory(None, prices)
    with pytest.raises(InputError, match="missing input: .*nowhere"):
        tax_run.run_taxes_from_paths(
            spark, str(folder / "ledger.csv"), str(folder / "nowhere"), output
        )
    assert VersionStore(spark, output).live() == []


def test_cli_runs_on_csv_files(spark, ledger, market, folder, output, capsys):
    reports.save_tick_prices(ledger, *market, str(folder / "priced"))
    prices_csv = f"{VersionStore(spark, str(folder / 'priced')).current()}/prices.csv"
    input_args = ["--ledger", str(folder / "ledger.csv"), "--prices", prices_csv]
    assert (
        cli.main(
            [
                "tax-run",
                *input_args,
                "--output",
                output,
                "--arithmetic",
                "corrected",
                "--csv",
            ]
        )
        == 0
    )
    export_dir = f"{output}/csv/current"
    assert export_dir in capsys.readouterr().out
    assert_same_rows(
        spark.read.csv(f"{export_dir}/realized_gains.csv", header=True).select("gain"),
        [("638.5",)],
    )


def test_cli_runs_on_per_account_directories_with_candle_files(
    spark, tmp_path, output, capsys
):
    for account in (7, 8):
        (tmp_path / "owners" / str(account)).mkdir(parents=True)
        # The last line is deliberately malformed.
        text = worked_example.LEDGER_CSV.replace(",", ";") + "L13;cut off"
        (tmp_path / "owners" / str(account) / "ledger.csv").write_text(text)
    (tmp_path / "ether.txt").write_text(
        "1609581600,1,1,1,100,1,1\n1609668000,1,1,1,150,1,1\nnot a candle\n"
    )
    reader_args = ["--account", "split_part(path, '/', -2)", "--read", "delimiter=;"]
    input_args = [
        "--ledger",
        f"{tmp_path}/owners",
        "--candles",
        f"XETH={tmp_path}/ether.txt",
    ]
    assert cli.main(["tax-run", *input_args, *reader_args, "--output", output]) == 0
    assert "3 unusable files or lines" in capsys.readouterr().out
    run = Outputs.current(spark, output)
    # The gain on T3 is 804 - 502.5. For T4, only the fee is priced (0.01 at 150).
    assert_same_rows(
        run["realized_gains"].select("account_id", "gain"), [(7, 303), (8, 303)]
    )
    unpriced_df = run["unpriced_entries"].select("asset", "reason").distinct()
    assert_same_rows(unpriced_df, [("ADA", "no_candle"), ("ADA.S", "no_candle")])


def test_cli_runs_query_and_reports_errors(spark, tmp_path, output, capsys):
    filed_allocation = {
        "account_id": 1,
        "time": datetime(2021, 1, 1),
        "time_founding": datetime(2021, 1, 2),
    }
    write_table(
        tmp_path / "filed_allocations.parquet",
        schemas.FILED_ALLOCATIONS,
        [filed_allocation],
    )
    assert (
        cli.main(
            ["run", "audit_lot_timing", "--tables", str(tmp_path), "--output", output]
        )
        == 0
    )
    assert "future_lot" in capsys.readouterr().out
    assert VersionedTable(spark, output).read().count() == 1
    assert cli.main(["run", "audit_balances", "--tables", str(tmp_path)]) == 1
    assert "missing input" in capsys.readouterr().err
