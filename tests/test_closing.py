"""Test year-end closing and per-account restatements."""

from pathlib import Path

import pytest

from lotledger import schemas
from lotledger.errors import InputError
from lotledger.jobs.closing import ClosedYears, Scope
from lotledger.operators import revisions
from lotledger.operators.transactions import build_transactions
from lotledger.plans.inputs import Inputs
from lotledger.sources.scratch import materialize
from tests.builders import day, make_entry, make_df, corrupt_parquet_files, make_trade
from tests.compare import assert_same_rows
from tests.odd_tables import EdgeCaseTableGenerator

LOT = make_entry("A", day(1), "AAA", 5)
DEPOSIT = make_entry("D", day(400), "AAA", 1)
SALE = make_trade("X", day(350), ("AAA", 5), ("ZEUR", 9))
OTHER_ACCOUNT_ENTRY = make_entry("O", day(2), "AAA", 7, account=2)


@pytest.fixture
def closed(spark, output):
    return ClosedYears(spark, output)


@pytest.fixture
def trades(spark):
    return lambda *entries: build_transactions(make_df(spark, schemas.LEDGER, entries))


@pytest.fixture
def account(spark):
    return lambda account_id: spark.range(account_id, account_id + 1).toDF("account_id")


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    return Inputs(
        spark, EdgeCaseTableGenerator(seed=3).write(tmp_path_factory.mktemp("closing"))
    )


def read_open_lots(closed_years):
    return closed_years.read().select("tax_year", "refid", "remaining")


def files(output):
    return sorted(Path(output).rglob("*"))


def test_closing_one_account_preserves_lots_of_other_accounts(closed, trades):
    closed.close(trades(LOT))
    closed.close(
        trades(OTHER_ACCOUNT_ENTRY, make_entry("P", day(800), "AAA", 1, account=2))
    )
    carried_forward = [
        (year, *lot) for year in (2021, 2022, 2023) for lot in (("A", 5), ("O", 7))
    ]
    assert_same_rows(read_open_lots(closed), [*carried_forward, (2023, "P", 1)])


def test_changed_year_is_reclosed_only_when_declared_complete(closed, trades, output):
    closed.close(trades(LOT, *SALE, DEPOSIT))
    assert_same_rows(
        read_open_lots(closed), [(2021, "X", 9), (2022, "X", 9), (2022, "D", 1)]
    )
    files_before = files(output)
    with pytest.raises(InputError, match="2021 must be closed again for account 1"):
        closed.close(trades(*SALE))
    with pytest.raises(InputError, match="2022 must be closed again for account 1"):
        closed.close(
            trades(LOT, *SALE, make_entry("B", day(360), "AAA", 2)),
            whole=Scope(years=[2021]),
        )
    closed.close(trades(DEPOSIT))
    assert files(output) == files_before
    closed.close(trades(LOT, DEPOSIT), whole=Scope(years=[2021]))
    assert_same_rows(
        read_open_lots(closed), [(2021, "A", 5), (2022, "A", 5), (2022, "D", 1)]
    )


def test_restatement_adds_no_years_and_can_remove_all_account_lots(
    closed, trades, account
):
    closed.close(trades(LOT, OTHER_ACCOUNT_ENTRY))
    closed.restate(
        trades(
            make_entry("E", day(-9), "AAA", 3),
            DEPOSIT,
            {**OTHER_ACCOUNT_ENTRY, "amount": 1},
        ),
        account(1),
    )
    assert_same_rows(read_open_lots(closed), [(2021, "E", 3), (2021, "O", 7)])
    closed.restate(trades(), account(1))
    assert_same_rows(read_open_lots(closed), [(2021, "O", 7)])


def test_restatement_interrupted_between_years_completes_on_retry(
    closed, trades, account, monkeypatch
):
    closed.close(trades(LOT, DEPOSIT, OTHER_ACCOUNT_ENTRY))
    original_close_accounts = closed._close_accounts

    def fail_in_2022(year, *args):
        if year == 2022:
            raise InterruptedError
        original_close_accounts(year, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(closed, "_close_accounts", fail_in_2022)
        closed.restate(trades(LOT, *SALE, DEPOSIT), account(1))
    closed.restate(trades(OTHER_ACCOUNT_ENTRY), account(2))
    closed.restate(trades(LOT, *SALE, DEPOSIT), account(1))
    assert_same_rows(
        read_open_lots(closed),
        [
            (2021, "X", 9),
            (2022, "X", 9),
            (2022, "D", 1),
            (2021, "O", 7),
            (2022, "O", 7),
        ],
    )


def test_restatement_does_not_read_partitions_of_other_accounts(
    closed, trades, account, output
):
    closed.close(trades(LOT, OTHER_ACCOUNT_ENTRY))
    corrupt_parquet_files(output, account_id=2)
    closed.restate(trades(LOT, *SALE), account(1))
    assert len(list(Path(output, "2021").iterdir())) == 2
