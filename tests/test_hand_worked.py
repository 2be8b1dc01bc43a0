"""Tests for statements, alternative cost bases and reconciliations on small ledgers with hand-computed results."""

from lotledger import schemas
from lotledger.jobs.reports import priced_transactions
from lotledger.operators import (
    audits,
    bases,
    gains,
    lots,
    statements,
    transactions,
    wash_sales,
)
from tests.builders import day, make_entry, make_df, price, make_trade
from tests.compare import assert_same_rows


def buy(refid, time, quantity, amount_eur, fee=0):
    return make_trade(refid, day(time), ("ZEUR", amount_eur, fee), ("AAA", quantity))


def sell(refid, time, quantity, amount_eur, fee=0):
    return make_trade(refid, day(time), ("AAA", quantity), ("ZEUR", amount_eur, fee))


def priced(spark, entries, prices_by_day):
    quotes = [price(day(time), "AAA", value) for time, value in prices_by_day.items()]
    quotes += [price(row["time"], "ZEUR", 1) for row in entries]
    return priced_transactions(
        make_df(spark, schemas.LEDGER, entries),
        make_df(spark, schemas.STORED_PRICES, quotes),
    )


def test_rejects_invalid_filed_allocations(spark):
    sales = [sell(refid, 10 + 366 * year, 2, 500) for year, refid in enumerate("VWXYZ")]
    ledger = sum(sales, buy("A", 1, 1, 100) + buy("B", 2, 3, 30) + buy("C", 3, 9, 9))
    allocations = [
        ("V", "A", 1000),
        ("V", "C", 1),
        *[("W", "A", 1)] * 2,
        *[("X", "B", 2), ("X", "C", 1)],
        ("Y", "B", 2),
        *[("Z", "unknown", 1), ("Z", "C", -1), ("Z", "C", 2), ("Z", None, None)],
    ]
    rows = [
        dict(zip(("refid", "refid_foundings", "quantity"), allocation), account_id=1)
        for allocation in allocations
    ]
    filed_df = make_df(spark, schemas.FILED_ALLOCATIONS, rows)
    assert_same_rows(
        bases.gains_as_filed(
            priced(spark, ledger, {1: 100, 2: 10, 3: 1}), filed_df
        ).drop("account_id", "disposals"),
        [
            (2021, 2, 1, 1, 110, 109),
            (2022, 2, 1, 100, 20, -80),
            (2023, 2, 1, 20, 2, -18),
            (2024, 1, 1, 0, 2, 2),
            (2025, 3, 2, 2, 2, 0),
        ],
    )


def test_lots_bought_with_euros_use_amount_paid_as_cost_basis(spark):
    ledger = [
        *buy("A", 1, 2, 30),
        make_entry("B", day(2), "AAA", 1),
        *sell("X", 3, 3, 100, fee=1),
    ]
    assert_same_rows(
        bases.gains_at_paid_prices(priced(spark, ledger, {1: 10, 2: 20})),
        [(1, 2021, 1, 40, 50, 49, -10)],
    )


def test_sale_has_one_line_per_lot_plus_unfunded_remainder(spark):
    ledger = (
        buy("A", 1, 1, 10, fee=2) + buy("B", 400, 2, 40) + sell("X", 401, 4, 200, fee=4)
    )
    lines_df = statements.tax_lot_lines(
        gains.taxable_matches(priced(spark, ledger, {1: 10, 400: 20}))
    )
    assert_same_rows(
        lines_df.select(
            "refid_foundings", "quantity", "term", "proceeds", "basis", "fees", "gain"
        ),
        [
            ("A", 1, "long", 50, 10, 3, 37),
            ("B", 2, "short", 100, 40, 2, 58),
            (None, 1, "unfunded", 50, 0, 1, 49),
        ],
    )


def test_opening_lot_covers_all_shortfalls(spark):
    ledger = (
        buy("A", 1, 2, 1)
        + sell("X", 2, 3, 1)
        + buy("B", 3, 1, 1)
        + sell("Y", 4, 3, 1)
        + buy("C", 5, 9, 1)
    )
    movements_df = lots.movements(
        transactions.build_transactions(make_df(spark, schemas.LEDGER, ledger))
    )
    assert_same_rows(
        lots.missing_opening_lots(movements_df),
        [(1, "AAA", 3, day(2), 2), (1, "ZEUR", 1, day(1), 1)],
    )


def test_reconciles_holdings(spark):
    entries = [
        *buy("A", 1, 10, 100, fee=1),
        *sell("X", 2, 4, 60),
        *[make_entry("W", day(3), "AAA", -2, 0.5)] * 2,
        make_entry("timeless", None, "AAA", 3),
        make_entry("announced", day(4), "AAA", 7, txid=None),
    ]
    ledger_df = make_df(spark, schemas.LEDGER, entries)
    assert_same_rows(
        audits.reconcile_holdings(ledger_df, transactions.pair_legs(ledger_df)),
        [(1, "AAA", 6.5, 6, 0, 2, 0.5, 3), (1, "ZEUR", -41, 60, 100, 0, 1, 0)],
    )


def test_wash_sale_rule_applies_to_loss_caused_only_by_basis_adjustment(spark):
    ledger = (
        buy("A", 1, 1, 100)
        + sell("X", 50, 1, 50)
        + buy("B", 51, 1, 50)
        + sell("Y", 100, 1, 51)
    )
    ledger += buy("C", 101, 1, 51) + sell("Z", 200, 1, 60)
    restated_df = wash_sales.defer_wash_losses(
        priced(spark, ledger, {1: 100, 51: 50, 101: 51})
    )
    assert_same_rows(
        restated_df.select(
            "refid",
            "net_gain",
            "replaced",
            "basis_added",
            "loss_deferred",
            "adjusted_gain",
        ),
        [("X", -50, 1, 0, 50, 0), ("Y", 1, 1, 50, 49, 0), ("Z", 9, 0, 49, 0, -40)],
    )
