"""Edge case tests for gain calculations. Each case uses a separate account."""

import math
import random
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest

from lotledger import schemas
from lotledger.functions import exact
from lotledger.functions.columns import derive
from lotledger.jobs.reports import priced_transactions
from lotledger.operators import gains, inventory
from tests.builders import day, make_entry, make_df, price, make_trade
from tests.compare import assert_same_rows

LARGEST = "999999999999.9999999999"


def buy(refid, time, quantity, fee=0):
    return make_trade(refid, day(time), ("ZEUR", 1, fee), ("AAA", quantity))


def sell(refid, time, quantity, proceeds, asset="ZEUR", fee=0):
    return make_trade(refid, day(time), ("AAA", quantity), (asset, proceeds, fee))


# Each case is (ledger entries, default gain, corrected gain). AAA is priced at 10 on every day except day 0.
CASES = {
    "a lot's fee is charged per sale": (
        buy("A", 1, 10, 2) + sell("X", 2, 5, 60) + sell("Y", 3, 5, 70),
        26,
        28,
    ),
    "the sale's fee is added": (buy("A", 1, 1) + sell("X", 2, 1, 15, fee=1), 6, 4),
    "an unpriced lot costs nothing": (buy("A", 0, 1) + sell("X", 2, 1, 15), 15, 15),
    "unpriced proceeds drop the basis": (
        buy("A", 1, 1) + sell("X", 2, 1, 15, asset="BBB"),
        0,
        -10,
    ),
    "an unfunded sale is all gain": (sell("X", 2, 1, 15), 15, 15),
    "a withdrawal consumes nothing": (
        buy("A", 1, 5) + [make_entry("W", day(2), "AAA", -5)] + sell("X", 3, 5, 60),
        10,
        10,
    ),
    "twin sales count once": (
        buy("A", 1, 2) + sell("X", 2, 1, 15) + sell("Y", 3, 1, 15),
        5,
        10,
    ),
    "twins whose doubles differ": (
        buy("A", 1, 0.01, 0.7)
        + buy("B", 2, 0.02, 0.7)
        + buy("C", 3, 0.03, 0.7)
        + sell("X", 4, 0.03, 5)
        + sell("Y", 5, 0.03, 5),
        4,
        7.3,
    ),
    "sales that differ only in their lot's fee": (
        buy("A", 1, 1, 1)
        + buy("B", 2, 1, "1.0000000001")
        + sell("X", 3, 1, 15)
        + sell("Y", 4, 1, 15),
        8,
        8,
    ),
    "sales whose doubles are equal": (
        sell("X", 2, 1, "100000000000.0000000001")
        + sell("Y", 3, 1, "100000000000.0000000002"),
        2e11,
        2e11,
    ),
    "the largest amounts": (
        buy("A", 1, LARGEST, LARGEST) + sell("X", 2, LARGEST, LARGEST),
        -1e13,
        -1e13,
    ),
}


def make_priced_transactions(spark, ledgers, days=range(1, 6)):
    entries = [
        {**row, "account_id": account}
        for account, rows in enumerate(ledgers)
        for row in rows
    ]
    quotes = (("ZEUR", 1), ("AAA", 10))
    prices = [
        price(day(time), *quote, account)
        for account in range(len(ledgers))
        for time in days
        for quote in quotes
    ]
    tables = make_df(spark, schemas.LEDGER, entries), make_df(
        spark, schemas.STORED_PRICES, prices
    )
    return priced_transactions(*tables)


def make_taxable_matches(spark, ledgers, days=range(1, 6)):
    return gains.taxable_matches(make_priced_transactions(spark, ledgers, days))


@pytest.fixture(scope="module")
def results(spark):
    comparison_df = gains.compare_arithmetic(
        make_taxable_matches(spark, [entries for entries, *_ in CASES.values()])
    )
    return {
        list(CASES)[row.account_id]: (row.gain - row.gain_change, row.gain)
        for row in comparison_df.collect()
    }


@pytest.mark.parametrize("name", CASES)
def test_default_and_corrected_gain(results, name):
    assert results[name] == pytest.approx(CASES[name][1:])


def test_gains_from_cost_report_match_realized_gains(spark):
    priced_df = make_priced_transactions(
        spark, [entries for entries, *_ in CASES.values()]
    )
    report_gains_df = gains.gains_from_report(inventory.cost_report(priced_df))
    assert_same_rows(
        report_gains_df, gains.realized_gains(gains.taxable_matches(priced_df))
    )


def test_gains_from_report_runs_exact_dedup_only_on_sales_with_equal_proceeds(
    spark, monkeypatch
):
    dedup_inputs = []
    original_dedup = gains._distinct_sales
    monkeypatch.setattr(
        gains,
        "_distinct_sales",
        lambda df: dedup_inputs.append(df) or original_dedup(df),
    )
    entries = (
        buy("A", 1, 3) + sell("X", 2, 1, 15) + sell("Y", 3, 1, 15) + sell("Z", 4, 1, 16)
    )
    assert (
        gains.gains_from_report(
            inventory.cost_report(make_priced_transactions(spark, [entries]))
        )
        .first()
        .gain
        == 5 + 6
    )
    assert_same_rows(dedup_inputs[0].select("sale.refid"), [("X",), ("Y",)])


def test_exact_products_and_quotients_match_fraction_arithmetic(spark):
    rng = random.Random(3)

    def make_decimal(digits, signed=True):
        magnitude = rng.choice(
            [10**digits - 1, 1, rng.randrange(1, 10 ** rng.randint(1, digits))]
        )
        return Decimal(magnitude * rng.choice([1, -1] if signed else [1])).scaleb(-10)

    shares = [
        sorted([make_decimal(22, signed=False), make_decimal(22, signed=False)])
        for _ in range(500)
    ]
    rows = [
        {"fee": make_decimal(22), "price": make_decimal(18), "part": part, "size": size}
        for part, size in shares
    ]
    schema = {
        **dict.fromkeys(("fee", "part", "size"), schemas.QUANTITY),
        "price": schemas.PRICE,
    }
    terms = exact.product_terms("fee", "price")
    result_df = derive(
        make_df(spark, schema, rows),
        amount=exact.amount(*terms),
        **dict(zip(("high", "middle", "low"), exact.weighted_digits(*terms, "part"))),
        **exact.long_division("share", "high", "middle", "low", "size"),
    )
    for row in result_df.collect():
        scaled_product = Fraction(row.fee) * Fraction(row.price) * 10**20
        assert sum(map(Fraction, row.amount)) * 10**20 == scaled_product
        expected_share = scaled_product * Fraction(row.part) / Fraction(row.size)
        assert (row.share.upper, row.share.lower) == divmod(
            math.floor(expected_share), 10**10
        )
        assert abs(Fraction(row.share.beyond) - expected_share % 1) <= Fraction(
            1, 10**16
        )


def test_sale_dedup_is_exact_for_very_large_amounts(spark):
    amounts = {"X": "200000000000", "Y": "200000000000.0000000001", "Z": "200000000000"}
    entries = [
        leg
        for refid, amount in amounts.items()
        for leg in sell(refid, 1, 1, amount, asset="BBB")
    ]
    tables = make_df(spark, schemas.LEDGER, entries), make_df(
        spark, schemas.STORED_PRICES, [price(day(1), "BBB", 10**7)]
    )
    assert (
        gains.realized_gains(gains.taxable_matches(priced_transactions(*tables)))
        .first()
        .buy_cost
        == 4e18
    )
