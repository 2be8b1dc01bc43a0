"""Tests for wash-sale deferral and cross-account basis carryover against unit-by-unit simulations."""

import random
from collections import defaultdict
from dataclasses import dataclass, replace

import pytest

from lotledger import schemas
from lotledger.jobs.reports import priced_transactions
from lotledger.operators import pricing, transactions, transfers, wash_sales
from tests.builders import (
    override_block_size,
    day,
    make_entry,
    make_df,
    price,
    make_trade,
)
from tests.compare import assert_same_rows


@dataclass(frozen=True)
class Event:
    """An account's buy, sell, receive or send of whole units of a single asset, at that day's price."""

    day: int
    account: int
    kind: str
    units: int
    price: int
    receiver: int


def make_random_events(kinds, seed):
    rng = random.Random(seed)
    day_offsets = sorted(rng.sample(range(900), 300))
    account_pairs = [rng.sample([1, 2, 3], 2) for _ in day_offsets]
    return [
        Event(
            day_offset,
            account,
            rng.choice(kinds),
            rng.randint(1, 5),
            rng.randint(5, 15),
            receiver,
        )
        for day_offset, (account, receiver) in zip(day_offsets, account_pairs)
    ]


def tables(spark, events):
    entries, prices = [], []
    for event in events:
        refid, time = str(event.day), day(event.day)
        asset_leg = ("AAA", event.units)
        euro_leg = ("ZEUR", event.units * event.price)
        entries += {
            "buy": make_trade(refid, time, euro_leg, asset_leg, event.account),
            "sell": make_trade(refid, time, asset_leg, euro_leg, event.account),
            "receive": [make_entry(refid, time, *asset_leg, account=event.account)],
            "send": [
                make_entry(refid, time, "AAA", -event.units, account=event.account),
                make_entry(refid, time, *asset_leg, account=event.receiver),
            ],
        }[event.kind]
        quotes = (("AAA", event.price), ("ZEUR", 1))
        prices += [
            price(time, *quote, account)
            for quote in quotes
            for account in (event.account, event.receiver)
        ]
    return make_df(spark, schemas.LEDGER, entries), make_df(
        spark, schemas.STORED_PRICES, prices
    )


@dataclass
class Unit:
    origin: Event
    arrival_price: int = 0
    transfers: int = 0
    sold: bool = False
    deferred: float | None = None


def simulate_wash_sales(events):
    units = [
        Unit(event)
        for event in events
        if event.kind != "sell"
        for _ in range(event.units)
    ]
    for sale in (event for event in events if event.kind == "sell"):
        unsold_units = [
            unit
            for unit in units
            if unit.origin.account == sale.account and not unit.sold
        ]
        consumed_units = [unit for unit in unsold_units if unit.origin.day < sale.day][
            : sale.units
        ]
        gain = sale.units * sale.price - sum(
            unit.origin.price for unit in consumed_units
        )
        basis_added = sum(unit.deferred or 0 for unit in consumed_units)
        matched_lots = {unit.origin for unit in consumed_units}
        units_in_window = [
            unit
            for unit in unsold_units
            if unit.origin.kind == "buy" and abs(unit.origin.day - sale.day) <= 30
        ]
        eligible_units = [
            unit
            for unit in units_in_window
            if unit.deferred is None and unit.origin not in matched_lots
        ]
        replacements = (
            eligible_units[: sale.units] if gain - basis_added < -0.005 else []
        )
        for unit in consumed_units:
            unit.sold = True
        for unit in replacements:
            unit.deferred = (basis_added - gain) / sale.units
        loss_deferred = sum(unit.deferred for unit in replacements)
        yield str(sale.day), gain, len(
            replacements
        ), basis_added, loss_deferred, gain - basis_added + loss_deferred


def simulate_transfers(events):
    queues = defaultdict(list)
    for event in events:
        queue = queues[event.account]
        new_unit = Unit(event, event.price)
        if event.kind in ("buy", "receive"):
            queue += [new_unit] * event.units
            continue
        consumed_units, queues[event.account] = (
            queue[: event.units],
            queue[event.units :],
        )
        if event.kind == "send":
            transferred_units = [
                replace(unit, arrival_price=event.price, transfers=unit.transfers + 1)
                for unit in consumed_units
            ]
            queues[event.receiver] += transferred_units + [new_unit] * (
                event.units - len(consumed_units)
            )
            continue
        yield (
            str(event.day),
            min((day(unit.origin.day) for unit in consumed_units), default=None),
            max((unit.transfers for unit in consumed_units), default=0),
            sum(unit.transfers > 0 for unit in consumed_units),
            sum(event.day - unit.origin.day > 365 for unit in consumed_units),
            sum(unit.arrival_price for unit in consumed_units),
            event.units * event.price
            - sum(unit.origin.price for unit in consumed_units),
        )


@pytest.mark.parametrize("block_rows", [None, 30], ids=["whole", "cut"])
def test_wash_sale_losses_are_deferred_to_replacement_units(spark, block_rows):
    events = make_random_events(["buy"] * 4 + ["sell"] * 5 + ["receive"], seed=1)
    expected_rows = list(simulate_wash_sales(events))
    assert any(
        gain >= 0 and loss_deferred > 0
        for _, gain, *_, loss_deferred, _ in expected_rows
    )
    with override_block_size(spark, block_rows):
        restated_df = wash_sales.defer_wash_losses(
            priced_transactions(*tables(spark, events))
        )
    columns = (
        "refid",
        "net_gain",
        "replaced",
        "basis_added",
        "loss_deferred",
        "adjusted_gain",
    )
    assert_same_rows(restated_df.select(*columns), expected_rows)


@pytest.mark.parametrize(
    "inflows", [1, 3], ids=["with shortfalls", "with long holdings"]
)
def test_transfers_preserve_acquisition_date_and_cost_basis(spark, inflows):
    events = make_random_events(
        ["buy"] * inflows + ["receive", "sell", "sell"] + ["send"] * 5, seed=2
    )
    expected_rows = list(simulate_transfers(events))
    assert max(sale[2] for sale in expected_rows) >= 3
    ledger_df, prices_df = tables(spark, events)
    restated_df = transfers.carry_over_transfer_basis(
        transactions.pair_legs(ledger_df),
        pricing.price_book(prices_df),
        transfers.match_transfers(ledger_df),
    )
    columns = (
        "refid",
        "acquired_at",
        "transfers",
        "transferred",
        "long_term",
        "arrival_basis",
        "gain",
    )
    assert_same_rows(restated_df.select(*columns), expected_rows)
