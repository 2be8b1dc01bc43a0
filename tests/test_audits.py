"""Test audits against external reference data or injected faults."""

from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest

from lotledger import schemas
from lotledger.operators import audits
from tests.builders import day, make_entry, make_df
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    "zone",
    [
        "UTC",
        "Europe/Berlin",
        "America/Sao_Paulo",
        "Australia/Lord_Howe",
        "Pacific/Apia",
    ],
)
def test_dst_conflicts_match_time_zone_database(spark, zone):
    times = [
        datetime(2011, 1, 1, 0, 0, 30, 500) + timedelta(minutes=29 * step)
        for step in range(18_200)
    ]
    expected = []
    for time in times:
        first, second = (
            time.replace(second=0, microsecond=0, tzinfo=ZoneInfo(zone), fold=fold)
            for fold in (0, 1)
        )
        if first.astimezone(UTC).astimezone(first.tzinfo) != first:
            expected.append((time, "skipped", None))
        elif first.utcoffset() != second.utcoffset():
            expected.append((time, "ambiguous", int(first.timestamp())))
    ledger_df = make_df(
        spark,
        schemas.LEDGER,
        [{"account_id": 1, "time": time} for time in [*times, None]],
    )
    assert bool(expected) == (zone != "UTC")
    assert_same_rows(
        audits.find_dst_conflicts(ledger_df, zone).select(
            "time", "problem", "minute_epoch"
        ),
        expected,
    )


def test_missing_entry_causes_discrepancy_in_next_balance(spark):
    entries = [
        make_entry("B", day(1), "AAA", 5, balance=5),
        make_entry("A", day(1), "AAA", -1, fee=1, balance=3),
        make_entry("C", day(2), "AAA", 4, balance=7),
        make_entry("D", day(3), "AAA", 2, balance=9),
    ]
    assert audits.find_balance_discrepancies(
        make_df(spark, schemas.LEDGER, entries)
    ).isEmpty()
    findings_df = audits.find_balance_discrepancies(
        make_df(spark, schemas.LEDGER, entries[:2] + entries[3:])
    )
    assert_same_rows(
        findings_df.select("time", "opening", "previous_time"), [(day(3), 7, day(1))]
    )


def test_fully_allocated_lot_passes_and_smallest_overallocation_is_flagged(spark):
    lot_schema = {
        "account_id": "bigint",
        "refid": "string",
        "amount_buy": schemas.QUANTITY,
    }
    lots_df = make_df(
        spark,
        lot_schema,
        [{"account_id": 1, "refid": refid, "amount_buy": "0.3"} for refid in "AB"],
    )
    lot_quantities = [
        ("A", "0.1"),
        ("A", "0.2"),
        ("B", "0.3000000001"),
        ("C", None),
        (None, "9"),
    ]
    allocations = [
        {"account_id": 1, "refid_foundings": lot, "quantity": quantity}
        for lot, quantity in lot_quantities
    ]
    findings_df = audits.find_overallocated_lots(
        make_df(spark, schemas.FILED_ALLOCATIONS, allocations), lots_df
    )
    assert_same_rows(
        findings_df.select("refid_foundings", "reason"),
        [("B", "overdrawn"), ("C", "unknown_lot")],
    )
