"""Tests for lot matching against hand-computed cases and a queue-based reference implementation."""

import random
import re
from decimal import Decimal
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotledger import schemas
from lotledger.errors import AuditError
from lotledger.operators import lots, strategies
from lotledger.operators.matchers import TRANSACTION_DETAILS, LongTermHighestCostFirst
from lotledger.operators.strategies import (
    HIGHEST_COST_FIRST,
    NEWEST_FIRST,
    OLDEST_FIRST,
)
from lotledger.plans.books import custom_matcher_by_asset
from lotledger.plans.inputs import Inputs
from lotledger.sources.scratch import materialize
from tests import brute_force
from tests.builders import MOVEMENTS, override_block_size, day, make_df
from tests.compare import assert_same_rows
from tests.odd_tables import EdgeCaseTableGenerator

ALLOCATION_COLUMNS = ("account_id", "refid", "refid_foundings", "quantity")
LARGEST = "999999999999.9999999999"

# `A+5@1` is lot A with 5 units on day 1; `X-3@2` is disposal X of 3 units on day 2.
CASES = {
    "exact fit": ("A+5@1 X-5@2 Y-1@3", [("X", "A", "5")]),
    "a shortfall is not carried forward": (
        "A+5@1 X-8@2 B+10@3 Y-10@4",
        [("X", "A", "5"), ("Y", "B", "10")],
    ),
    "the same instant is too late": ("A+5@1 X-5@1", []),
    "tied lots go by refid": ("B+2@1 A+2@1 X-3@2", [("X", "A", "2"), ("X", "B", "1")]),
    "tied disposals go by refid": (
        "A+3@1 Y-2@2 X-2@2",
        [("X", "A", "2"), ("Y", "A", "1")],
    ),
    "no dust is left": (
        "A+0.1@1 B+0.2@2 X-0.3@3 Y-1@4",
        [("X", "A", "0.1"), ("X", "B", "0.2")],
    ),
    "sums outgrow a quantity": (
        f"A+{LARGEST}@1 B+{LARGEST}@2 X-0.0000000001@3 Y-{LARGEST}@4",
        [
            ("X", "A", "0.0000000001"),
            ("Y", "A", "999999999999.9999999998"),
            ("Y", "B", "0.0000000001"),
        ],
    ),
}


def make_movement(account, refid, day_offset, is_lot, quantity, price=None):
    fields = {
        "side": "lot" if is_lot else "disposal",
        "quantity": Decimal(quantity),
        "price": price,
    }
    return {
        "account_id": account,
        "asset": "AAA",
        "refid": refid,
        "time": day(day_offset),
        **fields,
    }


def parse_book(spec, account=1):
    tokens = re.findall(r"(\w)([+-])([\d.]+)@(\d+)", spec)
    return [
        make_movement(account, refid, int(day_offset), sign == "+", quantity)
        for refid, sign, quantity, day_offset in tokens
    ]


def make_edge_case_books():
    """Generate movements for many small books and four large ones.

    The large books cover mixed lots and sales, only two distinct timestamps,
    a single lot shared by all sales, and a single sale after all lots.
    """
    rng = random.Random(7)

    def generate_book(account, size, num_days, lot_probability):
        for i in range(size):
            quantity_and_price = rng.choice(["1", "2", "0.3", "7"]), rng.choice(
                [None, -1, 0, 1, 2, 3, 4]
            )
            yield make_movement(
                account,
                f"r{i}",
                rng.randrange(num_days),
                rng.random() < lot_probability,
                *quantity_and_price,
            )

    moves = [
        move
        for account in range(10, 60)
        for move in generate_book(account, rng.randrange(12), 5, 0.5)
    ]
    moves += [
        *generate_book(1, 400, 150, 0.55),
        *generate_book(2, 120, 2, 0.5),
        *generate_book(3, 120, 50, 0),
        *generate_book(4, 120, 50, 1),
    ]
    return moves + [
        make_movement(3, "source", -1, True, 250, 2),
        make_movement(4, "sweep", 99, False, 250),
    ]


def test_fifo_matches_hand_computed_cases(spark):
    moves = [
        move
        for account, (spec, _) in enumerate(CASES.values())
        for move in parse_book(spec, account)
    ]
    allocations = (
        lots.matches_to_allocations(
            lots.match_oldest_first(make_df(spark, MOVEMENTS, moves))
        )
        .select(*ALLOCATION_COLUMNS)
        .collect()
    )
    for account, (name, (_, expected_rows)) in enumerate(CASES.items()):
        actual_rows = sorted(
            row[1:] for row in allocations if row.account_id == account
        )
        assert actual_rows == [
            (sale, lot, Decimal(quantity)) for sale, lot, quantity in expected_rows
        ], name


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 3), st.integers(0, 6), st.booleans(), st.integers(1, 4)
        ),
        min_size=60,
    )
)
def test_fifo_matches_brute_force(spark, samples):
    moves = [
        make_movement(account, f"r{i}", *rest)
        for i, (account, *rest) in enumerate(samples)
    ]
    allocations_df = lots.matches_to_allocations(
        lots.match_oldest_first(make_df(spark, MOVEMENTS, moves))
    )
    assert_same_rows(
        allocations_df.select(*ALLOCATION_COLUMNS),
        brute_force.compute_allocations(moves, brute_force.oldest),
    )


@pytest.mark.parametrize("block_rows", [None, 20], ids=["whole", "cut"])
class TestHardBooks:
    @pytest.fixture
    def moves(self, spark, block_rows):
        with override_block_size(spark, block_rows):
            yield make_df(spark, MOVEMENTS, make_edge_case_books())

    def test_fifo(self, moves):
        allocations_df = lots.matches_to_allocations(lots.match_oldest_first(moves))
        assert_same_rows(
            allocations_df.select(*ALLOCATION_COLUMNS),
            brute_force.compute_allocations(make_edge_case_books(), brute_force.oldest),
        )

    def test_lifo(self, moves):
        allocations_df = strategies.allocate(moves, NEWEST_FIRST)
        assert_same_rows(
            allocations_df.select(*ALLOCATION_COLUMNS),
            brute_force.compute_allocations(make_edge_case_books(), brute_force.newest),
        )

    def test_hifo_input_is_bounded_by_block_size(self, moves, block_rows, monkeypatch):
        original_take_by_rank = strategies._take_by_rank

        def checked_take_by_rank(ranks, units, parts):
            if block_rows and max(map(len, parts)) > block_rows + 1:
                raise OverflowError("the book was not divided")
            return original_take_by_rank(ranks, units, parts)

        monkeypatch.setattr(strategies, "_take_by_rank", checked_take_by_rank)
        allocations_df = strategies.allocate(moves, HIGHEST_COST_FIRST)
        assert_same_rows(
            allocations_df.select(*ALLOCATION_COLUMNS),
            brute_force.compute_allocations(
                make_edge_case_books(), brute_force.dearest
            ),
        )

    def test_cost_basis_for_multiple_strategies(self, moves):
        bases_df = strategies.bases_by_strategy(
            moves, {"oldest": OLDEST_FIRST}, average="pooled"
        )
        matches = brute_force.match_lots(make_edge_case_books(), brute_force.oldest)
        fifo_basis = sum(
            float(quantity) * (lot["price"] or 0) for _, lot, quantity in matches
        )
        pooled_basis = sum(
            basis
            for *_, basis in brute_force.compute_average_costs(make_edge_case_books())
        )
        assert_same_rows(
            bases_df.selectExpr("sum(oldest)", "sum(pooled)"),
            [(fifo_basis, pooled_basis)],
        )

    def test_average_cost(self, moves):
        costs_df = strategies.average_cost(moves).select(
            "account_id", "refid", "funded", "basis"
        )
        assert_same_rows(
            costs_df, brute_force.compute_average_costs(make_edge_case_books())
        )


def test_resuming_from_open_lots_matches_full_recompute(spark):
    moves_df = make_df(spark, MOVEMENTS, make_edge_case_books())
    before_cutoff = "time < TIMESTAMP_NTZ '2021-01-04'"
    resumed_df = lots.open_lots(moves_df.where(before_cutoff)).unionByName(
        moves_df.where(f"NOT {before_cutoff}")
    )
    expected_df = lots.matches_to_allocations(lots.match_oldest_first(moves_df)).where(
        f"NOT {before_cutoff}"
    )
    assert_same_rows(
        lots.matches_to_allocations(lots.match_oldest_first(resumed_df)), expected_df
    )


def test_resuming_from_prior_allocations_matches_full_recompute(spark):
    moves_df = make_df(spark, MOVEMENTS, make_edge_case_books())
    allocations_df = materialize(
        lots.matches_to_allocations(lots.match_oldest_first(moves_df))
    )
    since_expr = "TIMESTAMP_NTZ '2021-01-01' + if(account_id IN (1, 3), 30, account_id % 5) * INTERVAL 1 DAY"
    resumed_df = lots.resume_books(
        moves_df,
        allocations_df,
        moves_df.selectExpr("account_id", "asset", f"{since_expr} AS since").distinct(),
    )
    assert (
        resumed_df.where("account_id = 1").count()
        < moves_df.where("account_id = 1").count() - 50
    )
    assert_same_rows(
        lots.matches_to_allocations(lots.match_oldest_first(resumed_df)),
        allocations_df.where(f"time >= {since_expr}"),
    )


@pytest.mark.parametrize(
    "book, change, quantity, reason",
    [
        ("A+5@1 X-1@2 B+5@3", {"refid": "B", "time": day(3)}, 1, "future_lot"),
        ("A+5@1 X-1@2", {"refid": "B"}, 1, "unknown_lot"),
        ("A+5@1 X-1@2", {}, 5, "overfilled"),
        ("A+5@1 X-3@2 Y-3@3", {}, 3, "overdrawn"),
    ],
)
def test_invalid_matcher_fails_audit(spark, book, change, quantity, reason):
    def make_invalid_matcher(asset):
        acquired_lots = []
        return SimpleNamespace(
            acquire=acquired_lots.append,
            dispose=lambda sale: [(acquired_lots[0]._replace(**change), quantity)],
        )

    with pytest.raises(AuditError, match=reason):
        strategies.allocate_audited(
            make_df(spark, MOVEMENTS, parse_book(book)), make_invalid_matcher
        )


def make_purchases_df(spark, moves):
    """Build a movements DataFrame whose lots were bought at their `price` in euros, plus a fee of 1."""
    detail_schema = {"asset_sell": "string", "fee_on": "string"}
    detail_schema |= dict.fromkeys(
        ("amount_buy", "amount_sell", "fee"), schemas.QUANTITY
    )
    for move in moves:
        if move["price"] is not None:
            amount_sell = -move["price"] * move["quantity"]
            move.update(
                asset_sell="ZEUR",
                fee_on="ZEUR",
                amount_buy=move["quantity"],
                amount_sell=amount_sell,
                fee=1,
            )
    return make_df(spark, MOVEMENTS | detail_schema, moves)


def test_matcher_ranks_lots_by_cost_and_holding_period_at_each_sale(spark):
    moves = parse_book("A+4@0 B+1@1 C+2@2 D+1@3 W-1@365 X-1@366 Y-1@367 Z-9@900")
    for lot, price in zip(moves, (10, 10, 20)):
        lot["price"] = price
    allocations_df = strategies.allocate(
        make_purchases_df(spark, moves), LongTermHighestCostFirst
    ).select(*ALLOCATION_COLUMNS[1:])
    expected_rows = [
        ("W", "C", 1),
        ("X", "A", 1),
        ("Y", "B", 1),
        ("Z", "C", 1),
        ("Z", "A", 3),
        ("Z", "D", 1),
    ]
    assert_same_rows(allocations_df, expected_rows)


@pytest.mark.parametrize("block_rows", [None, 80], ids=["whole", "cut"])
def test_time_dependent_matcher_is_consistent_across_block_sizes(spark, block_rows):
    moves = [
        {**move, "time": day(0) + 10 * (move["time"] - day(0))}
        for move in make_edge_case_books()
    ]
    with override_block_size(spark, block_rows):
        allocations_df = strategies.allocate(
            make_purchases_df(spark, moves), LongTermHighestCostFirst
        )
    assert (len(allocations_df.inputFiles()) >= 4) == bool(block_rows)
    assert_same_rows(
        allocations_df.select(*ALLOCATION_COLUMNS),
        brute_force.compute_allocations(moves, brute_force.long_held_dearest),
    )


def test_custom_matcher_by_asset_matches_brute_force(spark, sample_tables, tmp_path):
    for folder in (sample_tables, EdgeCaseTableGenerator(seed=1).write(tmp_path)):
        moves = (
            lots.movements(Inputs(spark, folder).transactions, TRANSACTION_DETAILS)
            .toArrow()
            .to_pylist()
        )
        expected_rows = brute_force.compute_allocations(
            moves, brute_force.long_held_dearest
        )
        assert_same_rows(
            custom_matcher_by_asset(spark, folder).select(*ALLOCATION_COLUMNS),
            expected_rows,
        )
