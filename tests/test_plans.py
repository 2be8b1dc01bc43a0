"""Tests for the physical plan properties that the library's performance depends on."""

import re

import pytest

from lotledger.operators import (
    bases,
    gains,
    lots,
    pricing,
    staking,
    statements,
    transactions,
)
from lotledger.plans.inputs import Inputs
from tests.builders import override_block_size, settings


@pytest.fixture(scope="module")
def inputs(spark, sample_tables):
    return Inputs(spark, sample_tables)


@pytest.fixture
def plan(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def count_shuffles(plan_text):
    return len(re.findall(r"- Exchange ", plan_text))


def test_pairing_uses_single_shuffle_with_partial_aggregation(inputs, plan):
    plan_text = plan(transactions.build_transactions(inputs.ledger))
    assert (
        count_shuffles(plan_text) == 1
        and "partial_" in plan_text
        and "Join" not in plan_text
    )


def test_matching_and_gains_use_single_shuffle_and_no_python_udfs(inputs, plan):
    for df in (
        lots.fifo_allocations(inputs.transactions),
        inputs.sales,
        gains.realized_gains(inputs.matches),
    ):
        plan_text = plan(df)
        assert count_shuffles(plan_text) == 1
        assert not re.search("Join|Python|Arrow|Cartesian", plan_text)


def test_windows_over_large_books_are_partitioned_by_block(spark, inputs, plan):
    with override_block_size(spark, 100):
        books = lots.match_books_fifo(inputs.movements)
    window_specs = re.findall(
        r"windowspecdefinition\(([^)]*)", plan(books.large, "formatted")
    )
    assert window_specs and all("_block" in spec for spec in window_specs)
    assert (
        books.small.groupBy("account_id", "asset")
        .count()
        .where("count > 200")
        .isEmpty()
    )


def test_reward_filters_are_pushed_down(inputs, plan):
    rewards_df = staking.value_rewards(inputs.ledger, inputs.price_book)
    pushed_filters = re.findall(r"PushedFilters: .*", plan(rewards_df, "formatted"))
    assert len(pushed_filters) == 2 and all(
        "StringEndsWith(asset,.S)" in filters for filters in pushed_filters
    )


def test_top_accounts_applies_group_limit_before_shuffle(inputs, plan):
    assert re.search(
        "WindowGroupLimit.*Partial", plan(statements.top_accounts(inputs.sales))
    )


def test_compare_strategies_shuffles_books_once(inputs, plan):
    plan_text = plan(bases.compare_strategies(inputs.priced))
    assert (
        len(re.findall(r"Exchange hashpartitioning\(account_id\S+ asset", plan_text))
        == plan_text.count("MapInArrow")
        == 1
    )


def test_price_joins_filter_rows_before_shuffle(spark, inputs, plan):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        costs_plan = plan(
            pricing.with_cost_prices(inputs.transactions, inputs.price_book)
        )
        ticks_plan = plan(
            pricing.entry_prices_from_ticks(
                inputs.ledger, inputs.ticks, inputs.asset_pairs
            )
        )
    assert re.search(
        r"Exchange hashpartitioning.*fee_on.*\n.*Filter NOT \(fee_on\S+ <=> asset_buy",
        costs_plan,
    )
    assert re.search(r"Filter isnull\(pair", ticks_plan)
