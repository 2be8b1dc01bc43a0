"""Tests for table layouts that let downstream steps avoid shuffles, scans and file reads."""

import re

import pytest

from lotledger import cli, schemas
from lotledger.distributed import blocks
from lotledger.distributed.ordered import OrderedGroups
from lotledger.errors import InputError
from lotledger.jobs import tax_run
from lotledger.jobs.outputs import AccountPartitionedOutput, Outputs, new_run
from lotledger.jobs.prepared import Prepared
from lotledger.operators import (
    gains,
    inventory,
    lots,
    pricing,
    strategies,
    transactions,
)
from lotledger.operators.matchers import LongTermHighestCostFirst
from lotledger.plans import audits, books, flows, markets, streams
from lotledger.plans.inputs import Inputs
from lotledger.sources.buckets import BUCKET_ROWS_SETTING
from lotledger.sources.scratch import materialize
from lotledger.sources.sizes import get_row_count_upper_bound, size_bounds
from tests.builders import (
    override_block_size,
    day,
    make_entry,
    make_df,
    price,
    settings,
    corrupt_parquet_files,
)
from tests.compare import assert_same_rows, collect_rows

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture(scope="module")
def inputs(spark, sample_tables):
    return Inputs(spark, sample_tables)


@pytest.fixture(scope="module")
def location(inputs, tmp_path_factory):
    location = str(tmp_path_factory.mktemp("prepared") / "with space")
    table_args = [
        "--ledger",
        inputs.location(Inputs.ledger),
        "--prices",
        inputs.location(Inputs.stored_prices),
    ]
    assert cli.main(["prepare", *table_args, "--output", location]) == 0
    return location


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_spark_jobs(spark, job_group: str, action) -> int:
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def test_pairing_prepared_ledger_avoids_shuffle_in_new_session(spark, inputs, location):
    paired_df = Prepared.at(spark.newSession(), location).pair_legs()
    assert (
        "Exchange" not in get_physical_plan(paired_df)
        and spark.catalog.listTables() == []
    )
    assert_same_rows(transactions.pairs_to_transactions(paired_df), inputs.transactions)


def test_bucketed_price_join_shuffles_only_transactions_once(spark, inputs, location):
    price_book = Prepared.at(spark, location).price_book
    with settings(spark, NO_BROADCASTS):
        priced_df = pricing.with_bucketed_prices(
            inputs.transactions, price_book, price_buy="asset_buy", fee_price="fee_on"
        )
        (exchange_child,) = re.findall(
            r"Exchange .*\n(.*)", get_physical_plan(priced_df)
        )
        assert (
            "amount_buy" in exchange_child
            and get_physical_plan(priced_df).count("Bucketed: true") == 2
        )
        assert_same_rows(priced_df, inputs.priced)


def test_skewed_refids_and_timestamps_bypass_bucketing(spark, output):
    entries = [make_entry(None, day(i), "AAA", 1) for i in range(200)]
    entries += [
        make_entry(f"r{i}", day(i // 200), ("AAA", "BBB")[i % 2], 1) for i in range(205)
    ]
    ledger_df = make_df(spark, schemas.LEDGER, entries)
    prices_df = make_df(
        spark, schemas.STORED_PRICES, [price(day(0), "AAA", 2), price(day(1), "BBB", 3)]
    )
    with override_block_size(spark, 20):
        prepared = Prepared.save(ledger_df, prices_df, output)
        trades_df = transactions.pairs_to_transactions(prepared.pair_legs())
        priced_df = pricing.with_bucketed_prices(
            trades_df, prepared.price_book, price="asset_buy"
        )
    assert [part.count() for part in prepared.parts] == [
        205,
        200,
    ] and "BroadcastHashJoin" in get_physical_plan(priced_df)
    assert_same_rows(
        priced_df.groupBy("price").count(), [(2, 100), (3, 2), (None, 103)]
    )


def test_planning_with_known_size_stats_triggers_no_spark_jobs(spark, inputs):
    trades_df = inputs.transactions
    priced_df = inputs.priced

    def build_plans():
        inventory.cost_report(priced_df)
        gains.taxable_matches(priced_df)
        lots.find_shortfalls(lots.movements(trades_df))
        for strategy in (strategies.NEWEST_FIRST, LongTermHighestCostFirst):
            strategies.allocate(lots.movements(trades_df), strategy)

    assert count_spark_jobs(spark, "measured", build_plans) == 0
    assert (
        count_spark_jobs(
            spark, "unknown", lambda: lots.fifo_allocations(trades_df.union(trades_df))
        )
        > 0
    )


@pytest.mark.parametrize(
    "query",
    [
        audits.audit_balances,
        audits.disposal_audit_sample,
        audits.holdings_reconciliation,
        books.fifo_with_withdrawals,
        flows.cross_account_basis_transfer,
        flows.funding_chain_depth,
        markets.tick_price_spikes,
        streams.stream_fifo_allocations,
    ],
)
def test_ordered_steps_get_group_sizes_without_scanning(
    spark, sample_tables, monkeypatch, query
):
    requested_keys = []

    def size_bounds_spy(df, keys):
        requested_keys.append(keys)
        assert size_bounds(df, keys) is not None
        return size_bounds(df, keys)

    monkeypatch.setattr(blocks, "size_bounds", size_bounds_spy)
    query(spark, sample_tables)
    assert requested_keys


def test_size_stats_bound_group_sizes_and_detect_skew(spark):
    df = materialize(
        spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key"),
        group_by=["key"],
    )
    assert (
        10_000 <= size_bounds(df, ["key", "id"]).max() < 10_100
        and get_row_count_upper_bound(df) == 30_000
    )
    assert size_bounds(df, ["id"]) is None
    with override_block_size(spark, 1000):
        groups = OrderedGroups.of(df, ["key"], ["id"])
    assert (groups.small.count(), groups.large.count()) == (20_000, 10_000)


def test_reading_by_account_and_year_prunes_partitions(spark, location, output):
    with settings(spark, {BUCKET_ROWS_SETTING: 1000}):
        tax_run.run_taxes_on_prepared(Prepared.at(spark, location), output)
    run = Outputs.current(spark, output)
    report_df = spark.read.parquet(f"{run.folder}/cost_report")
    account, bucket = (
        report_df.groupBy("account_id", "account_bucket")
        .count()
        .orderBy("count")
        .tail(1)[0][:2]
    )
    other_account = (
        report_df.where(f"account_bucket != {bucket} AND in_year = 2022")
        .first()
        .account_id
    )
    prior_year_refid = (
        report_df.where(f"account_id = {account} AND in_year = 2021").first().refid
    )
    expected_rows = collect_rows(
        run["cost_report"].where(f"account_id = {account} AND year(time) = 2022")
    )
    corrupt_parquet_files(f"{run.folder}/cost_report", account_id=other_account)
    corrupt_parquet_files(
        f"{run.folder}/cost_report/in_year=2021/account_bucket={bucket}",
        refid=prior_year_refid,
    )
    statement_df = run.of_account("cost_report", account, 2022)
    assert expected_rows and re.search(
        rf"PartitionFilters: \[[^]]*account_bucket#\d+ = {bucket}",
        get_physical_plan(statement_df),
    )
    assert_same_rows(statement_df, expected_rows)
    assert_same_rows(
        run.of_account("realized_gains", account),
        run["realized_gains"].where(f"account_id = {account}"),
    )
    with pytest.raises(InputError, match="not kept by year"):
        run.of_account("realized_gains", account, 2022)


def test_empty_account_partitioned_table_preserves_columns(spark, output):
    with new_run(spark, output) as run:
        run.save(
            entries=AccountPartitionedOutput(
                make_df(spark, schemas.LEDGER, []), 4, "year(time)"
            )
        )
    entries_df = Outputs.current(spark, output).of_account("entries", 1, 2021)
    assert entries_df.columns == list(schemas.LEDGER) and entries_df.isEmpty()
