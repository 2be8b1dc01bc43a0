"""Tests for approximate aggregations, stratified sampling, and ML models, including holdout evaluation."""

import math
import random
import statistics
from collections import Counter

import numpy as np
import pytest

from lotledger import schemas
from lotledger.functions.columns import derive
from lotledger.models import anomalies, entry_types, price_gaps, segments
from lotledger.operators import estimates, pricing, statements
from lotledger.operators.transactions import build_transactions
from lotledger.plans import expected, insights
from lotledger.plans.catalog import QUERIES
from lotledger.plans.inputs import Inputs
from lotledger.sources.store import VersionedTable
from tests.builders import day, make_entry, make_df, price, settings, make_trade
from tests.compare import assert_same_rows, open_tables
from tests.odd_tables import EdgeCaseTableGenerator

ALTERNATE_SHUFFLE_SETTINGS = {
    "spark.sql.shuffle.partitions": 7,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.fixture(scope="module")
def odd_tables(tmp_path_factory):
    return EdgeCaseTableGenerator(seed=5).write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["sample_tables", "odd_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def query_values_by_key(folder, query):
    """Run a query and return a dict of the last column's values, keyed by the remaining columns."""
    return {
        tuple(key): value for *key, value in open_tables(folder).sql(query).fetchall()
    }


def assert_quantile(estimate, values, quantile):
    sorted_values, size = sorted(values), len(values)
    low = math.floor((quantile - 0.005) * size)
    high = math.ceil((quantile + 0.005) * size) + 1
    assert (
        sorted_values[max(low, 1) - 1] - 1e-6
        <= estimate
        <= sorted_values[min(high, size) - 1] + 1e-6
    )


def test_approx_active_accounts_are_close_to_exact_counts(spark, folder):
    exact = query_values_by_key(
        folder,
        """SELECT asset, period, count(DISTINCT account_id)
           FROM (SELECT *, unnest([strftime(time, '%Y-%m'), strftime(time, '%Y'), 'all']) AS period FROM ledger_entries)
           WHERE txid IS NOT NULL AND time IS NOT NULL AND asset IS NOT NULL GROUP BY ALL""",
    )
    actual = {
        (asset, period): n
        for asset, period, n in insights.approx_active_accounts(spark, folder).collect()
    }
    assert actual == pytest.approx(exact, rel=0.05, abs=2)


def test_approx_active_accounts_are_accurate_at_high_cardinality(spark):
    columns = (
        "id % 200000 AS account_id",
        "'L' AS txid",
        "'AAA' AS asset",
        "TIMESTAMP_NTZ '2021-01-01' AS time",
    )
    counts = estimates.estimate_active_accounts(
        spark.range(500_000).selectExpr(*columns)
    ).collect()
    assert [row.accounts for row in counts] == pytest.approx([200_000] * 3, rel=0.03)


def test_approx_price_staleness_is_close_to_exact_quantiles(spark, folder):
    staleness = {}
    for source in ("ticks", "candles"):
        priced_sql = (
            f"({expected.sql(f'ledger_prices_from_{source}')}) WHERE price IS NOT NULL"
        )
        staleness |= query_values_by_key(
            folder,
            f"SELECT asset, '{source}', list(abs(time_delta)) FROM {priced_sql} GROUP BY ALL",
        )
    rows = QUERIES["approx_price_staleness"](spark, folder).collect()
    assert {row[:2]: (row.entries, row.max_seconds) for row in rows} == {
        key: (len(values), max(values)) for key, values in staleness.items()
    }
    for row in rows:
        for percentile in (50, 95):
            assert_quantile(row[f"p{percentile}"], staleness[row[:2]], percentile / 100)


def test_audit_sample_covers_every_stratum(spark, folder):
    population_sql = (
        f"({expected.sql('trade_transactions')}) WHERE asset_sell != 'ZEUR'"
    )
    sizes = query_values_by_key(
        folder,
        f"SELECT year(time), asset_sell, count(*) FROM {population_sql} GROUP BY ALL",
    )
    sampled_rows = QUERIES["disposal_audit_sample"](spark, folder).collect()
    assert len({row[:2] for row in sampled_rows}) == len(sampled_rows)
    sample_counts = Counter(
        (row.tax_year, row.asset_sell, row.stratum_size) for row in sampled_rows
    )
    assert sample_counts == {
        (*stratum, size): math.ceil(size / 20) for stratum, size in sizes.items()
    }


def test_audit_sample_is_unbiased_and_deterministic_per_seed(spark):
    columns = (
        "1L AS account_id",
        "string(id) AS refid",
        "TIMESTAMP_NTZ '2021-01-01' AS time",
        "'AAA' AS asset_sell",
    )
    sales_df = spark.range(20_000).selectExpr(*columns, "-id AS amount_sell")

    def sample_refids(df, seed):
        return {
            int(row.refid) for row in statements.sample_disposals(df, seed).collect()
        }

    baseline_refids = sample_refids(sales_df, 1)
    assert baseline_refids == sample_refids(sales_df.repartition(7), 1)
    assert len(baseline_refids & sample_refids(sales_df, 2)) < 100
    assert sum(refid < 10_000 for refid in baseline_refids) == pytest.approx(
        500, abs=60
    )


def test_entry_type_model_beats_majority_baseline_without_label_leakage(
    spark, sample_tables, output
):
    predictions_df = insights.entry_type_model(spark, sample_tables, output)
    labelled = predictions_df.where("label IS NOT NULL").collect()
    assert len(labelled) > 200
    assert 4 * sum(row.label != row.predicted for row in labelled) <= sum(
        row.label != "trade" for row in labelled
    )

    holdout_filter = "year(time) >= 2023"
    ledger_df = Inputs(spark, sample_tables).ledger
    corrupted_df = derive(ledger_df, type=f"if({holdout_filter}, reverse(type), type)")
    with settings(spark, ALTERNATE_SHUFFLE_SETTINGS):
        rerun_df = entry_types.impute_entry_types(
            corrupted_df, insights.TRAINING_CUTOFF, f"{output}-again"
        )
    assert_same_rows(rerun_df.drop("label"), predictions_df.drop("label"))
    reloaded_df = entry_types.predict(
        entry_types.build_entry_features(ledger_df),
        entry_types.load_model(spark, output),
    )
    assert_same_rows(
        reloaded_df.where(holdout_filter), predictions_df.where(holdout_filter)
    )


@pytest.mark.parametrize(("learned", "predicted"), [(" Trade", "trade"), (None, None)])
def test_entry_type_imputation_handles_single_class_or_no_labels(
    spark, output, learned, predicted
):
    ledger_df = make_df(
        spark,
        schemas.LEDGER,
        [make_entry("A", day(0), "AAA", 1, type=learned), {"account_id": 1}],
    )
    assert {
        row.predicted
        for row in entry_types.impute_entry_types(ledger_df, day(9), output).collect()
    } == {predicted}


def test_price_gap_model_is_accurate_without_target_leakage(
    spark, sample_tables, output
):
    estimates_df = insights.price_gap_model(spark, sample_tables, output)
    errors = [
        abs(row.estimate / float(row.known_price) - 1)
        for row in estimates_df.collect()
        if row.known_price
    ]
    assert len(errors) > 500
    assert statistics.median(errors) < 0.01
    assert VersionedTable(spark, output).read().count() > 0

    inputs = Inputs(spark, sample_tables)
    train_prices_df = inputs.price_book.where("year(time) < 2023")
    with settings(spark, ALTERNATE_SHUFFLE_SETTINGS):
        features_df = price_gaps.build_case_features(
            inputs.transactions, train_prices_df, inputs.ticks, inputs.asset_pairs
        )
        rerun_df = price_gaps.estimate_prices(
            features_df, insights.TRAINING_CUTOFF, f"{output}-again"
        )
        assert set(rerun_df.drop("known_price").collect()) == set(
            estimates_df.drop("known_price").collect()
        )


def test_price_estimates_are_positive_and_finite_for_all_edge_cases(spark, odd_tables):
    cases_sql = f"({expected.sql('priced_transactions')}) JOIN asset_pairs ON asset = asset_buy AND pair IS NOT NULL"
    holdout_sql = f"SELECT account_id, refid FROM {cases_sql} WHERE year(time) >= 2023 OR coalesce(price_buy, 0) <= 0"
    rows = insights.price_gap_model(spark, odd_tables).collect()
    assert_same_rows(
        [row[:2] for row in rows], open_tables(odd_tables).sql(holdout_sql).fetchall()
    )
    assert all(0 < row.estimate < math.inf for row in rows)


def test_segments_are_compact_and_deterministic(spark, folder):
    rows = insights.account_segments(spark, folder).collect()
    points = np.array([[row[share] for share in segments.SHARES] for row in rows])
    segment_ids, labels = np.unique([row.segment for row in rows], return_inverse=True)
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(len(segment_ids))]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert set(segment_ids) <= {0, 1, 2, 3} and np.allclose(points.sum(axis=1), 1)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        squared_distances[range(len(rows)), labels].sum()
        <= 0.6 * ((points - points.mean(axis=0)) ** 2).sum()
    )
    with settings(spark, ALTERNATE_SHUFFLE_SETTINGS):
        assert set(insights.account_segments(spark, folder).collect()) == set(rows)


def test_injected_anomalies_rank_first(spark):
    rng = random.Random(1)

    def make_purchase(refid, quantity, paid_share=1.0, fee_share=0.002):
        cost_eur = quantity * 10 * paid_share
        return make_trade(
            refid,
            day(1),
            ("ZEUR", round(cost_eur, 4), round(cost_eur * fee_share, 4)),
            ("AAA", quantity),
        )

    entries = [
        leg
        for n in range(300)
        for leg in make_purchase(f"T{n}", rng.randint(5, 50), rng.gauss(1, 0.003))
    ]
    entries += make_purchase("value_mismatch", 20, paid_share=1.2) + make_purchase(
        "fee_rate", 20, fee_share=0.2
    )
    entries += make_purchase("size", 500_000) + make_trade(
        "unpriced", day(2), ("BBB", 1, None), ("CCC", None, None)
    )
    prices_df = make_df(
        spark,
        schemas.STORED_PRICES,
        [price(day(1), "ZEUR", 1), price(day(1), "AAA", 10)],
    )
    trades_df = build_transactions(make_df(spark, schemas.LEDGER, entries))
    valued_df = pricing.value_transactions(trades_df, pricing.price_book(prices_df))
    ranked = anomalies.score_trades(valued_df).sort("rank").collect()
    assert [row.rank for row in ranked] == list(range(1, 305))
    assert all(row.refid == row.reason for row in ranked[:3])
    assert (ranked[-1].refid, ranked[-1].score, ranked[-1].reason) == (
        "unpriced",
        0,
        None,
    )
