"""Queries for approximate aggregates and machine learning models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lotledger.models import anomalies, entry_types, price_gaps, segments
from lotledger.operators import estimates, pricing
from lotledger.operators.transactions import build_transactions
from lotledger.plans.inputs import Inputs

# Models are trained on data before this cutoff; the rest is held out for testing.
TRAINING_CUTOFF = datetime(2023, 1, 1)


def approx_active_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of active accounts for each asset per month, per year and overall."""
    return estimates.estimate_active_accounts(Inputs(spark, folder).ledger)


def entry_type_model(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    learn_before: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict the type of each entry outside the training set."""
    inputs = Inputs(spark, folder, output)
    return entry_types.impute_entry_types(inputs.ledger, learn_before, inputs.output)


def price_gap_model(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    learn_before: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Estimate the price of each acquisition outside the training set."""
    inputs = Inputs(spark, folder, output)
    trades = build_transactions(inputs.ledger)
    features = price_gaps.build_case_features(
        trades, inputs.price_book, inputs.ticks, inputs.asset_pairs
    )
    return price_gaps.estimate_prices(features, learn_before, inputs.output)


def account_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Group accounts into four segments by exchange activity: buying, selling, swapping or receiving."""
    return segments.segment_accounts(build_transactions(Inputs(spark, folder).ledger))


def trade_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an anomaly score and rank for each trade."""
    inputs = Inputs(spark, folder)
    return anomalies.score_trades(
        pricing.value_transactions(build_transactions(inputs.ledger), inputs.price_book)
    )
