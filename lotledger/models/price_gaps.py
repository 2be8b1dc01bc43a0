"""Estimate the market price of acquisitions that have no stored price.

The model combines four log-price signals: nearby market ticks, nearby EUR trades in the ledgers, the consideration
paid, and the market's baseline level. Training fits each signal's bias and spread by staleness bucket. The estimate
is the precision-weighted mean of the bias-corrected signals.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from lotledger.distributed.joins import lookup_join
from lotledger.distributed.ordered import Nearest, OrderedGroups, Rows
from lotledger.functions.columns import derive, named, union_by_name
from lotledger.functions.money import ratio
from lotledger.functions.times import minute_epoch, time_literal
from lotledger.models.profiles import fit_profiles
from lotledger.operators.ledger import with_market
from lotledger.operators.pricing import with_prices
from lotledger.schemas import TRADE_KEY
from lotledger.sources.scratch import materialize
from lotledger.sources.store import VersionedTable

CASE_COLUMNS = (*TRADE_KEY, "asset_buy", "time", "known_price")

_QUOTE_SOURCES = ("ticks", "peers")
_PROFILE_KEY = ("signal", "situation")
# Profiles with fewer training cases are unreliable. Their signal falls back to zero bias and the default spread.
_MIN_CASES = 8
_DEFAULT_SPREAD = 0.1


def _prepare_acquisitions(
    transactions: DataFrame, price_book: DataFrame, asset_pairs: DataFrame
) -> DataFrame:
    """Return all transactions with the market pair of each side and the log exchange rate."""
    with_sell_market = with_market(
        derive(transactions, asset="asset_sell"), asset_pairs
    )
    with_sell_market = with_sell_market.withColumnsRenamed(
        {"pair": "sold_pair", "pricing": "sold_pricing"}
    )
    priced = with_prices(
        with_market(derive(with_sell_market, asset="asset_buy"), asset_pairs),
        price_book,
        price="asset_buy",
    )
    return derive(
        priced,
        known_price="if(price > 0, price, NULL)",
        minute_epoch=minute_epoch("time"),
        rate=f"ln({ratio('-amount_sell', 'amount_buy')})",
    ).select(
        *CASE_COLUMNS,
        "pair",
        "pricing",
        "sold_pair",
        "sold_pricing",
        "minute_epoch",
        "rate",
    )


def _interpolation_expr(source: str) -> str:
    """Build SQL that interpolates between a source's adjacent quotes and log-buckets the time to the nearer one."""
    before = f"{source}_before"
    after = f"{source}_after"
    fraction = f"try_divide(minute_epoch - {before}.at, {after}.at - {before}.at)"
    level = f"coalesce({before}.level + {fraction} * ({after}.level - {before}.level), {before}.level, {after}.level)"
    distance = f"least(minute_epoch - {before}.at, {after}.at - minute_epoch)"
    return f"struct({level} AS level, string(floor(log(4, 60 + {distance}))) AS staleness) AS {source}"


def _estimate_market_log_prices(trades: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return the `ticks` and `peers` log prices, each with its staleness, for every traded pair and minute."""
    euro_trades = trades.where("(pricing = 'fiat') != (sold_pricing = 'fiat')")
    quotes = union_by_name(
        ticks.selectExpr(
            "pair", f"{minute_epoch('time')} AS minute_epoch", "ln(price) AS ticks"
        ),
        euro_trades.selectExpr(
            "coalesce(pair, sold_pair) AS pair",
            "minute_epoch",
            "if(pricing = 'fiat', -rate, rate) AS peers",
        ),
        trades.selectExpr(
            "explode(array(pair, sold_pair)) AS pair", "minute_epoch", "true AS asked"
        ),
    )
    means = {
        source: f"double(avg(cast({source} AS decimal(12,8))))"
        for source in _QUOTE_SOURCES
    }
    minute_quotes = (
        quotes.where("pair IS NOT NULL")
        .groupBy("pair", "minute_epoch")
        .agg(*named(asked="any(asked)", **means))
    )
    neighbours = {
        f"{source}_{side}": Nearest(
            f"if({source} IS NULL, NULL, struct(minute_epoch AS at, {source} AS level))",
            frame,
        )
        for source in _QUOTE_SOURCES
        for side, frame in (("before", Rows.SO_FAR), ("after", Rows.FROM_HERE))
    }
    scanned = (
        OrderedGroups.saved(minute_quotes, ["pair"], ["minute_epoch"])
        .scan(**neighbours)
        .rows
    )
    return materialize(
        scanned.where("asked").selectExpr(
            "pair", "minute_epoch", *map(_interpolation_expr, _QUOTE_SOURCES)
        )
    )


def build_case_features(
    transactions: DataFrame,
    price_book: DataFrame,
    ticks: DataFrame,
    asset_pairs: DataFrame,
) -> DataFrame:
    """Return one row per traded-asset acquisition and signal, with the signal's `situation` and log price `level`."""
    trades = materialize(_prepare_acquisitions(transactions, price_book, asset_pairs))
    log_prices = _estimate_market_log_prices(trades, ticks)
    sell_log_prices = log_prices.selectExpr(
        "pair AS sold_pair", "minute_epoch", "ticks AS sold"
    )
    cases = lookup_join(
        trades.where("pair IS NOT NULL"), log_prices, ["pair", "minute_epoch"]
    )
    signals = """stack(4,
        'ticks', ticks.staleness, ticks.level,
        'peers', peers.staleness, peers.level,
        'paid', if(sold_pricing = 'fiat', 'euros', sold.staleness), rate + if(sold_pricing = 'fiat', 0, sold.level),
        'usual', pair, 0D) AS (signal, situation, level)"""
    features = lookup_join(
        cases, sell_log_prices, ["sold_pair", "minute_epoch"]
    ).selectExpr(*CASE_COLUMNS, signals)
    return features.where("level IS NOT NULL")


def fit(cases: DataFrame) -> DataFrame:
    """Fit the bias and spread per signal and situation from cases with a known price."""
    return fit_profiles(cases, _PROFILE_KEY, "ln(known_price) - level").where(
        f"cases >= {_MIN_CASES}"
    )


def predict(cases: DataFrame, model: DataFrame) -> DataFrame:
    """Return each case's price `estimate` in EUR, defaulting to 1 if there is no information on its market."""
    precision = f"if(spread IS NULL AND signal = 'usual', 0, pow(coalesce(spread, {_DEFAULT_SPREAD}D), -2))"
    # Cast to decimal so the sums do not depend on row order.
    weighted = derive(
        lookup_join(cases, model, _PROFILE_KEY),
        weight=f"cast({precision} AS decimal(18,8))",
        vote="weight * cast(level + coalesce(centre, 0) AS decimal(12,8))",
    )
    estimate = f"exp(coalesce({ratio('sum(vote)', 'sum(weight)')}, 0))"
    return weighted.groupBy(*CASE_COLUMNS).agg(*named(estimate=estimate))


def estimate_prices(
    cases: DataFrame, training_cutoff: datetime, model_location: str
) -> DataFrame:
    """Train on priced cases before `training_cutoff`, save the model, and predict prices for all other cases."""
    cases = materialize(cases)
    training_filter = (
        f"time < {time_literal(training_cutoff)} AND known_price IS NOT NULL"
    )
    model = VersionedTable(cases.sparkSession, model_location).replace(
        fit(cases.where(training_filter))
    )
    return predict(cases.where(f"NOT ({training_filter})"), model)
