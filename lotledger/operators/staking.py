"""Staking reward valuation and income aggregation."""

from pyspark.sql import DataFrame

from lotledger.distributed.joins import lookup_join, with_group_aggregates
from lotledger.functions.assets import STAKED_SUFFIX, is_staked
from lotledger.functions.columns import derive, named
from lotledger.functions.money import total, worth
from lotledger.functions.times import month_start
from lotledger.operators.ledger import normalize
from lotledger.schemas import BOOK_KEY, LEDGER, PRICE_KEY, require_columns
from lotledger.sources.scratch import materialize


def value_rewards(
    ledger: DataFrame, price_book: DataFrame, suffix: str = STAKED_SUFFIX
) -> DataFrame:
    """Return the staking entries of staked assets, settled or not, with their EUR value. Supports streaming input."""
    staked_filter = is_staked("asset", suffix)
    prices = require_columns(
        price_book, [*PRICE_KEY, "price", "time_nearest"], "prices"
    ).where(staked_filter)
    rewards = normalize(
        require_columns(ledger, LEDGER, "ledger").where(
            f"type = 'staking' AND {staked_filter}"
        )
    )
    return derive(
        lookup_join(rewards, prices, PRICE_KEY), reward_price=worth("amount", "price")
    )


def staking_rewards(
    ledger: DataFrame, price_book: DataFrame, suffix: str = STAKED_SUFFIX
) -> DataFrame:
    """Return each valued reward with the total reward value for its account and staked asset."""
    rewards = materialize(value_rewards(ledger, price_book, suffix))
    return with_group_aggregates(
        rewards, BOOK_KEY, reward_price_total=total("reward_price")
    )


def monthly_income(rewards: DataFrame) -> DataFrame:
    """Aggregate valued rewards by account, staked asset and month. Supports streaming input."""
    by_month = rewards.where("time IS NOT NULL").groupBy(
        *BOOK_KEY, *named(month_start=month_start("time"))
    )
    return by_month.agg(
        *named(
            rewards="count(*)",
            unpriced="count_if(price IS NULL)",
            amount=total("amount"),
            income=total("reward_price"),
        )
    )
