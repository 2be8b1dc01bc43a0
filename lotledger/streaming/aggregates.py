"""Streaming aggregations, each of which runs a batch operator incrementally."""

from pyspark.sql import DataFrame

from lotledger.functions.assets import is_staked
from lotledger.operators import ledger, market, pricing, staking
from lotledger.schemas import BOOK_KEY
from lotledger.sources.scratch import materialize
from lotledger.streaming.runner import StreamingTable, start_upsert_stream


def start_positions_stream(
    entries: DataFrame, output: str, every: str | None = None
) -> StreamingTable:
    """Start a stream that upserts each book's position into the `positions` table."""
    return start_upsert_stream(
        ledger.positions(entries), BOOK_KEY, output, "positions", every
    )


def start_minute_candles_stream(
    ticks: DataFrame, output: str, every: str | None = None
) -> StreamingTable:
    """Start a stream that upserts one candle per pair and minute into `candles`. Late ticks update their own minute."""
    return start_upsert_stream(
        market.minute_candles(ticks), ["pair", "timestamp"], output, "candles", every
    )


def start_staking_income_stream(
    entries: DataFrame, stored_prices: DataFrame, output: str, every: str | None = None
) -> StreamingTable:
    """Start a stream that upserts monthly staking income, valued with static prices, into the `income` table."""
    price_book = materialize(
        pricing.price_book(stored_prices).where(is_staked("asset"))
    )
    income = staking.monthly_income(staking.value_rewards(entries, price_book))
    return start_upsert_stream(
        income, [*BOOK_KEY, "month_start"], output, "income", every
    )
