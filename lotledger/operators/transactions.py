"""Pair ledger legs into transactions.

A leg is a settled entry, i.e. one with a txid. Legs with the same account and refid form a transaction if there is
exactly one buy leg and at most one sell leg, each with a non-null time and asset. Other refids with a buy leg are
rejected. Refids with only sell legs, such as withdrawals, are not transactions.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lotledger.distributed.joins import lookup_join
from lotledger.functions.columns import derive, named, struct
from lotledger.functions.money import ratio
from lotledger.operators.ledger import OPERATION, deduplicate_entries
from lotledger.schemas import LEDGER, TRADE_KEY, require_columns
from lotledger.sources.scratch import materialize

_LEG = struct(column for column in LEDGER if column not in TRADE_KEY)
_SELL_LEG_PAYS = "sell.fee > 0"


def _extract_legs(ledger: DataFrame) -> DataFrame:
    return derive(
        require_columns(ledger, LEDGER, "ledger").where("txid IS NOT NULL"),
        operation=OPERATION,
    )


def pair_legs(ledger: DataFrame) -> DataFrame:
    """Return one row per refid with its `buy` and `sell` legs and any rejection `reason`. Supports streaming input.

    A side has a single distinct leg if and only if its min and max legs are equal. One aggregation with constant-size
    state per refid therefore both deduplicates legs and detects extra ones, however many rows share the refid.
    """
    legs = _extract_legs(ledger).selectExpr(
        *TRADE_KEY,
        *(
            f"if(operation = '{side}', {_LEG}, NULL) AS {side}"
            for side in ("buy", "sell")
        ),
    )
    min_max_legs = legs.groupBy(*reversed(TRADE_KEY)).agg(
        *named(
            last_buy="max(buy)", last_sell="max(sell)", buy="min(buy)", sell="min(sell)"
        )
    )
    reason_expr = """
        CASE WHEN buy IS NULL THEN NULL
             WHEN refid IS NULL THEN 'no_refid'
             WHEN several_legs THEN 'several_legs'
             WHEN buy.time IS NULL OR coalesce(sell, buy).time IS NULL THEN 'no_time'
             WHEN buy.asset IS NULL OR coalesce(sell, buy).asset IS NULL THEN 'no_asset'
        END"""
    validated = derive(
        min_max_legs,
        several_legs="NOT (buy <=> last_buy AND sell <=> last_sell)",
        reason=reason_expr,
    )
    leg_columns = (
        col(side).dropFields("subtype", "aclass", "balance").alias(side)
        for side in ("buy", "sell")
    )
    return validated.select(*TRADE_KEY, *leg_columns, "several_legs", "reason")


def _filter_valid_pairs(paired: DataFrame) -> DataFrame:
    return paired.where("buy IS NOT NULL AND reason IS NULL")


def pairs_to_transactions(paired: DataFrame, **extra_columns: str) -> DataFrame:
    """Convert valid leg pairs to transactions, adding `extra_columns` computed from the two legs.

    A transaction uses the buy leg's time and a single fee: the sell leg's if positive, otherwise the buy leg's.
    """
    sell_fee_ratio = ratio("sell.fee", "sell.fee + sell.amount")
    buy_fee_ratio = ratio("buy.fee", "buy.fee + buy.amount")
    return _filter_valid_pairs(paired).select(
        *TRADE_KEY,
        *named(
            time="buy.time",
            asset_buy="buy.asset",
            amount_buy="buy.amount",
            asset_sell="sell.asset",
            amount_sell="sell.amount",
            fee_on=f"if({_SELL_LEG_PAYS}, sell.asset, buy.asset)",
            fee=f"if({_SELL_LEG_PAYS}, sell.fee, buy.fee)",
            fee_pct=f"if({_SELL_LEG_PAYS}, -100 * {sell_fee_ratio}, 100 * {buy_fee_ratio})",
            **extra_columns,
        ),
    )


def build_transactions(ledger: DataFrame) -> DataFrame:
    """Return one row per trade, deposit or reward in a raw ledger."""
    return pairs_to_transactions(pair_legs(ledger))


def select_outflows(paired: DataFrame) -> DataFrame:
    """Return the refids whose only leg is a sell leg, i.e. outflows with nothing received in exchange."""
    sell_only = paired.where("buy IS NULL AND NOT several_legs")
    return sell_only.select(
        *TRADE_KEY, "sell.txid", "sell.time", "sell.asset", "sell.amount"
    ).dropna()


def rejected_refids(ledger: DataFrame, paired: DataFrame) -> DataFrame:
    """Return the rejected refids with their rejection reason and distinct buy and sell leg counts."""
    rejected = materialize(
        paired.where("reason IS NOT NULL").select(*TRADE_KEY, "reason")
    )
    legs = (
        lookup_join(_extract_legs(ledger.select(*LEDGER)), rejected, TRADE_KEY)
        .where("reason IS NOT NULL")
        .distinct()
    )
    return legs.groupBy(*TRADE_KEY, "reason").agg(
        *named(
            buy_legs="count_if(operation = 'buy')",
            sell_legs="count_if(operation = 'sell')",
        )
    )


def leg_pairs(ledger: DataFrame) -> DataFrame:
    """Join each buy leg to every sell leg with the same account and refid, for inspecting multi-leg trades."""
    legs = _extract_legs(deduplicate_entries(ledger)).where("refid IS NOT NULL")

    def select_side(operation: str, *shared_columns: str) -> DataFrame:
        suffixed_columns = (
            f"{column} AS {column}_{operation}"
            for column in ("txid", "asset", "amount", "fee")
        )
        return legs.where(f"operation = '{operation}'").selectExpr(
            *TRADE_KEY, *shared_columns, *suffixed_columns
        )

    return lookup_join(select_side("buy", "time"), select_side("sell"), TRADE_KEY)


def find_lossy_pairings(paired: DataFrame) -> DataFrame:
    """Return the trades that lose information when paired: the leg times differ, or a second fee is dropped."""
    trades = derive(
        _filter_valid_pairs(paired).where("sell IS NOT NULL"),
        unchosen=f"if({_SELL_LEG_PAYS}, buy, sell)",
    )
    return trades.select(
        *TRADE_KEY,
        *named(
            time_buy="buy.time",
            time_sell="sell.time",
            lost_fee="if(unchosen.fee != 0, unchosen.fee, NULL)",
            lost_fee_on="if(unchosen.fee != 0, unchosen.asset, NULL)",
        ),
    ).where("time_buy != time_sell OR lost_fee IS NOT NULL")
