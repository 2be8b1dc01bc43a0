"""Normalize raw ledger entries and summarize their assets."""

from pyspark.sql import DataFrame

from lotledger.distributed.copies import deduplicate
from lotledger.distributed.joins import lookup_join
from lotledger.functions.assets import STAKED_SUFFIX, is_staked, strip_staking_suffix
from lotledger.functions.columns import derive, named
from lotledger.schemas import (
    ASSET_PAIRS,
    BOOK_KEY,
    ENTRY_COLUMNS,
    LEDGER,
    TOTAL_QUANTITY,
    require_columns,
)

# Zero and null amounts count as the buy side.
OPERATION = "if(amount < 0, 'sell', 'buy')"
# The fee is charged on top of the amount.
BALANCE_CHANGE = "(coalesce(amount, 0) - coalesce(fee, 0))"


def deduplicate_entries(ledger: DataFrame) -> DataFrame:
    """Select the ledger columns and drop exact duplicate rows."""
    return deduplicate(require_columns(ledger, LEDGER, "ledger").select(*LEDGER))


def normalize(ledger: DataFrame) -> DataFrame:
    """Drop exact duplicates, label each entry as a buy or sell, and select the columns used for accounting."""
    return derive(deduplicate_entries(ledger), operation=OPERATION).select(
        *ENTRY_COLUMNS
    )


def merge_staked_assets(ledger: DataFrame, suffix: str = STAKED_SUFFIX) -> DataFrame:
    """Treat a coin and its staked form as one asset, dropping the transfers between the two."""
    filtered = ledger.where(
        "(type = 'transfer' AND subtype IN ('stake', 'unstake')) IS NOT TRUE"
    )
    return derive(filtered, asset=strip_staking_suffix("asset", suffix))


def with_market(df: DataFrame, asset_pairs: DataFrame) -> DataFrame:
    """Add the `pair` that prices each row's `asset`, and `pricing`: market, fiat (always priced at 1) or unmapped."""
    pair_lookup = require_columns(asset_pairs, ASSET_PAIRS, "asset pairs").selectExpr(
        "asset", "if(pair IS NULL, 'fiat', 'market') AS pricing", "pair"
    )
    return derive(
        lookup_join(df, pair_lookup, ["asset"]), pricing="coalesce(pricing, 'unmapped')"
    )


def account_assets(ledger: DataFrame, asset_pairs: DataFrame) -> DataFrame:
    """List each account's assets with their entry count, staking flag and pricing method."""
    books = (
        deduplicate_entries(ledger)
        .where("asset IS NOT NULL")
        .groupBy(*BOOK_KEY)
        .agg(*named(entries="count(*)"))
    )
    return with_market(derive(books, staked=is_staked("asset")), asset_pairs)


def positions(ledger: DataFrame) -> DataFrame:
    """Compute each book's holding from all settled entries, including withdrawals and fees. Supports streaming input."""
    settled = deduplicate_entries(
        ledger.where("txid IS NOT NULL AND asset IS NOT NULL")
    )
    return settled.groupBy(*BOOK_KEY).agg(
        *named(
            holding=f"cast(sum({BALANCE_CHANGE}) AS {TOTAL_QUANTITY})",
            entries="count(*)",
            last_time="max(time)",
        )
    )
