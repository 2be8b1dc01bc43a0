"""Expressions for classifying and normalizing asset codes."""

from lotledger.functions.columns import is_in, literal

# Codes as they appear in ledger exports: the reporting currency, all codes worth one euro, and the staking suffix.
BASE_CURRENCY = "ZEUR"
EUROS = ("ZEUR", "EUR.HOLD")
STAKED_SUFFIX = ".S"

# Spending the reporting currency realizes no gain.
EXEMPT_ASSETS = (BASE_CURRENCY,)


def is_base_currency(asset: str) -> str:
    """Check whether the asset is the reporting currency."""
    return f"({asset} = {literal(BASE_CURRENCY)})"


def is_euro(asset: str) -> str:
    """Check whether the asset is any form of the euro."""
    return is_in(asset, EUROS)


def is_staked(asset: str, suffix: str = STAKED_SUFFIX) -> str:
    """Check whether the asset code denotes a staked coin."""
    return f"endswith({asset}, {literal(suffix)})"


def strip_staking_suffix(asset: str, suffix: str = STAKED_SUFFIX) -> str:
    """Remove one trailing staking suffix from the asset code, if present."""
    return f"if({is_staked(asset, suffix)}, left({asset}, length({asset}) - {len(suffix)}), {asset})"
