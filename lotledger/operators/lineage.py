"""Funding lineage: a transaction's parents are the transactions whose lots it consumes in FIFO order."""

import operator

from pyspark.sql import DataFrame

from lotledger.distributed.propagate import WEIGHTED_SUM, PropagationAlgebra, propagate
from lotledger.functions.assets import is_euro
from lotledger.functions.columns import derive
from lotledger.functions.money import ratio, worth
from lotledger.operators.lots import match_oldest_first, movements
from lotledger.schemas import TRADE_KEY

# Node values are (depth, origin time, origin refid); edge weights are hop counts.
_LONGEST_CHAIN = PropagationAlgebra(
    scale=lambda value, hops: (value[0] + int(hops), *value[1:]),
    merge=lambda left, right: (max(left[0], right[0]), *min(left[1:], right[1:])),
    in_series=operator.add,
    in_parallel=max,
)


def _propagate_lineage(
    transactions: DataFrame,
    moves: DataFrame,
    value_expr: str,
    weight_expr: str,
    algebra: PropagationAlgebra,
) -> DataFrame:
    """Return the fields of each transaction's `value_expr` struct, merged with values propagated from its parents."""
    edges = (
        match_oldest_first(moves)
        .where("quantity IS NOT NULL")
        .selectExpr(
            "account_id",
            "sale.time",
            "sale.refid AS node",
            "lot.refid AS parent",
            f"{weight_expr} AS weight",
        )
    )
    nodes = transactions.selectExpr(
        "account_id", "time", "refid AS node", f"{value_expr} AS value"
    )
    return propagate(nodes, edges, ["account_id"], algebra).selectExpr(
        "account_id", "node AS refid", "value.*"
    )


def chain_depths(transactions: DataFrame) -> DataFrame:
    """Return the longest funding chain length and the earliest origin for each transaction."""
    value_expr = "struct(0L AS depth, time AS origin_time, refid AS origin_refid)"
    chains = _propagate_lineage(
        transactions, movements(transactions), value_expr, "1D", _LONGEST_CHAIN
    )
    return chains.select(*TRADE_KEY, "depth", "origin_refid", "origin_time")


def origin_shares(transactions: DataFrame) -> DataFrame:
    """Compute the share of each transaction funded by euro deposits, coin inflows, staking and missing history.

    `transactions` must include the `type` of the buy leg.
    """
    origin_expr = f"""
        CASE WHEN asset_sell IS NOT NULL THEN NULL
             WHEN type = 'staking' THEN 'staking'
             WHEN {is_euro("asset_buy")} THEN 'euros'
             ELSE 'coins'
        END"""
    share_fields = ", ".join(
        f"double({origin_expr} <=> '{name}') AS from_{name}"
        for name in ("euros", "coins", "staking")
    )
    weight_expr = ratio("quantity", "sale.quantity")
    known_shares = _propagate_lineage(
        transactions,
        movements(transactions),
        f"struct({share_fields})",
        weight_expr,
        WEIGHTED_SUM,
    )
    return derive(
        known_shares,
        from_unknown="greatest(0, 1 - from_euros - from_coins - from_staking)",
    )


def carryover_gains(priced_transactions: DataFrame) -> DataFrame:
    """Compute gains on sales for euros, treating coin-to-coin swaps as untaxed with cost basis carried over.

    The basis is the market value at `price_buy` for an inflow, the euros paid for a purchase, and the basis of the
    consumed lots for a swap.
    """
    basis_expr = f"""
        CASE WHEN asset_sell IS NULL THEN coalesce({worth("amount_buy", "price_buy")}, 0)
             WHEN {is_euro("asset_sell")} THEN double(-amount_sell)
             ELSE 0
        END"""
    coin_moves = movements(priced_transactions).where(f"NOT {is_euro('asset')}")
    costs = _propagate_lineage(
        priced_transactions,
        coin_moves,
        f"struct({basis_expr} AS basis)",
        ratio("quantity", "lot.quantity"),
        WEIGHTED_SUM,
    )
    euro_sales = priced_transactions.where(
        f"{is_euro('asset_buy')} AND NOT {is_euro('asset_sell')}"
    ).selectExpr(
        *TRADE_KEY, "time", "asset_sell", "coalesce(double(amount_buy), 0) AS proceeds"
    )
    return derive(euro_sales.join(costs, list(TRADE_KEY)), gain="proceeds - basis")
