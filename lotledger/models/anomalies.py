"""Rank trades by anomaly score relative to their peer groups, to catch booking errors before filing."""

from pyspark.sql import DataFrame

from lotledger.distributed.joins import lookup_join
from lotledger.distributed.ordered import OrderedGroups, Sum
from lotledger.functions.columns import derive, named
from lotledger.models.profiles import fit_profiles
from lotledger.schemas import TRADE_KEY
from lotledger.sources.scratch import materialize

TRADE_COLUMNS = (*TRADE_KEY, "time", "asset_buy", "asset_sell")

# SQL expressions for each measure: (peer group key, value, minimum spread).
_MEASURES = {
    "value_mismatch": (
        "concat_ws('/', asset_buy, asset_sell)",
        "ln(try_divide(value_buy, value_sell))",
        "0.005D",
    ),
    "fee_rate": ("fee_on", "asinh(fee_pct)", "0.25D"),
    "size": ("string(account_id)", "ln(greatest(value_buy, value_sell))", "0.5D"),
}
# Smaller peer groups give unreliable statistics, so they fall back to the global profile.
_MIN_PEERS = 30


def _compute_z_scores(trades_df: DataFrame) -> DataFrame:
    stack_args = ", ".join(
        f"'{name}', {', '.join(exprs)}" for name, exprs in _MEASURES.items()
    )
    measures_df = trades_df.selectExpr(
        *TRADE_COLUMNS,
        f"stack({len(_MEASURES)}, {stack_args}) AS (measure, peers, value, least_spread)",
    )
    exploded_df = measures_df.selectExpr(
        "measure", "explode(array(peers, NULL)) AS peers", "value"
    )
    profiles_df = materialize(fit_profiles(exploded_df, ["measure", "peers"], "value"))
    peer_stats_df = profiles_df.where(f"cases >= {_MIN_PEERS}").selectExpr(
        "measure", "peers", "struct(centre, spread) AS own"
    )
    global_stats_df = profiles_df.where("peers IS NULL").selectExpr(
        "measure", "struct(centre, spread) AS overall"
    )
    z_scores_df = derive(
        lookup_join(
            lookup_join(measures_df, peer_stats_df, ["measure", "peers"]),
            global_stats_df,
            ["measure"],
        ),
        normal="coalesce(own, overall)",
        z="(value - normal.centre) / greatest(normal.spread, least_spread)",
    )
    return z_scores_df.groupBy(*TRADE_COLUMNS).agg(
        *named(
            **{
                f"{name}_z": f"max(if(measure = '{name}', z, NULL))"
                for name in _MEASURES
            }
        )
    )


def score_trades(valued_df: DataFrame) -> DataFrame:
    """Score each trade from `value_transactions` and `rank` it within its tax year, most anomalous first.

    Baselines for three measures are fitted on the trades themselves: buy/sell value mismatch per market, fee rate per
    fee asset, and trade size per account. Each `_z` column is a robust z-score, or null if a required price is missing.
    `score` is the Euclidean norm of the z-scores, and `reason` names the measure with the largest absolute z-score.
    """
    abs_z_structs = ", ".join(
        f"struct(abs({name}_z) AS size, '{name}' AS name)" for name in _MEASURES
    )
    scored_df = derive(
        _compute_z_scores(materialize(valued_df.where("asset_sell IS NOT NULL"))),
        score=f"sqrt({' + '.join(f'coalesce({name}_z * {name}_z, 0)' for name in _MEASURES)})",
        reason=f"if(score > 0, greatest({abs_z_structs}).name, NULL)",
        tax_year="year(time)",
        normality="-score",
    )
    tax_year_groups = OrderedGroups.saved(
        scored_df, ["tax_year"], ["normality", *TRADE_KEY]
    )
    return tax_year_groups.scan(rank=Sum("1")).rows.drop("normality")
