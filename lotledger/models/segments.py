"""Account segmentation by exchange activity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from lotledger.functions.assets import is_euro
from lotledger.functions.columns import derive, named
from lotledger.models.training import repartition_deterministically
from lotledger.sources.scratch import materialize

_ACTIVITIES = ("inflow", "buy", "sell", "swap")
SHARES = tuple(f"{activity}_share" for activity in _ACTIVITIES)

# Accounts in the same grid cell are aggregated into one weighted point to bound the size of the training set.
_GRID = 100


def compute_activity_shares(transactions: DataFrame) -> DataFrame:
    """Compute the fractions of each account's transactions that are inflows, buys, sells and swaps."""
    activity = f"""
        CASE WHEN asset_sell IS NULL THEN 'inflow'
             WHEN {is_euro("asset_sell")} THEN 'buy'
             WHEN {is_euro("asset_buy")} THEN 'sell'
             ELSE 'swap'
        END"""
    shares = {
        share: f"count_if(activity = '{name}') / count(*)"
        for share, name in zip(SHARES, _ACTIVITIES)
    }
    return (
        derive(transactions, activity=activity)
        .groupBy("account_id")
        .agg(*named(**shares))
    )


def segment_accounts(
    transactions: DataFrame, num_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Return the output of `compute_activity_shares` with each account's k-means cluster as `segment`."""
    accounts = materialize(compute_activity_shares(transactions))
    if accounts.isEmpty():
        return derive(accounts, segment="0")
    cell = ", ".join(f"floor({share} * {_GRID})" for share in SHARES)
    means = {share: f"double(avg(cast({share} AS decimal(13,12))))" for share in SHARES}
    cells = accounts.groupBy(*named(cell=f"array({cell})")).agg(
        *named(**means, weight="count(*)")
    )
    vectorize = VectorAssembler(inputCols=list(SHARES), outputCol="features").transform
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=100,
        weightCol="weight",
        predictionCol="segment",
    )
    return (
        kmeans.fit(vectorize(repartition_deterministically(cells)))
        .transform(vectorize(accounts))
        .drop("features")
    )
