"""Approximate statistics from mergeable sketches, whose size is independent of group size."""

from pyspark.sql import DataFrame

from lotledger.functions.columns import named

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def _percentile_exprs(value_expr: str, *percentiles: int) -> dict[str, str]:
    fractions = ", ".join(str(percentile / 100) for percentile in percentiles)
    sketch = (
        f"percentile_approx({value_expr}, array({fractions}), {_QUANTILE_ACCURACY})"
    )
    return {
        f"p{percentile}": f"{sketch}[{index}]"
        for index, percentile in enumerate(percentiles)
    }


def estimate_active_accounts(ledger: DataFrame) -> DataFrame:
    """Estimate distinct active accounts per asset by month, by year and overall by rolling up monthly sketches."""
    by_month = ledger.dropna(subset=["txid", "time", "asset"]).groupBy(
        "asset", *named(year="year(time)", month="month(time)")
    )
    sketches = by_month.agg(
        *named(sketch=f"hll_sketch_agg(account_id, {_SKETCH_BITS})")
    )
    periods = "array(format_string('%04d-%02d', year, month), format_string('%04d', year), 'all')"
    exploded = sketches.selectExpr("asset", f"explode({periods}) AS period", "sketch")
    return exploded.groupBy("asset", "period").agg(
        *named(accounts="hll_sketch_estimate(hll_union_agg(sketch))")
    )


def estimate_gain_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate percentiles of net gain per disposal for each year and asset."""
    groups = sales.groupBy(*named(tax_year="year(time)"), "asset_sell")
    return groups.agg(
        *named(disposals="count(*)", **_percentile_exprs("net_gain", 10, 50, 90, 99))
    )


def estimate_price_staleness(
    tick_prices: DataFrame, candle_prices: DataFrame
) -> DataFrame:
    """Estimate percentiles of the gap in seconds between entries and their price quotes, per asset and source."""
    ticks = tick_prices.selectExpr(
        "asset", "'ticks' AS source", "abs(time_delta) AS seconds"
    )
    candles = candle_prices.selectExpr(
        "asset", "'candles' AS source", "abs(time_delta) AS seconds"
    )
    groups = (
        ticks.unionByName(candles)
        .where("seconds IS NOT NULL")
        .groupBy("asset", "source")
    )
    return groups.agg(
        *named(
            entries="count(*)",
            **_percentile_exprs("seconds", 50, 95),
            max_seconds="max(seconds)",
        )
    )
