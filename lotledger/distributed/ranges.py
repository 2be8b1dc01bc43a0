"""Sums over a time window centered on each row, computed from two prefix sums to avoid a range join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lotledger.distributed.joins import lookup_join
from lotledger.distributed.ordered import OrderedGroups, Sum, cast_for_addition
from lotledger.functions.columns import named, union_by_name


def with_range_sums(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    interval: str,
    **amounts: str,
) -> DataFrame:
    """Sum each of `amounts` over the `events` whose `time` is within `interval` of the row's, inclusive.

    Adds each sum under its name, and the sum over all events before the window as `<name>_before`. Amounts must be
    integers or decimals, so that subtracting prefix sums is exact.
    """
    totals_by_time = events.groupBy(*keys, "time").agg(
        *named(**{name: f"sum({value})" for name, value in amounts.items()})
    )
    bounds_sql = f"struct(time - {interval} AS time, -1 AS edge), struct(time + {interval} AS time, 1 AS edge)"
    bounds = (
        rows.select(*keys, "time")
        .distinct()
        .selectExpr(*keys, "time AS centre", f"inline(array({bounds_sql}))")
    )
    timeline = union_by_name(totals_by_time.selectExpr("*", "0 AS edge"), bounds)
    prefix_sums = (
        OrderedGroups.saved(timeline, keys, ["time", "edge"])
        .scan(**{name: Sum(name) for name in amounts})
        .rows
    )
    agg_exprs = {}
    for name in amounts:
        prefix_sum = cast_for_addition(name, prefix_sums.schema[name].dataType)
        start_sum, end_sum = (
            f"max(if(edge = {edge}, {prefix_sum}, NULL))" for edge in (-1, 1)
        )
        agg_exprs |= {f"{name}_before": start_sum, name: f"{end_sum} - {start_sum}"}
    range_sums = (
        prefix_sums.where("edge != 0").groupBy(*keys, "centre").agg(*named(**agg_exprs))
    )
    return lookup_join(
        rows, range_sums.withColumnRenamed("centre", "time"), [*keys, "time"]
    )
