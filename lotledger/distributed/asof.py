"""As-of joins: match each row to the previous, next or nearest quote in time."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame

from lotledger.distributed.joins import lookup_join
from lotledger.distributed.ordered import Nearest, OrderedGroups, Rows
from lotledger.functions.columns import derive, named, union_by_name, struct

Direction = Literal["backward", "forward", "nearest"]

_BACKWARD_MATCH = {"_earlier": Nearest("try_element_at(_quotes, -1)", Rows.BEFORE)}
_FORWARD_MATCH = {"_later": Nearest("try_element_at(_quotes, 1)", Rows.AFTER)}


def asof_join(
    df: DataFrame,
    quotes: DataFrame,
    keys: Sequence[str],
    on: str,
    direction: Direction,
    span: int = 1,
) -> DataFrame:
    """Left join each row to the quote with the same `keys` that is closest in `direction` by the numeric column `on`.

    Exact matches are always allowed, there is no distance limit, and `nearest` breaks ties with the earlier quote.
    `quotes` must be unique on `keys` and `on`.

    `on` is bucketed into periods of length `span`. Buckets are sorted instead of rows, so the search cost does not grow
    with the number of rows per bucket. A row's candidates are the quotes in its bucket plus the closest quote on either
    side. `span` does not affect the result; choose it so that a bucket holds at most a few dozen quotes.
    """
    prev_quote = "coalesce(get(_quotes, _passed - 1), _earlier)"
    next_quote = "coalesce(get(_quotes, _passed), _later)"
    neighbour_aggs, comparison_op, match_expr = {
        "backward": (_BACKWARD_MATCH, "<=", prev_quote),
        "forward": (_FORWARD_MATCH, "<", next_quote),
        "nearest": (
            _BACKWARD_MATCH | _FORWARD_MATCH,
            "<=",
            f"if({prev_quote} IS NULL OR {next_quote}.{on} - {on} < {on} - {prev_quote}.{on}, {next_quote}, {prev_quote})",
        ),
    }[direction]
    bucket_keys = [*keys, "_period"]
    bucket_start = f"{on} - pmod({on}, {span})"
    value_cols = [column for column in quotes.columns if column not in (*keys, on)]
    bucketed_df = derive(df, _period=bucket_start)
    bucketed_quotes = quotes.dropna(subset=[on]).select(
        *keys, *named(_period=bucket_start, _quote=struct([on, *value_cols]))
    )
    grouped = union_by_name(
        bucketed_quotes, bucketed_df.select(*bucket_keys).dropna().distinct()
    ).groupBy(*bucket_keys)
    buckets = grouped.agg(
        *named(
            _quotes="sort_array(collect_list(_quote))", _asked="bool_or(_quote IS NULL)"
        )
    )
    with_neighbours = (
        OrderedGroups.saved(buckets, keys, ["_period"]).scan(**neighbour_aggs).rows
    )
    candidates = with_neighbours.where("_asked").selectExpr(
        *bucket_keys, *neighbour_aggs, "_quotes", f"_quotes.{on} AS _places"
    )
    insertion_index = f"aggregate(_places, 0, (_count, _place) -> _count + int(_place {comparison_op} {on}))"
    matched_df = derive(
        lookup_join(bucketed_df, candidates, bucket_keys),
        _passed=insertion_index,
        _quote=match_expr,
    )
    return matched_df.select(
        *df.columns, *(f"_quote.{column}" for column in value_cols)
    )
