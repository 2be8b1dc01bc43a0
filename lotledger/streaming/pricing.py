"""Price a stream of ledger entries using a stream of market trades.

Either stream may lag the other by any amount. They are unioned into one stream whose state holds the first trade of
each minute and every entry seen. Each micro-batch prices its new entries and reprices stored entries whose lookahead
window includes a minute with a new first trade. Both tables are partitioned by time, so only those minutes are read.
"""

from pyspark.sql import DataFrame

from lotledger.distributed.joins import semi_join, lookup_join
from lotledger.functions.columns import derive, named, union_by_name
from lotledger.functions.times import from_epoch, minute_epoch
from lotledger.operators.ledger import with_market
from lotledger.schemas import PRICE, PRICE_KEY, STORED_PRICES, to_struct_type
from lotledger.sources.scratch import materialize
from lotledger.sources.store import PartitionLayout, VersionedTable
from lotledger.streaming.runner import StreamingTable, start

_MINUTE_KEY = ("pair", "minute_epoch")
_PRICES_SCHEMA = {
    column: STORED_PRICES[column] for column in (*PRICE_KEY, "price", "time_nearest")
}
_PRICES_BY_MONTH = PartitionLayout("year(time) * 100 + month(time)", "time")
_TICKS_BY_MONTH = PartitionLayout(f"minute_epoch div {30 * 86400}", "minute_epoch")


def _add_minute_key(entries: DataFrame, asset_pairs: DataFrame) -> DataFrame:
    return derive(
        with_market(entries.select(*PRICE_KEY), asset_pairs),
        minute_epoch=minute_epoch("time"),
    )


def _expand_tick_candidates(first_ticks: DataFrame, minutes: int) -> DataFrame:
    """Explode each first tick into join candidates for its own minute and the preceding `minutes - 1` minutes."""
    lookback_expr = f"explode(sequence(minute_epoch - {(minutes - 1) * 60}, minute_epoch, 60)) AS minute_epoch"
    return first_ticks.selectExpr("pair", lookback_expr, "tick")


def _price_entries(
    entries: DataFrame, first_ticks: VersionedTable, minutes: int
) -> DataFrame:
    lookahead_expr = f"explode(sequence(minute_epoch, minute_epoch + {(minutes - 1) * 60}, 60)) AS minute_epoch"
    nearby_ticks = first_ticks.read(
        near=entries.where("pair IS NOT NULL").selectExpr(lookahead_expr)
    )
    candidates = semi_join(
        _expand_tick_candidates(nearby_ticks, minutes), entries, _MINUTE_KEY
    )
    with_ticks = lookup_join(
        entries,
        candidates.groupBy(*_MINUTE_KEY).agg(*named(tick="min(tick)")),
        _MINUTE_KEY,
    )
    return with_ticks.selectExpr(
        *PRICE_KEY,
        f"if(pricing = 'fiat', cast(1 AS {PRICE}), tick.price) AS price",
        "if(pricing = 'fiat', time, tick.time) AS time_nearest",
    )


def start_entry_prices_stream(
    entries: DataFrame,
    ticks: DataFrame,
    asset_pairs: DataFrame,
    output: str,
    every: str | None = None,
    minutes: int = 10,
) -> StreamingTable:
    """Start a stream that maintains `prices` from the first trade within `minutes` of the start of each entry's minute."""
    spark = entries.sparkSession
    trades = ticks.selectExpr(
        "pair",
        f"{minute_epoch('time')} AS minute_epoch",
        "struct(time, id, price) AS tick",
    )
    events = union_by_name(trades, entries.select(*PRICE_KEY).dropna())
    aggregated = events.groupBy(*_MINUTE_KEY, *PRICE_KEY).agg(*named(tick="min(tick)"))
    first_ticks = VersionedTable(
        spark, f"{output}/first_ticks", _MINUTE_KEY, trades.schema, _TICKS_BY_MONTH
    )
    prices = VersionedTable(
        spark,
        f"{output}/prices",
        PRICE_KEY,
        to_struct_type(_PRICES_SCHEMA),
        _PRICES_BY_MONTH,
    )

    def process_batch(batch: DataFrame) -> None:
        changes = materialize(batch, spark)
        new_ticks = changes.where("tick IS NOT NULL").select(*trades.columns)
        first_ticks.merge(new_ticks)
        new_entries = _add_minute_key(changes.where("tick IS NULL"), asset_pairs)
        affected_minutes = _expand_tick_candidates(new_ticks, minutes)
        minute_bounds = affected_minutes.selectExpr(
            "explode(array(minute_epoch, minute_epoch + 59.999999)) AS second"
        )
        stored_prices = prices.read(
            near=minute_bounds.selectExpr(f"{from_epoch('second')} AS time")
        )
        stale_entries = semi_join(
            _add_minute_key(stored_prices, asset_pairs), affected_minutes, _MINUTE_KEY
        )
        prices.merge(
            _price_entries(
                materialize(new_entries.unionByName(stale_entries).distinct()),
                first_ticks,
                minutes,
            )
        )

    return StreamingTable(start(aggregated, process_batch, output, every), prices)
