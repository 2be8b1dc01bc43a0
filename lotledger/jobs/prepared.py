"""Pre-bucketed ledger and price tables, shuffled once and reused across runs with different rules.

The ledger is bucketed and sorted by refid and account, so pairing its legs needs no shuffle. The price book is bucketed
by time and account, so price lookups shuffle only the transactions, and only once.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lotledger.distributed.blocks import Cuts
from lotledger.distributed.threads import run_concurrently
from lotledger.functions.columns import union_by_name
from lotledger.jobs.outputs import Outputs, new_run
from lotledger.operators import pricing, transactions
from lotledger.schemas import LEDGER, STORED_PRICES, TRADE_KEY, conform_to_schema
from lotledger.sources.buckets import (
    compute_bucket_count,
    read_bucketed,
    write_bucketed,
)
from lotledger.sources.scratch import materialize

_REFID_KEYS = TRADE_KEY[::-1]


def _save_bucketed(
    run: Outputs, name: str, df: DataFrame, bucket_keys: tuple[str, ...], row_count: int
) -> None:
    num_buckets = max(
        compute_bucket_count(run.spark, row_count),
        run.spark.sparkContext.defaultParallelism,
    )
    write_bucketed(df, f"{run.folder}/{name}", bucket_keys, num_buckets)


def _save_ledger(run: Outputs, ledger: DataFrame) -> None:
    """Save the ledger as a bucketed table, with skewed refids stored separately.

    Each bucket is read by a single task, so skewed refids stay unbucketed and are pre-aggregated before a shuffle.
    """
    non_skewed_rows = ledger
    if skew_boundaries := Cuts.find(ledger, TRADE_KEY, ["txid"], spread=False):
        non_skewed_rows, skewed_rows = skew_boundaries.separate(ledger)
        run.save(crowded_refids=skewed_rows)
    _save_bucketed(run, "ledger", non_skewed_rows, _REFID_KEYS, ledger.count())


def _save_prices(run: Outputs, stored_prices: DataFrame) -> None:
    price_ranges = materialize(pricing.price_ranges(stored_prices))
    _save_bucketed(
        run,
        "price_book",
        pricing.select_unambiguous_prices(price_ranges),
        pricing.ACCOUNT_TIME_KEY,
        price_ranges.count(),
    )
    run.save(
        price_conflicts=pricing.find_conflicting_prices(stored_prices, price_ranges)
    )


@dataclass(frozen=True)
class Prepared:
    """Prepared inputs: ledger `parts` with disjoint refids, the `price_book`, and the `price_conflicts` it excludes."""

    parts: tuple[DataFrame, ...]
    price_book: DataFrame
    price_conflicts: DataFrame

    @classmethod
    def save(
        cls, ledger: DataFrame, stored_prices: DataFrame, location: str
    ) -> "Prepared":
        """Atomically publish a raw ledger and its stored prices as a new version at `location`."""
        ledger, stored_prices = conform_to_schema(
            ledger, LEDGER, "ledger"
        ), conform_to_schema(stored_prices, STORED_PRICES, "prices")
        with new_run(ledger.sparkSession, location) as run:
            run_concurrently(
                run.spark,
                lambda: _save_ledger(run, ledger),
                lambda: _save_prices(run, stored_prices),
            )
        return cls.at(run.spark, location)

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> "Prepared":
        """Load the latest version saved at `location`."""
        run = Outputs.current(spark, location)
        ledger = read_bucketed(spark, f"{run.folder}/ledger", _REFID_KEYS)
        parts = (
            (ledger, run["crowded_refids"]) if "crowded_refids" in run else (ledger,)
        )
        return cls(
            parts,
            read_bucketed(spark, f"{run.folder}/price_book", pricing.ACCOUNT_TIME_KEY),
            run["price_conflicts"],
        )

    @property
    def ledger(self) -> DataFrame:
        """All rows of the raw ledger."""
        return union_by_name(*self.parts)

    def pair_legs(self) -> DataFrame:
        """Pair the legs in each part and union the results. Equivalent to `transactions.pair_legs` on the full ledger."""
        return union_by_name(*map(transactions.pair_legs, self.parts))
