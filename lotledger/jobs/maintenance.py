"""Incremental updates to saved tables. Each job is idempotent and safe to rerun after an interruption."""

from pyspark.sql import DataFrame, SparkSession

from lotledger.distributed.joins import semi_join, anti_join, lookup_join
from lotledger.functions.columns import derive, named, struct
from lotledger.jobs.reports import priced_transactions
from lotledger.operators import gains, pricing, revisions
from lotledger.operators.ledger import deduplicate_entries
from lotledger.operators.market import TICK_KEY
from lotledger.schemas import LEDGER, PRICE_KEY, TICKS
from lotledger.sources.responses import parse_responses, explode_response_ticks
from lotledger.sources.scratch import materialize, scratch_scope
from lotledger.sources.store import PartitionLayout, VersionedTable


class LedgerStore:
    """Versioned table of raw ledger entries, updated with revisions from later exports."""

    def __init__(self, spark: SparkSession, location: str):
        self._table = VersionedTable(spark, location, revisions.ENTRY_IDENTITY_KEY)

    def create(self, ledger: DataFrame) -> None:
        """Save the deduplicated ledger, unless the store already exists."""
        if not self._table.exists():
            self._table.replace(
                revisions.with_null_version(deduplicate_entries(ledger))
            )

    def revise(self, batch: DataFrame) -> None:
        """Upsert a batch of revisions, keeping the latest revision of each entry regardless of batch order."""
        self._table.merge(revisions.filter_newer_revisions(batch, self._table.read()))

    def read(self) -> DataFrame:
        """Return the current ledger."""
        return self._table.read().select(*LEDGER)


class GainsStore:
    """Versioned table of realized gains for all accounts. `refreshed` flags the rows that were recomputed."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._table = VersionedTable(spark, location, ["account_id"])

    @staticmethod
    def _gains(
        ledger: DataFrame, stored_prices: DataFrame, refreshed: bool
    ) -> DataFrame:
        matches = gains.taxable_matches(priced_transactions(ledger, stored_prices))
        return derive(gains.realized_gains(matches), refreshed=str(refreshed))

    def create(self, ledger: DataFrame, stored_prices: DataFrame) -> None:
        """Compute and save the gains for every account, unless the store already exists."""
        if not self._table.exists():
            with scratch_scope(self._spark):
                self._table.replace(self._gains(ledger, stored_prices, refreshed=False))

    def refresh(
        self, revised_ledger: DataFrame, stored_prices: DataFrame, batch: DataFrame
    ) -> None:
        """Recompute gains only for the accounts in `batch`. `revised_ledger` must already include those revisions."""
        with scratch_scope(self._spark):
            affected_accounts = materialize(batch.select("account_id").distinct())
            entries, prices = (
                semi_join(df, affected_accounts, ["account_id"])
                for df in (revised_ledger, stored_prices)
            )
            self._table.merge(
                self._gains(entries, prices, refreshed=True), clear=affected_accounts
            )

    def read(self) -> DataFrame:
        """Return the current gains."""
        return self._table.read()


class PriceStore:
    """Versioned table of one price and `source` per account, asset and time. Non-null prices are never overwritten."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._table = VersionedTable(spark, location, PRICE_KEY)

    def create(self, stored_prices: DataFrame) -> None:
        """Save the valid stored prices, unless the store already exists."""
        if not self._table.exists():
            self._table.replace(
                derive(pricing.price_book(stored_prices), source="'stored'")
            )

    def backfill(
        self,
        ledger: DataFrame,
        ticks: DataFrame,
        asset_pairs: DataFrame,
        candles: DataFrame,
    ) -> None:
        """Backfill the ledger's missing prices from ticks, falling back to candles."""
        with scratch_scope(self._spark):
            existing_prices = self._table.read().where("price IS NOT NULL")
            missing_keys = materialize(
                anti_join(pricing.price_keys(ledger), existing_prices, PRICE_KEY)
            )
            self._table.merge(
                pricing.look_up_prices(
                    missing_keys, pricing.first_ticks(ticks), asset_pairs, candles
                )
            )

    def read(self) -> DataFrame:
        """Return the current prices."""
        return self._table.read()


class TickArchive:
    """Deduplicated archive of market trades. `response_id` identifies the API response a trade came from, if any."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._table = VersionedTable(
            spark,
            location,
            TICK_KEY,
            layout=PartitionLayout("pmod(xxhash64(pair), 256)", "id"),
        )

    def create(self, ticks: DataFrame) -> None:
        """Save the distinct recorded ticks, unless the archive already exists."""
        if not self._table.exists():
            self._table.replace(
                derive(ticks.select(*TICKS).distinct(), response_id="bigint(NULL)")
            )

    def add(self, responses: DataFrame) -> None:
        """Upsert trades from API responses. On conflict, prefer a tick from `create`, then the lowest `response_id`."""
        with scratch_scope(self._spark):
            ticks_by_key = explode_response_ticks(
                materialize(parse_responses(responses))
            ).groupBy(*TICK_KEY)
            first_tick_expr = f"min_by({struct([*TICKS, 'response_id'])}, struct(response_id, position))"
            incoming_ticks = materialize(
                ticks_by_key.agg(*named(tick=first_tick_expr)).select("tick.*")
            )
            existing_ticks = self._table.read(near=incoming_ticks).selectExpr(
                *TICK_KEY, "true AS is_held", "response_id AS held_from"
            )
            joined = lookup_join(incoming_ticks, existing_ticks, TICK_KEY)
            self._table.merge(
                joined.where("is_held IS NULL OR response_id < held_from").drop(
                    "is_held", "held_from"
                )
            )

    def read(self) -> DataFrame:
        """Return the current archive."""
        return self._table.read()
