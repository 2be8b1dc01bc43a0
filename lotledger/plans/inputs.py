"""Access to a folder's input tables and the intermediate results shared across queries."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lotledger import schemas
from lotledger.distributed.joins import semi_join
from lotledger.jobs.reports import priced_transactions
from lotledger.operators import gains, lots, pricing
from lotledger.operators.transactions import build_transactions
from lotledger.sources.candles import build_asset_candles, parse_candle_lines
from lotledger.sources.scratch import materialize, new_scratch_location
from lotledger.sources.tables import read_table, stream_table


class _LazyTable(cached_property):
    """Descriptor that exposes an input table on `Inputs` and loads it on first access."""

    def __init__(self, name: str, schema: schemas.Schema):
        super().__init__(lambda inputs: inputs.read(self))
        self.name, self.schema = name, schema


class Inputs:
    """Input tables stored in a folder as `<name>.parquet`, each either a single file or a directory."""

    ledger = _LazyTable("ledger_entries", schemas.LEDGER)
    revisions = _LazyTable("ledger_revisions", schemas.REVISIONS)
    stored_prices = _LazyTable("stored_prices", schemas.STORED_PRICES)
    filed_allocations = _LazyTable("filed_allocations", schemas.FILED_ALLOCATIONS)
    uploads = _LazyTable("export_files", schemas.UPLOADS)
    ticks = _LazyTable("market_ticks", schemas.TICKS)
    responses = _LazyTable("tick_responses", schemas.TICK_RESPONSES)
    candle_lines = _LazyTable("candle_lines", schemas.CANDLE_LINES)
    candle_sources = _LazyTable("candle_sources", schemas.CANDLE_SOURCES)
    asset_pairs = _LazyTable("asset_pairs", schemas.ASSET_PAIRS)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        output: str | None = None,
        accounts: DataFrame | None = None,
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._output = output
        self._accounts = accounts

    @cached_property
    def output(self) -> str:
        """The job's output path, defaulting to a new location in the shared scratch directory."""
        return self._output or new_scratch_location(self.spark, "output")

    def location(self, table: _LazyTable) -> str:
        """Return a table's path, for example `inputs.location(Inputs.ledger)`."""
        return f"{self.folder}/{table.name}.parquet"

    def read(self, table: _LazyTable) -> DataFrame:
        """Read a table as a batch DataFrame, applying the account filter where applicable."""
        df = read_table(self.spark, self.location(table), table.schema)
        if self._accounts is None or "account_id" not in table.schema:
            return df
        return semi_join(df, self._accounts, ["account_id"])

    def stream(self, table: _LazyTable) -> DataFrame:
        """Read a table's files as a streaming DataFrame."""
        return stream_table(self.spark, self.location(table), table.schema)

    def of_accounts_in(self, df: DataFrame) -> "Inputs":
        """Return these inputs filtered to the accounts in `df`. Books are independent across accounts."""
        return Inputs(
            self.spark,
            self.folder,
            self._output,
            materialize(df.select("account_id").distinct()),
        )

    @cached_property
    def transactions(self) -> DataFrame:
        """The ledger's transactions, materialized once."""
        return materialize(build_transactions(self.ledger), group_by=["account_id"])

    @property
    def movements(self) -> DataFrame:
        """The lots and disposals of all books."""
        return lots.movements(self.transactions)

    @property
    def price_book(self) -> DataFrame:
        """The valid stored prices."""
        return pricing.price_book(self.stored_prices)

    @cached_property
    def priced(self) -> DataFrame:
        """The transactions with stored prices for the received asset and the fee asset, computed once."""
        return priced_transactions(self.ledger, self.stored_prices)

    @cached_property
    def priced_movements(self) -> DataFrame:
        """The lots and disposals of all books, with the stored `price` of each lot."""
        priced = pricing.with_prices(
            build_transactions(self.ledger), self.price_book, price="asset_buy"
        )
        return lots.movements(materialize(priced, group_by=["account_id"]), ["price"])

    @cached_property
    def matches(self) -> DataFrame:
        """The FIFO lot matches for all taxable sales."""
        return gains.taxable_matches(self.priced)

    @property
    def sales(self) -> DataFrame:
        """The realized gain on each taxable sale."""
        return gains.disposal_gains(self.matches)

    @property
    def first_ticks(self) -> DataFrame:
        """The first tick per pair and minute."""
        return pricing.first_ticks(self.ticks)

    @cached_property
    def candles(self) -> DataFrame:
        """The valid candles for each asset."""
        return build_asset_candles(
            materialize(parse_candle_lines(self.candle_lines)), self.candle_sources
        )
