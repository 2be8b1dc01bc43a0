"""Schemas for the library's input and intermediate tables.

Timestamps are timezone-naive and interpreted as UTC. Quantities and prices are exact decimals;
monetary values are doubles, in EUR.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lotledger.errors import InputError

Schema = Mapping[str, str]

TIME = "timestamp_ntz"
QUANTITY = "decimal(22,10)"
TOTAL_QUANTITY = "decimal(32,10)"
PRICE = "decimal(18,10)"

# A book holds one account's lots and disposals of one asset.
BOOK_KEY = ("account_id", "asset")
# The legs of one trade share a refid, which is unique only within an account.
TRADE_KEY = ("account_id", "refid")
PRICE_KEY = ("account_id", "asset", "time")

LEDGER = {
    "account_id": "bigint",
    "txid": "string",
    "refid": "string",
    "time": TIME,
    "type": "string",
    "subtype": "string",
    "aclass": "string",
    "asset": "string",
    "amount": QUANTITY,
    "fee": QUANTITY,
    "balance": QUANTITY,
}
REVISIONS = {"revision_id": "bigint", "received_at": TIME, **LEDGER}
STORED_PRICES = {
    "account_id": "bigint",
    "refid": "string",
    "time": TIME,
    "asset": "string",
    "price": PRICE,
    "time_delta": "bigint",
    "time_nearest": TIME,
}
FILED_ALLOCATIONS = {
    "account_id": "bigint",
    "refid": "string",
    "refid_foundings": "string",
    "quantity": QUANTITY,
    "time": TIME,
    "time_founding": TIME,
}
ALLOCATIONS = {"account_id": "bigint", "asset": "string", **FILED_ALLOCATIONS}
UPLOADS = {
    "export_id": "bigint",
    "account_id": "bigint",
    "received_at": TIME,
    "ledger_csv": "string",
    "prices_csv": "string",
}
DECLARATIONS = {
    "path": "string",
    "kind": "string",
    "account_id": "bigint",
    "charset": "string",
    "delimiter": "string",
    "decimal_mark": "string",
}
TICKS = {
    "pair": "string",
    "price": PRICE,
    "volume": QUANTITY,
    "time": TIME,
    "buy_sell": "string",
    "market_limit": "string",
    "misc": "string",
    "id": "bigint",
}
TICK_RESPONSES = {
    "response_id": "bigint",
    "pair": "string",
    "since": "bigint",
    "attempt": "int",
    "fetched_at": TIME,
    "body": "string",
}
CANDLE_LINES = {"path": "string", "line": "string"}
CANDLE_SOURCES = {"asset": "string", "path": "string"}
ASSET_PAIRS = {"asset": "string", "pair": "string"}

ENTRY_COLUMNS = (
    "account_id",
    "refid",
    "txid",
    "time",
    "type",
    "asset",
    "amount",
    "fee",
    "operation",
)
TRANSACTION_COLUMNS = (
    "account_id",
    "refid",
    "time",
    "asset_buy",
    "amount_buy",
    "asset_sell",
    "amount_sell",
    "fee_on",
    "fee",
    "fee_pct",
)
INVENTORY_COLUMNS = (
    *TRANSACTION_COLUMNS,
    "refid_foundings",
    "quantity",
    "time_founding",
    "quantity_pct",
)


def require_columns(
    df: DataFrame | None, columns: Iterable[str], input_name: str
) -> DataFrame:
    """Return `df`, or raise `InputError` naming the missing input or columns."""
    if df is None:
        raise InputError(f"missing input: {input_name}")
    actual_columns = set(df.columns)
    missing_columns = [column for column in columns if column not in actual_columns]
    if missing_columns:
        raise InputError(
            f"{input_name} lacks the columns: {', '.join(missing_columns)}"
        )
    return df


def conform_to_schema(
    df: DataFrame | None, schema: Schema, input_name: str
) -> DataFrame:
    """Select only the columns in `schema` and cast them to their declared types."""
    cast_exprs = [
        f"cast({column} AS {data_type}) AS {column}"
        for column, data_type in schema.items()
    ]
    return require_columns(df, schema, input_name).selectExpr(*cast_exprs)


def to_struct_type(schema: Schema) -> StructType:
    """Convert a schema mapping to a `StructType` for Spark readers."""
    return StructType.fromDDL(
        ", ".join(f"{column} {data_type}" for column, data_type in schema.items())
    )
