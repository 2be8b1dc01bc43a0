"""Builders for small test inputs. All accounts, ids and amounts are synthetic."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lotledger import schemas
from lotledger.distributed.blocks import BLOCK_ROWS_SETTING
from lotledger.distributed.relay import BLOCKS_PER_TURN_SETTING

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    schemas.TIME: pa.timestamp("us"),
    schemas.QUANTITY: pa.decimal128(22, 10),
    schemas.PRICE: pa.decimal128(18, 10),
}

MOVEMENTS = {
    "account_id": "bigint",
    "asset": "string",
    "refid": "string",
    "time": schemas.TIME,
    "side": "string",
    "quantity": schemas.QUANTITY,
    "price": schemas.PRICE,
}


def day(offset: float) -> datetime:
    """Return the timestamp `offset` days after 2021-01-01."""
    return datetime(2021, 1, 1) + timedelta(days=offset)


def make_arrow_table(schema: schemas.Schema, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from dicts. Missing columns are null, and decimals may be given as numbers or strings."""

    def get_value(row: dict, column: str):
        value = row.get(column)
        return (
            Decimal(str(value))
            if value is not None and schema[column].startswith("decimal")
            else value
        )

    rows = list(rows)
    columns = [
        pa.array([get_value(row, name) for row in rows], _ARROW_TYPES[dtype])
        for name, dtype in schema.items()
    ]
    return pa.table(columns, names=list(schema))


def make_df(
    spark: SparkSession, schema: schemas.Schema, rows: Iterable[dict]
) -> DataFrame:
    """Build a DataFrame from dicts, converted as in `make_arrow_table`."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), schemas.to_struct_type(schema)
    )


def write_table(path: Path, schema: schemas.Schema, rows: Iterable[dict]) -> str:
    """Write the rows to a Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)
    return str(path)


def corrupt_parquet_files(directory: str, **values) -> None:
    """Overwrite each Parquet file that has a row matching `values` with invalid bytes, so that reading it fails."""
    files = Path(directory).rglob("*.parquet")
    matching_files = [
        file
        for file in files
        if any(values.items() <= row.items() for row in pq.read_table(file).to_pylist())
    ]
    assert matching_files
    for file in matching_files:
        file.write_bytes(b"not to be read")


def make_entry(refid, time, asset, amount, fee=0, account=1, **other) -> dict:
    """Build a settled ledger entry."""
    entry_type = "withdrawal" if amount is not None and float(amount) < 0 else "deposit"
    fields = {
        "refid": refid,
        "time": time,
        "asset": asset,
        "amount": amount,
        "fee": fee,
    }
    return {
        "account_id": account,
        "txid": f"{refid}/{entry_type}",
        "type": entry_type,
        **fields,
        **other,
    }


def make_trade(refid, time, sold: tuple, bought: tuple, account=1) -> list[dict]:
    """Build the two legs of a trade. Each side is (asset, quantity) or (asset, quantity, fee)."""
    asset, quantity, *fee = sold
    return [
        make_entry(
            refid,
            time,
            asset,
            -Decimal(str(quantity)),
            *fee,
            account=account,
            type="trade",
        ),
        make_entry(refid, time, *bought, account=account, type="trade"),
    ]


def price(time, asset, unit_price, account=1) -> dict:
    """Build a stored price record."""
    return {
        "account_id": account,
        "time": time,
        "asset": asset,
        "price": unit_price,
        "time_nearest": time,
    }


def make_tick(pair, time, unit_price, tick_id, volume=1) -> dict:
    """Build a market trade record."""
    flags = {"buy_sell": "b", "market_limit": "l", "misc": ""}
    return {
        "pair": pair,
        "time": time,
        "price": unit_price,
        "id": tick_id,
        "volume": volume,
        **flags,
    }


@contextmanager
def settings(spark: SparkSession, values: dict) -> Iterator[None]:
    """Temporarily override session configs, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def override_block_size(spark: SparkSession, block_rows: int | None, per_turn: int = 1):
    """Treat groups of more than `block_rows` rows as too large for one task; None keeps the default.

    A sweep passes its state to another task after `per_turn` blocks, which defaults to every block.
    """
    return settings(
        spark,
        (
            {BLOCK_ROWS_SETTING: block_rows, BLOCKS_PER_TURN_SETTING: per_turn}
            if block_rows
            else {}
        ),
    )
