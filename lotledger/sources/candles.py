"""Parse headerless CSV files of one-minute candles."""

from pyspark.sql import DataFrame, SparkSession

from lotledger.functions.assets import BASE_CURRENCY, is_base_currency
from lotledger.functions.columns import derive, literal, named, struct
from lotledger.functions.parsing import parse
from lotledger.schemas import (
    CANDLE_LINES,
    CANDLE_SOURCES,
    PRICE,
    QUANTITY,
    require_columns,
)

# Field names and types, in file order.
CANDLE_FIELDS = {
    "timestamp": "bigint",
    "open": PRICE,
    "high": PRICE,
    "low": PRICE,
    "close": PRICE,
    "volume": QUANTITY,
    "trades": "bigint",
}
# Timestamp of the base currency's single synthetic candle, in epoch seconds.
BASE_CANDLE_TIMESTAMP = 1000

_UNSIGNED_PATTERNS = {"timestamp": r"\d{1,10}", "trades": r"\d+"}


def parse_candle_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each (`path`, `line`) row into typed columns, setting `reason` if the line is invalid."""
    require_columns(lines_df, CANDLE_LINES, "candle lines")
    field_exprs = {
        name: parse(f"get(fields, {index})", data_type, _UNSIGNED_PATTERNS.get(name))
        for index, (name, data_type) in enumerate(CANDLE_FIELDS.items())
    }
    error_cases = " ".join(
        f"WHEN {name} IS NULL THEN 'bad_{name}'" for name in field_exprs
    )
    reason = f"CASE WHEN size(fields) != {len(field_exprs)} THEN 'field_count' {error_cases} END"
    return derive(
        lines_df, fields="split(line, ',')", **field_exprs, reason=reason
    ).drop("fields")


def get_invalid_candle_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with the rejection reason."""
    return parsed_df.where("reason IS NOT NULL").select("path", "line", "reason")


def build_base_currency_candle(spark: SparkSession) -> DataFrame:
    """Build the synthetic candle that prices the base currency at 1 at any time."""
    values = dict.fromkeys(CANDLE_FIELDS, 1) | {"timestamp": BASE_CANDLE_TIMESTAMP}
    field_exprs = (
        f"cast({values[name]} AS {data_type}) AS {name}"
        for name, data_type in CANDLE_FIELDS.items()
    )
    return spark.range(1, numPartitions=1).selectExpr(
        f"{literal(BASE_CURRENCY)} AS asset", *field_exprs
    )


def build_asset_candles(parsed_df: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Return one candle per asset and minute, deduplicating by keeping the candle with the most trades."""
    grouped = parsed_df.where("reason IS NULL").groupBy("path", "timestamp")
    deduped_df = grouped.agg(
        *named(candle=f"max_by({struct(CANDLE_FIELDS)}, struct(trades, line))")
    )
    non_base_df = require_columns(sources_df, CANDLE_SOURCES, "candle sources").where(
        f"NOT {is_base_currency('asset')}"
    )
    return (
        deduped_df.join(non_base_df, "path")
        .select("asset", "candle.*")
        .unionByName(build_base_currency_candle(parsed_df.sparkSession))
    )
