"""Validate CSV lines against their own file's header. Values are never repaired or rounded."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from lotledger.functions.columns import derive, literal
from lotledger.functions.parsing import Dialect
from lotledger.schemas import ASSET_PAIRS, LEDGER, STORED_PRICES, TICKS, TIME, Schema

VALIDATION_COLUMNS = ("kind", "reason", "missing_columns", "line")


@dataclass(frozen=True)
class FileKind:
    """An input file type: its expected `schema`, and the `unread` columns that are required but not parsed."""

    name: str
    schema: Schema
    unread: tuple[str, ...] = ()

    @property
    def required(self) -> list[str]:
        """The required header columns. `account_id` is optional because it can be derived from the file's source."""
        return [column for column in self.schema if column != "account_id"]

    @property
    def read(self) -> Schema:
        """The columns that are parsed, with their types."""
        return {
            column: self.schema[column]
            for column in self.required
            if column not in self.unread
        }


LEDGER_FILE = FileKind("ledger", LEDGER, unread=("subtype", "aclass", "balance"))
PRICES_FILE = FileKind("prices", STORED_PRICES)
TICKS_FILE = FileKind("ticks", TICKS)
ASSET_PAIRS_FILE = FileKind("asset_pairs", ASSET_PAIRS)


def read_headers(
    files_df: DataFrame,
    first_line: str,
    kind: FileKind,
    dialect: Dialect,
    columns: Schema,
) -> DataFrame:
    """Parse each file's header into `status` (null if valid), `missing_columns`, `width` and column `positions`."""
    positions = ", ".join(
        f"int(array_position(header, '{column}')) - 1 AS {column}" for column in columns
    )
    return derive(
        files_df,
        header=f"coalesce(transform({dialect.fields(first_line)}, field -> {dialect.unquoted('field')}), array())",
        lacking=f"array_except(array({', '.join(map(literal, sorted(kind.required)))}), header)",
        status="if(size(lacking) > 0, 'bad_header', NULL)",
        missing_columns="nullif(array_join(lacking, ','), '')",
        width="size(header)",
        positions=f"struct({positions})",
    ).drop("header", "lacking")


def validate_lines(
    lines_df: DataFrame, kind: FileKind, dialect: Dialect, columns: Schema
) -> DataFrame:
    """Parse each `line` into typed `columns` using its header metadata, setting `reason` if it is invalid.

    The row with `line_no` 1 carries the file-level result.
    """
    text_exprs, value_exprs = {}, {}
    for column, column_type in columns.items():
        field = f"get(fields, positions.{column})"
        is_numeric = column_type not in ("string", TIME)
        null_tokens = {"", dialect.null, "NaN" if is_numeric else ""}
        null_literals = sorted(
            literal(f"{quote}{token}{quote}")
            for token in null_tokens
            for quote in ("", dialect.quote)
        )
        text = (
            dialect.unquoted(field)
            if column_type == "string"
            else dialect.pointed(dialect.unquoted(field))
        )
        text_exprs[f"{column}_text"] = (
            f"if({field} IN ({', '.join(null_literals)}), NULL, {text})"
        )
        value_exprs[column] = dialect.value(f"{column}_text", column_type)
    error_cases = " ".join(
        f"WHEN {column} IS NULL AND {column}_text IS NOT NULL THEN 'bad_{column}'"
        for column in value_exprs
    )
    reason = f"""
        CASE WHEN line_no = 1 THEN status
             WHEN fields IS NULL THEN 'bad_quoting'
             WHEN size(fields) != width THEN 'field_count'
             {error_cases}
        END"""
    return derive(
        lines_df,
        kind=literal(kind.name),
        fields=dialect.fields("line"),
        **text_exprs,
        **value_exprs,
        reason=reason,
    )


def good_lines(validated_df: DataFrame) -> DataFrame:
    """Return the valid data rows, without the validation columns."""
    return validated_df.where("reason IS NULL AND line_no > 1").drop(
        *VALIDATION_COLUMNS
    )


def bad_lines(validated_df: DataFrame) -> DataFrame:
    """Return the invalid files and lines with their location, rejection reason and original text."""
    return validated_df.where("reason IS NOT NULL").select(
        *validated_df.columns[: validated_df.columns.index("line") + 1]
    )


def to_table_rows(
    validated_df: DataFrame, kind: FileKind, *extra_columns: str
) -> DataFrame:
    """Project the valid lines onto the table schema plus `extra_columns`, filling unparsed columns with null."""
    null_exprs = {
        column: f"cast(NULL AS {kind.schema[column]})" for column in kind.unread
    }
    return derive(good_lines(validated_df), **null_exprs).select(
        *kind.schema, *extra_columns
    )
