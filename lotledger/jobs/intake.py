"""Ingest ledger and price files from multiple regions, each in the format declared by its sender."""

from dataclasses import replace

from pyspark.sql import DataFrame

from lotledger.distributed.threads import run_concurrently
from lotledger.errors import InputError
from lotledger.functions.columns import derive, literal, named, union_by_name
from lotledger.functions.parsing import PerRowDialects, Dialect
from lotledger.jobs.outputs import Outputs, new_run
from lotledger.schemas import DECLARATIONS, QUANTITY, conform_to_schema
from lotledger.sources import filesystem
from lotledger.sources.charsets import CharsetDecoder
from lotledger.sources.exports import LINE_COLUMNS
from lotledger.sources.lines import LEDGER_FILE, PRICES_FILE, FileKind, to_table_rows
from lotledger.sources.scratch import materialize
from lotledger.sources.text_files import TextFiles

# These match the table names in an input folder, so any query can run directly on the output.
ENTRIES = "ledger_entries.parquet"
PRICES = "stored_prices.parquet"

_FILE_KINDS = (LEDGER_FILE, PRICES_FILE)


def _resolve_file_formats(
    declarations: DataFrame,
) -> tuple[PerRowDialects, CharsetDecoder]:
    """Return the CSV dialects and charset decoder. Raise on incomplete, conflicting or unsupported declarations."""
    is_incomplete = " OR ".join(f"{column} IS NULL" for column in DECLARATIONS)
    invalid_paths = (
        declarations.groupBy("path")
        .agg(*named(unclear=f"count(*) > 1 OR bool_or({is_incomplete})"))
        .where("unclear")
    )
    if invalid_row := invalid_paths.first():
        raise InputError(f"{invalid_row.path} needs exactly one complete declaration")
    formats = (
        declarations.select("kind", "charset", "delimiter", "decimal_mark")
        .distinct()
        .collect()
    )
    if unknown_kinds := {fmt.kind for fmt in formats} - {
        kind.name for kind in _FILE_KINDS
    }:
        raise InputError(f"unknown kinds of file: {', '.join(sorted(unknown_kinds))}")
    dialects = {
        Dialect(fmt.delimiter, decimal_mark=fmt.decimal_mark) for fmt in formats
    }
    decoder = CharsetDecoder(fmt.charset for fmt in formats)
    return PerRowDialects(exponents=True, choices=frozenset(dialects)), decoder


def _build_file_report(
    declarations: DataFrame, splits: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return the ingestion status and line counts for every declared or discovered file."""
    file_records = union_by_name(
        declarations.select("path", "kind", "account_id"),
        splits.selectExpr("path", "true AS found"),
        lines.select("path", "line_no", "reason", "missing_columns"),
    )
    status_expr = """
        CASE WHEN max(kind) IS NULL THEN 'undeclared'
             WHEN count(found) = 0 THEN 'missing'
             ELSE coalesce(max(if(line_no = 1, reason, NULL)), 'ok')
        END"""
    return file_records.groupBy("path").agg(
        *named(
            kind="max(kind)",
            account_id="max(account_id)",
            status=status_expr,
            missing_columns="max(missing_columns)",
            good_lines="count_if(line_no > 1 AND reason IS NULL)",
            undecodable_lines="count_if(reason = 'bad_encoding')",
            bad_lines="count_if(line_no > 1 AND reason != 'bad_encoding')",
        )
    )


def _summarize_errors_by_account(file_report: DataFrame) -> DataFrame:
    sum_exprs = {
        column: f"sum({column})"
        for column in ("good_lines", "undecodable_lines", "bad_lines")
    }
    by_account = file_report.where("account_id IS NOT NULL").groupBy("account_id")
    return by_account.agg(
        *named(files="count(*)", unusable_files="count_if(status != 'ok')", **sum_exprs)
    )


def ingest_files(input_dir: str, declarations: DataFrame, output: str) -> Outputs:
    """Read the files under `input_dir` in one scan using their declared formats, and record every line's outcome.

    A declaration gives a file's relative `path`, `kind` (ledger or prices), `account_id`, `charset`, `delimiter` and
    `decimal_mark`, which also applies to timestamps. Decimals may use scientific notation if they fit without rounding.

    Saves `ENTRIES` and `PRICES` with each row's `path` and `line_no`, plus `quarantine`, `lost_lines` (counts per
    account) and `files` (status per file: ok, bad_header, missing (or empty), undeclared or hidden_name).
    """
    spark = declarations.sparkSession
    with new_run(spark, output) as run:
        unique_declarations = materialize(
            conform_to_schema(declarations, DECLARATIONS, "declarations").distinct()
        )
        dialects, decoder = _resolve_file_formats(unique_declarations)
        input_files = TextFiles.at(spark, input_dir, {})
        splits = materialize(
            derive(
                input_files.splits,
                name=filesystem.relative_path_sql(spark, input_dir, "path"),
            )
        )
        declared_splits = splits.join(
            unique_declarations.withColumnRenamed("path", "name"), "name"
        )

        def parse_files(kind: FileKind) -> DataFrame:
            matching_files = replace(
                input_files,
                splits=declared_splits.where(f"kind = {literal(kind.name)}"),
            )
            lines = derive(
                matching_files.judge(kind, dialects, decoder, kind.read), path="name"
            )
            return materialize(lines.select(*LINE_COLUMNS, *kind.read))

        entries, prices = run_concurrently(
            spark, lambda: parse_files(LEDGER_FILE), lambda: parse_files(PRICES_FILE)
        )
        lines = union_by_name(entries, prices).select(*LINE_COLUMNS)
        lineage_columns = ("path", "line_no")
        run.save(
            **{
                ENTRIES: to_table_rows(entries, LEDGER_FILE, *lineage_columns),
                PRICES: to_table_rows(prices, PRICES_FILE, *lineage_columns),
            },
            quarantine=lines.where("reason IS NOT NULL"),
            files=_build_file_report(
                unique_declarations, derive(splits, path="name"), lines
            ),
        )
        run.save(lost_lines=_summarize_errors_by_account(run["files"]))
    return run


def get_line_statuses(run: Outputs) -> DataFrame:
    """Return the ingestion outcome of each non-header line: ok (with its `value`), bad_encoding or bad_line."""
    lineage_columns = ("path", "line_no", "account_id")
    valid_line_exprs = (*lineage_columns, "'ok' AS outcome", "refid", "time", "asset")
    outcome_expr = "if(reason = 'bad_encoding', reason, 'bad_line') AS outcome"
    return union_by_name(
        run[ENTRIES].selectExpr(
            f"'{LEDGER_FILE.name}' AS kind", *valid_line_exprs, "amount AS value"
        ),
        run[PRICES].selectExpr(
            f"'{PRICES_FILE.name}' AS kind",
            *valid_line_exprs,
            f"cast(price AS {QUANTITY}) AS value",
        ),
        run["quarantine"]
        .where("line_no > 1")
        .selectExpr("kind", *lineage_columns, outcome_expr),
    )
