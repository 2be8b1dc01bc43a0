"""Parse customer CSV uploads stored whole in a table. Each file has its own header and may be malformed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lotledger.functions.columns import derive, literal, named
from lotledger.functions.parsing import Dialect
from lotledger.schemas import require_columns
from lotledger.sources.lines import (
    LEDGER_FILE,
    PRICES_FILE,
    VALIDATION_COLUMNS,
    FileKind,
    validate_lines,
    read_headers,
)

LINE_KEY = ("export_id", "line_no", "account_id")
QUARANTINE_COLUMNS = (*LINE_KEY, *VALIDATION_COLUMNS)

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
# Lines are repartitioned in chunks of this size, so a very large file is parsed by multiple tasks.
_CHUNK_LINES = 1000


def _split_files(uploads: DataFrame, kind: FileKind) -> DataFrame:
    """Explode files into non-empty lines with header metadata. An invalid file yields only its first line."""
    csv_column = f"{kind.name}_csv"
    content_expr = f"if(startswith({csv_column}, {literal(_BYTE_ORDER_MARK)}), substr({csv_column}, 2), coalesce({csv_column}, ''))"
    files = require_columns(
        uploads, ["export_id", "account_id", csv_column], "uploads"
    ).select(
        "export_id",
        "account_id",
        *named(
            lines=rf"split({content_expr}, '\r?\n')",
            absent=f"coalesce({csv_column}, '') = ''",
        ),
    )
    with_headers = derive(
        read_headers(files, "lines[0]", kind, Dialect(), kind.read),
        lines="if(status IS NULL, lines, slice(lines, 1, 1))",
        status="if(absent, 'missing', status)",
        missing_columns="if(absent, NULL, missing_columns)",
    )
    lines = with_headers.selectExpr("*", "posexplode(lines) AS (index, line)").drop(
        "lines", "absent"
    )
    return lines.where("index = 0 OR line != ''")


def parse_uploads(uploads: DataFrame, kind: FileKind) -> DataFrame:
    """Parse and validate every line of the given file kind. Supports batch and streaming input.

    Each row has the typed columns and, if it is invalid, a `reason`. Line 1 carries the file-level status.
    """
    lines = _split_files(uploads, kind).repartition(
        "export_id", expr(f"index div {_CHUNK_LINES}")
    )
    validated = validate_lines(
        derive(lines, line_no="index + 1L"), kind, Dialect(), kind.read
    )
    return validated.select(*QUARANTINE_COLUMNS, *kind.read)


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """Return the validation status and the valid and invalid line counts for each upload and file kind."""
    ledgers, prices = (
        parse_uploads(uploads, kind).select(*QUARANTINE_COLUMNS)
        for kind in (LEDGER_FILE, PRICES_FILE)
    )
    lines_by_file = ledgers.unionByName(prices).groupBy(
        "export_id", "kind", "account_id"
    )
    return lines_by_file.agg(
        *named(
            status="coalesce(max(if(line_no = 1, reason, NULL)), 'ok')",
            missing_columns="max(missing_columns)",
            good_lines="count_if(line_no > 1 AND reason IS NULL)",
            bad_lines="count_if(line_no > 1 AND reason IS NOT NULL)",
        )
    )
