"""Read file-based input: Parquet tables, or potentially malformed CSV exports from multiple accounts."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from lotledger.errors import InputError
from lotledger.functions.columns import derive, union_by_name
from lotledger.functions.parsing import Dialect
from lotledger.sources.charsets import Charset
from lotledger.sources.lines import VALIDATION_COLUMNS, FileKind, to_table_rows
from lotledger.sources.scratch import materialize
from lotledger.sources.tables import read_if_exists, read_table
from lotledger.sources.text_files import (
    TextFiles,
    build_file_reader,
    build_small_files_session,
)

LINE_COLUMNS = ("path", "line_no", "account_id", *VALIDATION_COLUMNS, "raw")

# Reader options for the CSV dialect and for file listing, named as in Spark and pandas.
_DIALECT_OPTIONS = {
    "sep": "delimiter",
    "delimiter": "delimiter",
    "quote": "quote",
    "nullValue": "null",
    "decimal": "decimal_mark",
}
_LISTING_OPTIONS = (
    "pathGlobFilter",
    "recursiveFileLookup",
    "modifiedAfter",
    "modifiedBefore",
)
_OPTIONS = (*_DIALECT_OPTIONS, "exponents", "encoding", *_LISTING_OPTIONS)


@dataclass(frozen=True)
class CsvReadOptions:
    """Options for reading CSV files and assigning them to accounts.

    `account` is an account ID or a SQL expression over a file's `path`. If it is unset, files must have an `account_id`
    column; at most one file may omit it and defaults to account 0. `options` accepts `delimiter` or `sep`, `quote`,
    `nullValue`, the `decimal` separator, an `encoding` supported by `Charset`, Spark's file listing options, and
    `exponents`, which when "true" allows pandas-style numbers such as 1e-05 and 3.0.
    """

    account: int | str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if unknown := [name for name in self.options if name not in _OPTIONS]:
            raise InputError(
                f"unknown CSV options: {', '.join(unknown)} (known are {', '.join(_OPTIONS)})"
            )
        Charset.named(self.encoding)

    @property
    def encoding(self) -> str:
        """The file encoding, UTF-8 by default."""
        return self.options.get("encoding", "UTF-8")

    @property
    def dialect(self) -> Dialect:
        """The CSV dialect used to parse each line."""
        overrides = {
            _DIALECT_OPTIONS[name]: value
            for name, value in self.options.items()
            if name in _DIALECT_OPTIONS
        }
        lenient = self.options.get("exponents") == "true"
        return Dialect(**overrides, exponents=lenient, float_integers=lenient)

    @property
    def listing(self) -> dict[str, str]:
        """The file listing options."""
        return {
            name: value
            for name, value in self.options.items()
            if name in _LISTING_OPTIONS
        }


@dataclass(frozen=True)
class ParsedInput:
    """The valid `rows` of an input and, for CSV, the per-file and per-line validation results in `lines`."""

    rows: DataFrame
    lines: DataFrame | None = None


def parse_csv_files(
    spark: SparkSession,
    location: str,
    kind: FileKind,
    csv_options: CsvReadOptions = CsvReadOptions(),
) -> DataFrame:
    """Parse and validate every line in a file, directory or glob. Large files are split across tasks.

    Each row has the `LINE_COLUMNS` plus the typed columns. Line 1 carries the file-level result, and is the only row
    returned for an invalid file or one that Spark skips as hidden. Empty lines and zero-byte files are ignored.
    """
    files = TextFiles.at(spark, location, csv_options.listing)
    files = replace(
        files,
        splits=derive(
            files.splits, owner=f"try_cast({csv_options.account or 0} AS bigint)"
        ),
    )
    use_account_column = "account_id" in kind.schema and csv_options.account is None
    columns = {**kind.read, "account_id": "bigint"} if use_account_column else kind.read
    validated_df = files.judge(
        kind, csv_options.dialect, Charset.named(csv_options.encoding), columns
    )
    if (
        use_account_column
        and validated_df.where(
            "line_no = 1 AND status IS NULL AND positions.account_id < 0"
        ).count()
        > 1
    ):
        raise InputError(
            f"several files at {location} name no account: say which account each path belongs to"
        )
    if "account_id" not in kind.schema:
        return derive(validated_df, account_id="bigint(NULL)").select(
            *LINE_COLUMNS, *kind.read
        )
    with_account_df = derive(
        validated_df,
        account_id=(
            "if(positions.account_id < 0, owner, account_id)"
            if use_account_column
            else "owner"
        ),
    )
    missing_account = "owner IS NULL OR account_id IS NULL AND line_no > 1"
    with_account_df = derive(
        with_account_df,
        reason=f"coalesce(reason, if({missing_account}, 'no_account', NULL))",
    )
    return with_account_df.where("owner IS NOT NULL OR line_no = 1").select(
        *LINE_COLUMNS, *kind.read
    )


def _contains_csv(
    spark: SparkSession, location: str, csv_options: CsvReadOptions
) -> bool:
    if location.lower().endswith((".csv", ".parquet")):
        return location.lower().endswith(".csv")
    reader = build_file_reader(
        build_small_files_session(spark),
        {"pathGlobFilter": "*.[cC][sS][vV]*", **csv_options.listing},
    )
    files_df = read_if_exists(lambda: reader.format("binaryFile").load(location))
    return (
        files_df is not None
        and not files_df.where("NOT endswith(path, '.parquet')")
        .select("path")
        .isEmpty()
    )


def read_csv(
    spark: SparkSession,
    location: str,
    kind: FileKind,
    csv_options: CsvReadOptions = CsvReadOptions(),
) -> ParsedInput:
    """Read CSV files once, materializing the validation result for every line."""
    validated_df = materialize(parse_csv_files(spark, location, kind, csv_options))
    return ParsedInput(
        to_table_rows(validated_df, kind), validated_df.select(*LINE_COLUMNS)
    )


def read_input(
    spark: SparkSession,
    location: str,
    kind: FileKind,
    csv_options: CsvReadOptions = CsvReadOptions(),
) -> ParsedInput:
    """Read a file, directory or glob as CSV if the path or its file names indicate CSV, otherwise as Parquet."""
    if _contains_csv(spark, location, csv_options):
        return read_csv(spark, location, kind, csv_options)
    return ParsedInput(read_table(spark, location, kind.schema))


def get_quarantine_records(*inputs: ParsedInput) -> DataFrame | None:
    """Return the invalid files and lines across `inputs`, or None if there are no CSV inputs."""
    validated_dfs = [
        parsed_input.lines for parsed_input in inputs if parsed_input.lines is not None
    ]
    return (
        union_by_name(*validated_dfs).where("reason IS NOT NULL")
        if validated_dfs
        else None
    )
