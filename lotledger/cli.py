"""Cost basis, realized gains and audits for exchange ledgers."""

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lotledger import schemas
from lotledger.errors import AuditError, InputError
from lotledger.functions.assets import EXEMPT_ASSETS
from lotledger.jobs import intake, tax_run
from lotledger.jobs.closing import ClosedYears
from lotledger.jobs.outputs import Outputs
from lotledger.jobs.prepared import Prepared
from lotledger.operators.matchers import LongTermHighestCostFirst
from lotledger.operators.strategies import HIGHEST_COST_FIRST, NEWEST_FIRST
from lotledger.operators.transactions import build_transactions
from lotledger.plans.catalog import QUERIES
from lotledger.session import build_session
from lotledger.sources import lines
from lotledger.sources.exports import (
    CsvReadOptions,
    ParsedInput,
    get_quarantine_records,
    read_input,
)
from lotledger.sources.files import read_candle_files
from lotledger.sources.store import VersionedTable
from lotledger.sources.tables import read_if_exists, read_table

STRATEGIES = {
    "oldest": None,
    "newest": NEWEST_FIRST,
    "highest-cost": HIGHEST_COST_FIRST,
    "long-held": LongTermHighestCostFirst,
}


def _parse_key_value(argument: str) -> tuple[str, str]:
    key, separator, value = argument.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {argument}")
    return key, value


def _add_io_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--ledger",
        help="ledger entries; an input is a file, folder or pattern of Parquet or CSV",
    )
    parser.add_argument(
        "--account",
        help="the account of CSV files: a number, or a SQL expression over their path",
    )
    parser.add_argument(
        "--read",
        nargs="+",
        type=_parse_key_value,
        default=[],
        metavar="OPTION=VALUE",
        help="CSV options",
    )
    parser.add_argument("--output", required=True)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lotledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every query")

    tax_parser = subparsers.add_parser(
        "tax-run",
        help="save an audited cost report, realized gains and staking rewards",
    )
    _add_io_arguments(tax_parser)
    source_group = tax_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--prices", help="stored prices for the ledger")
    source_group.add_argument(
        "--ticks", help="market trades to price the ledger from, with --asset-pairs"
    )
    source_group.add_argument(
        "--candles",
        nargs="+",
        type=_parse_key_value,
        metavar="ASSET=FILE",
        help="candle files",
    )
    source_group.add_argument(
        "--uploads",
        help="a table of uploaded ledger and price files, instead of --ledger",
    )
    source_group.add_argument(
        "--prepared", help="the output of the command prepare, instead of --ledger"
    )
    tax_parser.add_argument("--asset-pairs", help="the market of each asset")
    tax_parser.add_argument(
        "--exempt",
        nargs="*",
        default=EXEMPT_ASSETS,
        help="assets whose sale is not taxed",
    )
    tax_parser.add_argument(
        "--arithmetic", choices=["default", "corrected"], default="default"
    )
    tax_parser.add_argument(
        "--strategy",
        choices=STRATEGIES,
        default="oldest",
        help="which lots a sale takes first",
    )
    tax_parser.add_argument(
        "--csv", action="store_true", help="save the three results as CSV as well"
    )
    tax_parser.set_defaults(action=_run_tax_job)

    ingest_parser = subparsers.add_parser(
        "intake",
        help="turn files of many character sets and formats into a folder of tables",
    )
    ingest_parser.add_argument("--files", required=True, help="the folder of the files")
    ingest_parser.add_argument(
        "--declarations",
        required=True,
        help=f"a CSV file of {', '.join(schemas.DECLARATIONS)}",
    )
    ingest_parser.add_argument("--output", required=True)
    ingest_parser.set_defaults(action=_run_ingest)

    prepare_parser = subparsers.add_parser(
        "prepare", help="save a ledger and its prices in buckets, for repeated tax runs"
    )
    _add_io_arguments(prepare_parser)
    prepare_parser.add_argument("--prices", help="stored prices for the ledger")
    prepare_parser.set_defaults(action=_run_prepare)

    close_parser = subparsers.add_parser(
        "close", help="save the lots that are open at the end of each year"
    )
    _add_io_arguments(close_parser)
    close_parser.add_argument(
        "--restate",
        action="store_true",
        help="the ledger is the whole new history of its accounts",
    )
    close_parser.set_defaults(action=_run_close)

    statement_parser = subparsers.add_parser(
        "statement", help="show one account's part of a saved tax run"
    )
    statement_parser.add_argument(
        "table", choices=["cost_report", "realized_gains", "staking_rewards"]
    )
    statement_parser.add_argument(
        "--run", required=True, help="the output of a tax run"
    )
    statement_parser.add_argument("--account", type=int, required=True)
    statement_parser.add_argument("--year", type=int)
    statement_parser.add_argument(
        "--rows", type=int, default=100, help="how many rows to show"
    )
    statement_parser.set_defaults(action=_show_statement)

    query_parser = subparsers.add_parser(
        "run", help="run one query on a folder of tables and show its first rows"
    )
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    query_parser.add_argument("--tables", required=True)
    query_parser.add_argument("--output", help="where to save the result")
    query_parser.add_argument(
        "--every", help="keep a stream running at this interval, such as '1 minute'"
    )
    query_parser.set_defaults(action=_run_query)
    return parser


class _InputReader:
    """Reads the inputs given on the command line and tracks their quarantined records."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self._spark, self._options = spark, options
        self._csv = CsvReadOptions(options.account, dict(options.read))
        self._given: list[ParsedInput] = []

    def __call__(self, kind: lines.FileKind) -> DataFrame:
        path = getattr(self._options, kind.name)
        if path is None:
            raise InputError(f"missing input: --{kind.name.replace('_', '-')}")
        self._given.append(read_input(self._spark, path, kind, self._csv))
        return self._given[-1].rows

    def whole(self, kind: lines.FileKind) -> DataFrame:
        """Read an input and fail on any invalid line, so commands without a quarantine never silently drop data."""
        df = self(kind)
        if self.quarantine is not None and (invalid_record := self.quarantine.first()):
            raise InputError(
                f"cannot read line {invalid_record.line_no} of {invalid_record.path}: {invalid_record.reason}"
            )
        return df

    @property
    def quarantine(self) -> DataFrame | None:
        return get_quarantine_records(*self._given)


def _run_ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    declarations = read_if_exists(
        lambda: spark.read.csv(options.declarations, header=True, escape='"')
    )
    outputs = intake.ingest_files(
        options.files,
        schemas.require_columns(declarations, [], options.declarations),
        options.output,
    )
    print(f"saved in {outputs.folder}")
    outputs["files"].groupBy("status").sum(
        "good_lines", "undecodable_lines", "bad_lines"
    ).show()


def _run_prepare(spark: SparkSession, options: argparse.Namespace) -> None:
    reader = _InputReader(spark, options)
    Prepared.save(
        reader.whole(lines.LEDGER_FILE), reader.whole(lines.PRICES_FILE), options.output
    )
    print(f"prepared in {options.output}")


def _run_close(spark: SparkSession, options: argparse.Namespace) -> None:
    ledger = _InputReader(spark, options).whole(lines.LEDGER_FILE)
    closed_years = ClosedYears(spark, options.output)
    if options.restate:
        closed_years.restate(build_transactions(ledger), accounts=ledger)
    else:
        closed_years.close(build_transactions(ledger))
    print(f"closed years: {', '.join(map(str, closed_years.years()))}")


def _show_statement(spark: SparkSession, options: argparse.Namespace) -> None:
    df = Outputs.current(spark, options.run).of_account(
        options.table, options.account, options.year
    )
    df.orderBy(*df.columns[:2]).show(options.rows, truncate=False)


def _run_tax_job(spark: SparkSession, options: argparse.Namespace) -> None:
    reader = _InputReader(spark, options)
    rules = tax_run.TaxRules(
        options.exempt, options.arithmetic, STRATEGIES[options.strategy]
    )
    if options.uploads:
        outputs = tax_run.run_taxes_on_uploads(
            read_table(spark, options.uploads, schemas.UPLOADS), options.output, rules
        )
    elif options.prepared:
        outputs = tax_run.run_taxes_on_prepared(
            Prepared.at(spark, options.prepared), options.output, rules
        )
    else:
        ledger = reader(lines.LEDGER_FILE)
        if options.prices:
            job = tax_run.run_taxes
            price_inputs = [reader(lines.PRICES_FILE)]
        elif options.candles:
            job = tax_run.run_taxes_on_candles
            price_inputs = read_candle_files(spark, dict(options.candles))
        else:
            job = tax_run.run_taxes_on_ticks
            price_inputs = [reader(lines.TICKS_FILE), reader(lines.ASSET_PAIRS_FILE)]
        outputs = job(ledger, *price_inputs, options.output, rules, reader.quarantine)
    print(f"saved in {outputs.folder}")
    if "quarantine" in outputs and (quarantined_count := outputs["quarantine"].count()):
        print(
            f"{quarantined_count} unusable files or lines are listed in {outputs.folder}/quarantine"
        )
    if options.csv:
        print(
            f"exported to {tax_run.export_results_csv(outputs, f'{options.output}/csv')}"
        )


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    query = QUERIES[options.name]
    query_params = inspect.signature(query).parameters
    if options.every and "every" not in query_params:
        raise InputError(f"{options.name} is not a stream")
    query_kwargs = {
        name: getattr(options, name)
        for name in ("output", "every")
        if name in query_params
    }
    result = query(spark, options.tables, **query_kwargs)
    if options.output and "output" not in query_params:
        result = VersionedTable(spark, options.output).replace(result)
    result.show(truncate=False)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query)}")
        return 0
    try:
        options.action(build_session(), options)
    except (InputError, AuditError) as error:
        print(f"lotledger: {error}", file=sys.stderr)
        return 1
    return 0
