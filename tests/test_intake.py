"""Tests for ingesting files in various encodings and number formats. All files and corrupt records are synthetic."""

import re
from datetime import datetime
from decimal import Decimal

import pytest

from lotledger import cli, schemas
from lotledger.errors import InputError
from lotledger.functions.parsing import Dialect
from lotledger.jobs import intake, tax_run
from lotledger.jobs.outputs import Outputs
from lotledger.plans import taxes
from lotledger.sources.charsets import Charset
from lotledger.sources.exports import CsvReadOptions, get_quarantine_records, read_input
from lotledger.sources.lines import LEDGER_FILE
from tests import worked_example
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.test_sources import HEADER, make_csv_line

PRICES_CSV = """refid,time,asset,price,time_delta,time_nearest
T1,2021-01-02 10:00:30,XETH,100,,
T2,2021-01-03 10:00:30,XETH,150,,
T3,2021-01-04 10:00:30,ZEUR,1,,
"""
# T3 has proceeds of 800 plus its fee of 4, against a cost basis of 2 * 100 + 2 * 150. T4 is entirely unpriced.
EXPECTED_GAIN = 304.0


def write_files(folder, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def to_european_csv(text: str) -> str:
    return re.sub(r"\.(?=\d)", ",", text.replace(",", ";"))


def declarations(spark, *rows):
    return make_df(
        spark,
        schemas.DECLARATIONS,
        [dict(zip(schemas.DECLARATIONS, row)) for row in rows],
    )


@pytest.mark.parametrize(
    "name", ["windows-1252", "ISO-8859-15", "KOI8-R", "US-ASCII", "utf8"]
)
def test_decoding_and_validation_match_python_for_every_byte(spark, name):
    charset = Charset.named(name)
    lines = [b"a%cz" % byte for byte in range(256)] + ["é€".encode()]
    df = spark.createDataFrame(zip(lines), "raw binary").selectExpr(
        "raw", f"{charset.text('raw')} AS text"
    )
    expected = [raw.decode(name, "replace") for raw in lines]
    assert_same_rows(
        df.selectExpr("text", charset.is_valid("raw", "text")),
        [(t, "�" not in t) for t in expected],
    )


@pytest.mark.parametrize(
    "name", ["UTF-16", "Shift_JIS", "cp037", "UTF-7", "base64", "idna", "Klingon"]
)
def test_unsupported_charset_raises_error_with_its_name(name):
    with pytest.raises(InputError, match=f"unsupported character set: {name}"):
        CsvReadOptions(options={"encoding": name})


def test_scientific_notation_parses_exactly_or_returns_null(spark):
    valid = [
        "2.5e-05",
        "-1E+7",
        "1000000000000000000000000000000000000000000e-52",
        "0.000000000000000000001e21",
        "0e99",
    ]
    invalid = [
        "1.5e-10",
        "1e8",
        "1e99999999999",
        "1e-99999999999",
        "e5",
        "1e",
        ".5e1",
        "1e1.0",
    ]
    df = spark.createDataFrame(zip(valid + invalid), "text string")
    df = df.selectExpr("text", Dialect(exponents=True).value("text", schemas.PRICE))
    assert_same_rows(
        df,
        [
            *((text, Decimal(text)) for text in valid),
            *((text, None) for text in invalid),
        ],
    )


def test_quarantines_only_undecodable_line_and_reports_skipped_file(spark, tmp_path):
    text = "\n".join(
        [
            f"{HEADER},Gebühr",
            make_csv_line() + ",",
            make_csv_line("Müller") + ",",
            make_csv_line("S") + ",",
        ]
    )
    files = {
        "1/a.csv": text.encode("cp1252"),
        "2/a.csv": text.encode(),
        "2/_b.csv": text.encode(),
        "2/_SUCCESS": b"",
    }
    csv_options = CsvReadOptions("split_part(path, '/', -2)", {"encoding": "UTF-8"})
    ledger = read_input(spark, write_files(tmp_path, files), LEDGER_FILE, csv_options)
    assert_same_rows(
        ledger.rows.select("account_id", "refid"),
        [(1, "R"), (1, "S"), (2, "R"), (2, "Müller"), (2, "S")],
    )
    assert_same_rows(
        get_quarantine_records(ledger).select("account_id", "line_no", "reason", "raw"),
        [
            (1, 3, "bad_encoding", f"{make_csv_line('Müller')},".encode("cp1252")),
            (2, 1, "hidden_name", None),
        ],
    )


def test_tax_run_on_european_csv_counts_rejected_input_per_account(
    spark, tmp_path, output
):
    ledger = to_european_csv(worked_example.LEDGER_CSV).encode()
    prices = to_european_csv(PRICES_CSV).encode()
    corrupt_lines = b"L13;\x81;;;;;;;;\nL14;X;;;;;AAA;1.000;;\n"
    files = {
        "l/7/a.csv": ledger,
        "l/8/a.csv": ledger + corrupt_lines,
        "l/9/a.csv": b"<html>",
        "p/7/a.csv": prices,
    }
    folder = write_files(tmp_path / "owners", files | {"p/8/a.csv": prices})
    csv_options = CsvReadOptions(
        "split_part(path, '/', -2)",
        {"sep": ";", "decimal": ",", "encoding": "windows-1252"},
    )
    tax_results = (8, 1, 2, 0, EXPECTED_GAIN, 0, True)
    empty_results = (0, 0, 0, 0, 0, 0, True)
    summary_df = tax_run.run_taxes_on_csv(
        spark, f"{folder}/l", f"{folder}/p", output, csv_options
    )
    assert_same_rows(
        summary_df,
        [
            (7, 2, 0, 0, *tax_results),
            (8, 2, 0, 2, *tax_results),
            (9, 1, 1, 0, *empty_results),
        ],
    )
    summary_df = tax_run.run_taxes_from_paths(
        spark, f"{folder}/l", f"{folder}/p", output, csv=csv_options
    )
    assert_same_rows(
        summary_df,
        [(7, 0, 0, *tax_results), (8, 0, 2, *tax_results), (9, 1, 0, *empty_results)],
    )


def test_intake_reports_status_of_every_file_and_line(spark, tmp_path, output):
    text = "\r\n".join(
        [
            HEADER,
            make_csv_line("5€", "2021-01-01 00:00:00.25", "-2.5e-05"),
            "",
            make_csv_line(amount="x"),
        ]
    )
    files = {
        "de/März 1+1%.csv": to_european_csv(text).encode("cp1252"),
        "wrong.csv": text.encode("cp1252"),
        "tabs.csv": PRICES_CSV.replace(",", "\t").replace("T1", "Т1").encode("koi8-r"),
        **dict.fromkeys(["page.csv", "_skipped.csv", "stray.csv"], b"<html>"),
    }
    utf8_format = ("UTF-8", ",", ".")
    declarations_df = declarations(
        spark,
        ("de/März 1+1%.csv", "ledger", 1, "windows-1252", ";", ","),
        ("tabs.csv", "prices", 1, "KOI8-R", "\t", "."),
        *(
            (name, "ledger", 2, *utf8_format)
            for name in (
                "wrong.csv",
                "wrong.csv",
                "page.csv",
                "_skipped.csv",
                "lost.csv",
            )
        ),
    )
    outputs = intake.ingest_files(
        write_files(tmp_path / "in box", files), declarations_df, output
    )
    assert_same_rows(
        outputs["files"].select(
            "path", "status", "good_lines", "undecodable_lines", "bad_lines"
        ),
        [
            ("de/März 1+1%.csv", "ok", 1, 0, 1),
            ("tabs.csv", "ok", 3, 0, 0),
            ("wrong.csv", "ok", 0, 1, 1),
            ("page.csv", "bad_header", 0, 0, 0),
            ("_skipped.csv", "hidden_name", 0, 0, 0),
            ("lost.csv", "missing", 0, 0, 0),
            ("stray.csv", "undeclared", 0, 0, 0),
        ],
    )
    assert_same_rows(outputs["lost_lines"], [(1, 2, 0, 4, 0, 1), (2, 4, 3, 0, 1, 1)])
    assert_same_rows(
        intake.get_line_statuses(outputs)
        .where("line_no = 2")
        .select("outcome", "refid", "time", "value"),
        [
            ("ok", "5€", datetime(2021, 1, 1, 0, 0, 0, 250_000), Decimal("-0.000025")),
            ("ok", "Т1", datetime(2021, 1, 2, 10, 0, 30), 100),
            ("bad_encoding", None, None, None),
        ],
    )


@pytest.mark.parametrize(
    ("other", "complaint"),
    [
        (
            ("b.csv", "ledger", 1, "UTF-16", ",", "."),
            "unsupported character set: UTF-16",
        ),
        (
            ("a.csv", "ledger", 2, "UTF-8", ",", "."),
            "a.csv needs exactly one complete declaration",
        ),
        (("b.csv", "notes", 1, "UTF-8", ",", "."), "unknown kinds of file: notes"),
    ],
)
def test_declarations_are_validated_before_listing_files(
    spark, output, other, complaint
):
    with pytest.raises(InputError, match=complaint):
        intake.ingest_files(
            "nowhere",
            declarations(spark, ("a.csv", "ledger", 1, "UTF-8", ",", "."), other),
            output,
        )


def test_cli_intake_writes_queryable_tables(spark, tmp_path, output):
    files = {
        "ledger.csv": to_european_csv(worked_example.LEDGER_CSV).encode(),
        "prices.csv": PRICES_CSV.encode(),
    }
    manifest = [
        ",".join(schemas.DECLARATIONS),
        'ledger.csv,ledger,4,latin1,;,","',
        'prices.csv,prices,4,UTF-8,",",.',
    ]
    (tmp_path / "declared.csv").write_text("\n".join(manifest))
    input_args = [
        "--files",
        write_files(tmp_path / "sent", files),
        "--declarations",
        f"{tmp_path}/declared.csv",
    ]
    assert cli.main(["intake", *input_args, "--output", output]) == 0
    gains_df = taxes.realized_gains(spark, Outputs.current(spark, output).folder)
    assert_same_rows(gains_df.select("account_id", "gain"), [(4, EXPECTED_GAIN)])
