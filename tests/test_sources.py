"""Tests for parsing malformed files and API responses, and for CSV round trips. The malformed data is synthetic."""

from datetime import datetime
from decimal import Decimal

import pytest

from lotledger import schemas
from lotledger.errors import InputError
from lotledger.sources import candles, files, responses, uploads
from lotledger.sources.exports import CsvReadOptions, get_quarantine_records, read_input
from lotledger.sources.lines import LEDGER_FILE, PRICES_FILE, good_lines
from tests.builders import day, make_df, settings
from tests.compare import assert_same_rows

HEADER = "refid,time,amount,fee,asset,txid,type,subtype,aclass,balance"


def make_csv_line(
    refid="R",
    time="2021-01-01 00:00:00",
    amount="1",
    other_fields="0,AAA,L,trade,,currency,unread",
):
    return f"{refid},{time},{amount},{other_fields}"


def parse_ledger_files(spark, *csv_texts):
    rows = [
        {"export_id": export_id, "account_id": 1, "ledger_csv": text}
        for export_id, text in enumerate(csv_texts)
    ]
    return uploads.parse_uploads(make_df(spark, schemas.UPLOADS, rows), LEDGER_FILE)


def test_valid_lines_preserve_text_and_precision(spark):
    leap_day = datetime(2020, 2, 29, 23, 59, 59, 1)
    expected_by_line = {
        make_csv_line('"a,""b"" ü"'): ('a,"b" ü', day(0), 1),
        make_csv_line(' x"y '): (' x"y ', day(0), 1),
        make_csv_line("NaN", '""', '"NaN"'): ("NaN", None, None),
        make_csv_line('""', "2020-02-29 23:59:59.000001", "-0001.500000000000"): (
            None,
            leap_day,
            -1.5,
        ),
        make_csv_line("\\", amount="999999999999.9999999999"): (
            "\\",
            day(0),
            Decimal("999999999999.9999999999"),
        ),
        make_csv_line('"' + 'ab""' * 20_000 + '"'): ('ab"' * 20_000, day(0), 1),
    }
    text = "\N{ZERO WIDTH NO-BREAK SPACE}" + "\r\n".join(
        [HEADER, "", *expected_by_line]
    )
    valid_df = good_lines(parse_ledger_files(spark, text)).select(
        "line_no", "refid", "time", "amount"
    )
    assert_same_rows(
        valid_df,
        [
            (line_no, *values)
            for line_no, values in enumerate(expected_by_line.values(), start=3)
        ],
    )


def test_invalid_lines_are_rejected_with_reason(spark):
    invalid_times = [
        "2021-02-29 00:00:00",
        "2021-01-01 24:00:00",
        "2021-01-01T00:00:00",
        "2021-01-01 00:00:00.1234567",
        "NaN",
    ]
    invalid_amounts = [
        "1e3",
        "+1",
        ".5",
        "1.",
        " 1",
        "1000000000000",
        "0.00000000001",
        "\N{ARABIC-INDIC DIGIT ONE}",
        "nan",
    ]
    reason_by_line = {
        **{make_csv_line(time=time): "bad_time" for time in invalid_times},
        **{make_csv_line(amount=amount): "bad_amount" for amount in invalid_amounts},
        HEADER: "bad_time",
        make_csv_line() + ",": "field_count",
        " ": "field_count",
        make_csv_line('"open'): "bad_quoting",
    }
    parsed_df = parse_ledger_files(spark, "\n".join([HEADER, *reason_by_line]))
    assert_same_rows(
        parsed_df.where("line_no > 1").select("line", "reason"), reason_by_line.items()
    )


def test_files_with_missing_content_or_invalid_header_are_rejected(spark):
    parsed_df = parse_ledger_files(
        spark,
        None,
        "",
        HEADER.replace("txid,type", "TXID, type") + "\n" + make_csv_line(),
        HEADER,
    )
    assert_same_rows(
        parsed_df.select("export_id", "reason", "missing_columns"),
        [
            (0, "missing", None),
            (1, "missing", None),
            (2, "bad_header", "txid,type"),
            (3, None, None),
        ],
    )


def make_response_body(
    price='"1.5"',
    time="60",
    side='"b"',
    number="7",
    template='{{"result":{{"M":[{}],"last":"1"}}}}',
):
    return template.format(f'[{price},"2",{time},{side},"l","",{number}]')


def parse_response_bodies(spark, bodies):
    rows = [
        {"response_id": response_id, "pair": "p", "body": body}
        for response_id, body in enumerate(bodies)
    ]
    return responses.parse_responses(make_df(spark, schemas.TICK_RESPONSES, rows))


def test_response_parsing_preserves_precision(spark):
    tick_time = datetime(1970, 1, 1, 0, 1)
    expected_by_body = {
        make_response_body(time="1609459199.99999999999"): (
            datetime(2020, 12, 31, 23, 59, 59, 999999),
            7,
        ),
        make_response_body(time="6e1", number="9223372036854775807"): (
            tick_time,
            2**63 - 1,
        ),
        make_response_body(
            template=' {{"result": {{"last": null, "z": [{}], "a": "ignored"}}, "x": 1}}\n'
        ): (tick_time, 7),
    }
    ticks_df = responses.explode_response_ticks(
        parse_response_bodies(spark, expected_by_body)
    ).select("response_id", "time", "id", "price", "misc")
    assert_same_rows(
        ticks_df,
        [
            (response_id, *values, 1.5, "")
            for response_id, values in enumerate(expected_by_body.values())
        ],
    )


def test_single_error_invalidates_entire_response(spark):
    invalid_bodies = [
        *(
            make_response_body(price=price)
            for price in ["1.5", '"1e3"', '"100000000"', '"0.00000000001"', "null"]
        ),
        *(
            make_response_body(time=time)
            for time in ['"60"', "1e30", "999999999999", "true", "NaN"]
        ),
        *(
            make_response_body(number=tick_id)
            for tick_id in ['"7"', "7.5", "9223372036854775808", "7,8"]
        ),
        make_response_body(side="1"),
        make_response_body() + "x",
        make_response_body() + "}",
        make_response_body() + ',"x":1',
        make_response_body() + ',"complete":true}<html>',
        make_response_body() + ",0]",
        make_response_body()[:-1],
        make_response_body().replace('"', "'"),
        f"[{make_response_body()}]",
        make_response_body(template='{{"result":{{"M":[{}]}}}}'),
        make_response_body(template='{{"result":{{"A":[],"M":[{}],"last":1}}}}'),
        make_response_body(template='{{"result":{{"M":[{},null],"last":1}}}}'),
        make_response_body(template='{{"result":{{"M":[{},5],"last":1}}}}'),
        make_response_body(template='{{"result":{{"M":{},"last":1}}}}'),
        '{"result":[]}',
        "null",
        "",
        None,
    ]
    assert_same_rows(
        responses.get_invalid_responses(
            parse_response_bodies(spark, invalid_bodies)
        ).select("body"),
        zip(invalid_bodies),
    )


def test_csv_round_trip_is_lossless(spark, output):
    texts = [
        None,
        "",
        " a ",
        'x,"y"',
        '"',
        '""',
        "\\",
        '\\"',
        "\\N",
        "null",
        "#",
        "a\nb",
        "a\r\nb",
        "\r",
        "é😀",
        "\t",
    ]
    schema = {
        "text": "string",
        "time": schemas.TIME,
        "quantity": schemas.QUANTITY,
        "money": "double",
    }
    values = {
        "time": datetime(2021, 3, 14, 2, 30, 0, 1),
        "quantity": "-0.0000000001",
        "money": 0.1 + 0.2,
    }
    source_df = make_df(
        spark, schema, [{"text": text, **values} for text in texts] + [{}]
    )
    files.write_csv(source_df, output)
    round_trip_df = files.read_written_csv(spark, output, source_df.schema)
    assert sorted(round_trip_df.collect(), key=repr) == sorted(
        source_df.collect(), key=repr
    )


def test_price_reader_derives_account_from_path_and_applies_options(spark, tmp_path):
    header = ";refid;time;asset;price;time_delta;time_nearest"
    lines = [
        "0;|é;|||;2021-01-01 00:00:00;AAA;1e-05;3.0;",
        "1;S;-;AAA;NaN;;",
        "2;T;;AAA;1.5e-10;;",
        "3;U;;AAA;1;0.5;",
    ]
    for name in ("7", "8", "notes"):
        (tmp_path / f"{name}.csv").write_text("\n".join([header, *lines]), "latin-1")
    options = {
        "sep": ";",
        "quote": "|",
        "nullValue": "-",
        "encoding": "ISO-8859-1",
        "exponents": "true",
    }
    read_options = CsvReadOptions("regexp_extract(path, '([0-9]+).csv$', 1)", options)
    prices = read_input(spark, str(tmp_path), PRICES_FILE, read_options)
    expected_per_account = [
        ("é;|", day(0), "AAA", Decimal("0.00001"), 3, None),
        ("S", None, "AAA", None, None, None),
    ]
    assert_same_rows(
        prices.rows,
        [(account, *row) for account in (7, 8) for row in expected_per_account],
    )
    expected_errors = [
        (account, *error)
        for account in (7, 8)
        for error in ((4, "bad_price"), (5, "bad_time_delta"))
    ]
    quarantine_df = get_quarantine_records(prices).select(
        "account_id", "line_no", "reason"
    )
    assert_same_rows(quarantine_df, [*expected_errors, (None, 1, "no_account")])


def test_multi_file_input_uses_per_file_headers_and_requires_account(spark, tmp_path):
    csv_texts = [
        f"{HEADER}\n{make_csv_line()}\n",
        f"\ufeff{HEADER.replace('amount,fee', 'fee,amount')}\r\n{make_csv_line()}\r\n",
    ]
    for index, text in enumerate(
        [*csv_texts, f"{HEADER.replace('txid', 'id')}\n{make_csv_line()}", "\ufeff", ""]
    ):
        (tmp_path / f"{index}.csv").write_bytes(text.encode())
    ledger = read_input(spark, f"{tmp_path}/*", LEDGER_FILE, CsvReadOptions(account=5))
    assert_same_rows(
        ledger.rows.select("account_id", "amount", "fee"), [(5, 1, 0), (5, 0, 1)]
    )
    quarantine_df = get_quarantine_records(ledger).selectExpr(
        "right(path, 5)", "reason", "missing_columns = 'txid'"
    )
    assert_same_rows(
        quarantine_df, [("2.csv", "bad_header", True), ("3.csv", "bad_header", False)]
    )
    with pytest.raises(InputError, match="name no account"):
        read_input(spark, str(tmp_path), LEDGER_FILE)
    with pytest.raises(InputError, match="unknown CSV options: mode"):
        CsvReadOptions(options={"mode": "PERMISSIVE"})


def test_invalid_lines_are_quarantined_when_file_spans_partitions(spark, tmp_path):
    reason_by_line = {
        make_csv_line(amount="abc"): "bad_amount",
        "R,2021-01-01 00:00:00": "field_count",
        make_csv_line(amount="1,234.5"): "field_count",
        make_csv_line(amount="-0.00000000004"): "bad_amount",
        HEADER: "bad_time",
    }
    valid_lines = [make_csv_line(amount=str(amount)) for amount in range(100)]
    (tmp_path / "ledger.csv").write_text(
        "\n".join([HEADER, *valid_lines, "", *reason_by_line])
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1500}):
        ledger = read_input(spark, str(tmp_path / "ledger.csv"), LEDGER_FILE)
    assert_same_rows(
        ledger.rows.select("account_id", "amount"),
        [(0, amount) for amount in range(100)],
    )
    quarantine_df = get_quarantine_records(ledger).select("line_no", "line", "reason")
    assert_same_rows(
        quarantine_df,
        [
            (line_no, *error)
            for line_no, error in enumerate(reason_by_line.items(), start=103)
        ],
    )


def test_two_assets_share_a_candle_file(spark, tmp_path):
    (tmp_path / "bars.csv").write_text(
        "60,1,1,1,2,1,1\n60,1,1,1,3,1,5\r\nnot a candle\n"
    )
    lines, sources = files.read_candle_files(
        spark, dict.fromkeys(["AAA", "AAA.S"], str(tmp_path / "bars.csv"))
    )
    close_prices_df = candles.build_asset_candles(
        candles.parse_candle_lines(lines), sources
    ).select("asset", "timestamp", "close")
    assert_same_rows(
        close_prices_df, [("AAA", 60, 3), ("AAA.S", 60, 3), ("ZEUR", 1000, 1)]
    )
