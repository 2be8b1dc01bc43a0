"""Small synthetic versions of all input tables, with many ties, nulls, duplicates and malformed records."""

import csv
import io
import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from lotledger import schemas
from tests.builders import make_entry, make_tick, write_table

PAIRS = {
    "ZEUR": None,
    "EUR.HOLD": None,
    "AAA": "aaaeur",
    "AAA.S": "aaaeur",
    "BBB": "bbbeur",
    "CCC": "ccceur",
}
ASSETS = (
    ["ZEUR"] * 5
    + ["AAA"] * 6
    + ["BBB"] * 3
    + ["AAA.S", "AAA.S", "EUR.HOLD", "CCC", "aaa", "AAA ", ".S"]
)
AMOUNTS = [
    "1",
    "1",
    "2",
    "2",
    "3",
    "5",
    "0.5",
    "0.1",
    "0.2",
    "0.3",
    "0.0000000001",
    "1234.5678901234",
]
FEES = ["0", "0", "0", "0.01", "0.5", "1", "-0.1"]
PRICES = ["1", "2", "2", "2.02", "3", "0.5", "0", "-1", "7.1234567891"]
# These sort differently under UTF-8 byte, UTF-16 code unit and case-insensitive ordering.
REFID_PREFIXES = ["R", "r", "\N{FULLWIDTH TILDE}", "\N{GRINNING FACE}", ' a,"b" ']
# Covers a year boundary, both DST transitions in Berlin and New York, and intervals of 30 and 365 days.
ANCHORS = [
    datetime(2020, 12, 31, 23, 59),
    datetime(2021, 3, 14, 2, 30),
    datetime(2021, 3, 28, 1, 59),
    datetime(2021, 4, 27, 1, 59),
    datetime(2021, 10, 31, 2, 55),
    datetime(2021, 11, 7, 1, 30),
    datetime(2022, 3, 28, 1, 59),
    datetime(2024, 2, 29, 12, 0),
]
OFFSETS = [0, 0, 0.000001, 30.5, 60, 120, 300, 600, 7200]


class EdgeCaseTableGenerator:
    """Generate reproducible edge-case tables from a random seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.ledger = self._ledger(500)
        self.stored_prices = self._stored_prices(self.ledger)
        self.ticks = self._ticks()

    def _time(self) -> datetime:
        return self.random.choice(ANCHORS) + timedelta(
            seconds=self.random.choice(OFFSETS)
        )

    def _epoch_minute(self) -> int:
        return (self._time() - datetime(1970, 1, 1)) // timedelta(minutes=1) * 60

    def _damaged(
        self, rows: list[dict], required_columns=("account_id",)
    ) -> list[dict]:
        with_nulls = [
            {
                column: value
                for column, value in row.items()
                if column in required_columns or self.random.random() > 0.015
            }
            for row in rows
        ]
        with_duplicates = with_nulls + self.random.sample(
            with_nulls, len(with_nulls) // 10
        )
        return self.random.sample(with_duplicates, len(with_duplicates))

    def _ledger(self, num_refids: int, accounts=(1, 1, 1, 2, 3, 4, 5)) -> list[dict]:
        choice = self.random.choice
        templates = (
            [("trade", "-+")] * 10 + [("deposit", "+")] * 4 + [("withdrawal", "-")] * 3
        )
        templates += [
            ("staking", "+"),
            ("staking", "+"),
            ("transfer", "-+"),
            ("trade", "--+"),
            ("Staking", "0"),
        ]
        rows = []
        for index in range(num_refids):
            entry_type, signs = choice(templates)
            account_id = choice(accounts)
            refid = f"{choice(REFID_PREFIXES)}{index}"
            time = self._time()
            use_defaults = (
                entry_type in ("deposit", "withdrawal", "staking")
                and self.random.random() < 0.7
            )
            for leg, sign in enumerate(signs):
                asset = (
                    ("AAA.S" if entry_type == "staking" else "AAA")
                    if use_defaults
                    else choice(ASSETS)
                )
                amount = (
                    "0"
                    if sign == "0"
                    else sign + ("1" if use_defaults else choice(AMOUNTS))
                )
                leg_time = time if self.random.random() > 0.03 else self._time()
                extra_fields = {
                    "type": entry_type,
                    "txid": f"L{index}-{leg}",
                    "subtype": choice([None, None, "stake"]),
                }
                rows.append(
                    make_entry(
                        refid,
                        leg_time,
                        asset,
                        amount,
                        choice(FEES),
                        account_id,
                        balance=choice("01235"),
                        **extra_fields,
                    )
                )
        return self._damaged(rows)

    def _stored_prices(self, ledger: list[dict]) -> list[dict]:
        price_by_key, rows = {}, []
        for row in ledger:
            random_price = self.random.choice(PRICES)
            base_price = price_by_key.setdefault(
                (row["account_id"], row.get("asset"), row.get("time")), random_price
            )
            rows.append(
                {
                    **row,
                    "price": (
                        base_price if self.random.random() > 0.03 else random_price
                    ),
                    "time_nearest": self._time(),
                }
            )
        return self._damaged(self.random.sample(rows, len(rows) * 9 // 10))

    def _ticks(self) -> list[dict]:
        choice = self.random.choice
        rows = [
            make_tick(
                choice(["aaaeur", "aaaeur", "bbbeur"]),
                self._time(),
                choice(PRICES),
                trade_id,
                choice(["0", *AMOUNTS]),
            )
            for trade_id in self.random.sample(range(2**60, 2**60 + 1000), 120)
        ]
        rows = [
            row for row in rows if row["pair"] == "aaaeur" or row["time"].year == 2021
        ]
        return rows + rows[:10]

    def revisions(self) -> list[dict]:
        """Generate revisions for sampled entries of two accounts, often several per entry, plus new entries."""
        sampled_entries = self.random.sample(
            [row for row in self.ledger if row["account_id"] < 3], 30
        )
        choice = self.random.choice
        rows = [
            {**choice(sampled_entries), "fee": choice(FEES), "time": self._time()}
            for _ in range(60)
        ]
        rows += self._ledger(10, accounts=(1, 9))
        return [
            {**row, "revision_id": -index, "received_at": choice(ANCHORS)}
            for index, row in enumerate(rows)
        ]

    def _filed_allocations(self) -> list[dict]:
        refids = [row.get("refid") for row in self.ledger if row["account_id"] == 1][
            :60
        ]
        choice = self.random.choice
        quantities = ["-1", *AMOUNTS]
        allocations = [
            {
                "account_id": 1,
                "refid": choice(refids),
                "refid_foundings": choice(refids),
                "quantity": choice(quantities),
            }
            for _ in range(100)
        ]
        return self._damaged(
            [
                {**allocation, "time": self._time(), "time_founding": self._time()}
                for allocation in allocations
            ]
        )

    def _csv(self, schema: schemas.Schema, rows: list[dict]) -> str | None:
        choice = self.random.choice
        columns = self.random.sample([*list(schema)[1:], "note"], len(schema))
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator=choice(["\n", "\r\n"]),
            quoting=choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writerow(columns)
        malformed_values = ["NaN", "1e3", "1.00000000001", "2021-02-30 00:00:00", " 1"]
        for row in rows:
            fields = [
                (
                    row.get(column)
                    if self.random.random() > 0.02
                    else choice(malformed_values)
                )
                for column in columns
            ]
            fields = [
                field.removeprefix("+") if isinstance(field, str) else field
                for field in fields
            ]
            writer.writerows(
                [
                    fields,
                    *choice(
                        [[]] * 20 + [[[]], [columns], [fields[:-1]], [[*fields, "x"]]]
                    ),
                ]
            )
        content = buffer.getvalue()
        return choice(
            [content] * 6
            + [
                "\N{ZERO WIDTH NO-BREAK SPACE}" + content,
                content.replace("asset", "Asset"),
                "",
                None,
            ]
        )

    def uploads(self) -> list[dict]:
        """Generate overlapping uploads for three accounts."""
        ledgers = [self._ledger(40) for _ in range(3)]
        rows = []
        for export_id in range(15):
            entries = self.random.sample(ledgers[export_id % 3], 50)
            files = {
                "ledger_csv": self._csv(schemas.LEDGER, entries),
                "prices_csv": self._csv(
                    schemas.STORED_PRICES, self._stored_prices(entries)[:12]
                ),
            }
            rows.append(
                {
                    "export_id": export_id,
                    "account_id": 20 + export_id % 3,
                    "received_at": self._time(),
                    **files,
                }
            )
        return rows

    def responses(self) -> list[dict]:
        """Generate price API responses, including duplicate and invalid ones."""
        choice = self.random.choice
        rows = []
        for response_id in range(80):
            since = self._epoch_minute()
            trades = [
                [
                    choice(PRICES),
                    choice(AMOUNTS),
                    since + choice([0, 0.25, 7.5]),
                    "s",
                    "m",
                    "",
                    2**60 + choice(range(200)),
                ]
                for _ in range(choice([0, 1, 3, 3]))
            ]
            trades += choice(
                [[]] * 8
                + [
                    [["x", "1", since, "b", "l", "", 1]],
                    [["1", "1", since, "b", "l", ""]],
                ]
            )
            result_items = self.random.sample([("last", "1"), ("MARKET", trades)], 2)
            payload = json.dumps({"error": [], "result": dict(result_items)})
            request = {
                "response_id": response_id,
                "pair": choice(["aaaeur", "bbbeur"]),
                "since": since,
                "attempt": 0,
            }
            body = choice(
                [payload] * 8
                + [payload[:-1], payload + "x", None, '{"error":["Busy"]}']
            )
            rows.append({**request, "fetched_at": choice(ANCHORS), "body": body})
        return rows

    def _candle_lines(self) -> list[dict]:
        choice = self.random.choice
        rows = []
        for _ in range(60):
            line = ",".join(
                [
                    str(self._epoch_minute()),
                    *(choice(PRICES) for _ in range(4)),
                    choice(AMOUNTS),
                    choice("123"),
                ]
            )
            variants = [line] * 6 + ["", line + ",", "-" + line]
            rows.append(
                {"path": choice(["a.csv", "b.csv", "z.csv"]), "line": choice(variants)}
            )
        return rows

    def write(self, output_dir: Path) -> str:
        """Write all tables to `output_dir` as Parquet and return its path."""
        files = {
            "AAA": "a.csv",
            "AAA.S": "a.csv",
            "BBB": "b.csv",
            "CCC": "c.csv",
            "ZEUR": "z.csv",
        }
        tables = {
            "ledger_entries": (schemas.LEDGER, self.ledger),
            "ledger_revisions": (schemas.REVISIONS, self.revisions()),
            "stored_prices": (schemas.STORED_PRICES, self.stored_prices),
            "filed_allocations": (schemas.FILED_ALLOCATIONS, self._filed_allocations()),
            "export_files": (schemas.UPLOADS, self.uploads()),
            "market_ticks": (schemas.TICKS, self.ticks),
            "tick_responses": (schemas.TICK_RESPONSES, self.responses()),
            "candle_lines": (schemas.CANDLE_LINES, self._candle_lines()),
            "candle_sources": (
                schemas.CANDLE_SOURCES,
                [{"asset": asset, "path": path} for asset, path in files.items()],
            ),
            "asset_pairs": (
                schemas.ASSET_PAIRS,
                [{"asset": asset, "pair": pair} for asset, pair in PAIRS.items()],
            ),
        }
        for name, (schema, rows) in tables.items():
            write_table(output_dir / f"{name}.parquet", schema, rows)
        return str(output_dir)
