"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re
import string

import pyarrow.parquet as pq

from lotledger.llm import queries
from lotledger.llm.pii import IBAN_LENGTHS, find_personal_data
from tests.llm.corpus import (
    make_docs_df,
    make_edge_case_table,
    get_physical_plan,
    prose,
    collect_records,
    saved,
    table,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(pii_type: str, match: str) -> bool:
    digits = re.findall("[0-9]", match)
    if pii_type == "card":
        luhn_digits = "".join(
            str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
        )
        return 14 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    if pii_type == "ip":
        return max(map(int, match.split("."))) <= 255
    return pii_type == "email" or 10 <= len(digits) <= 15


def reference_spans(text: str) -> list[str]:
    matches = [
        (pii_type, match)
        for pii_type, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    valid_matches = sorted(
        (pair for pair in matches if is_valid(pair[0], pair[1][0])),
        key=lambda pair: pair[1].start(),
    )
    return [
        f"{pii_type}:{match.start()}:{match.end()}" for pii_type, match in valid_matches
    ]


def test_query_matches_reference_patterns(spark, sample_tables, tmp_path):
    fragments = [
        *"@._-+ ()a1é\n\U0001f600٣",
        *"b.c|@x.y|0255|256|.1.2|4111111111111111|+49 30|5550100".split("|"),
    ]
    fuzz_texts = [
        "".join(random.Random(seed).choices(fragments, k=40)) for seed in range(3000)
    ]
    for data_dir in (
        sample_tables,
        saved(
            tmp_path,
            documents=table([*make_edge_case_table()["text"].to_pylist(), *fuzz_texts]),
        ),
    ):
        texts = (
            pq.read_table(f"{data_dir}/documents.parquet")
            .sort_by("doc_id")["text"]
            .to_pylist()
        )
        for row, text in zip(
            collect_records(queries.personal_data(spark, data_dir)), texts, strict=True
        ):
            spans = reference_spans(text or "")
            assert (
                row["base_sha256"]
                == hashlib.sha256(",".join(spans).encode()).hexdigest()
            )
            assert all(
                row[f"n_{pii_type}"] == sum(span.startswith(pii_type) for span in spans)
                for pii_type in REFERENCE_PATTERNS
            )
            assert [span for span in row["spans"].split(",") if span in spans] == spans


def test_redaction_depends_on_checksums_and_context(spark):
    redactions = {
        "\U0001f600 a.b@mail.example, 192.0.2.1": "\U0001f600 [EMAIL], [IP]",
        "to GB82 WEST 1234 5698 7654 32 EUR": "to [IBAN] EUR",
        "card 4111 1111 1111 1111 1230": "card [CARD] 1230",
        "call (202) 555-0143": "call [PHONE]",
        "SSN: 123-45-6789": "SSN: [SSN]",
        "geboren am 29.02.1980": "geboren am [BIRTH_DATE]",
        "from 2001:db8::7334 today": "from [IP] today",
        "+12025550143@fax.example": "[EMAIL]",
    }
    unchanged = [
        "to GB83 WEST 1234 5698 7654 32 EUR",
        "card 4111 1111 1111 1112",
        "lot 4111 1111 1111 1111 1230",
        "it was (202) 555-0143",
        "call about order 202 555 0143",
        "part 123-45-6789, or SSN 000-45-6789".replace(", or", " " * 50),
        "born 30.02.1980 at 12:30:45 in a[1::2]",
        "1.2.3.256",
    ]
    rows = collect_records(
        find_personal_data(make_docs_df(spark, [*redactions, *unchanged]))
    )
    assert [row["redacted_text"] for row in rows] == [*redactions.values(), *unchanged]


def test_detects_adjacent_numbers_separately(spark):
    expected = {
        "+1 (202) 555-0143 192.0.2.100": "[PHONE] [IP]",
        "+33 1 99 00 12 34. 4111111111111111": "[PHONE]. [CARD]",
        "+1 202-555-0143 4111 1111 1111 1111": "[PHONE] [CARD]",
        "192.0.2.1 4111-1111-1111-1111": "[IP] [CARD]",
        "4111111111111111 4111111111111112 5555555555554444": "[CARD] 4111111111111112 [CARD]",
        "serial 4111111111111111 2024": "serial 4111111111111111 2024",
        "2024 4111 1111 1111 1111": "2024 4111 1111 1111 1111",
    }
    assert [
        row["redacted_text"]
        for row in collect_records(find_personal_data(make_docs_df(spark, [*expected])))
    ] == [*expected.values()]


def test_detects_valid_ibans_regardless_of_format_and_surrounding_text(spark):
    rng, cases = random.Random(0), {}
    for country, length in {**IBAN_LENGTHS, "ZZ": 26}.items():
        account = "".join(
            rng.choices(string.digits + string.ascii_uppercase, k=length - 4)
        )
        remainder = (
            int(
                "".join(
                    str(int(character, 36)) for character in f"{account}{country}00"
                )
            )
            % 97
        )
        compact_iban = f"{country}{98 - remainder:02}{account}"
        variants = [compact_iban, " ".join(re.findall(".{1,4}", compact_iban))]
        variants += [variant.lower() for variant in variants if country != "ZZ"]
        for template in (
            "{0}",
            "({0}).",
            "{0} 100 EUR",
            "{0} with fees",
            "AB12 {0} {0}",
        ):
            cases |= {
                template.format(variant): template.format("[IBAN]")
                for variant in variants
            }
        invalid_iban = f"{country}{(99 - remainder) % 97:02}{account}"
        cases[invalid_iban] = invalid_iban
    # The account digits also match as a card number; the rest of the IBAN must still be redacted.
    cases["GB12 WEST 4111 1111 1111 14"] = "[IBAN]"
    cases["IBAN ES91 2100 0418 4502 0005 1332 100 EUR"] = "IBAN [IBAN] 100 EUR"
    assert [
        row["redacted_text"]
        for row in collect_records(find_personal_data(make_docs_df(spark, [*cases])))
    ] == [*cases.values()]


def test_context_adjusts_score_without_suppressing_span(spark):
    texts = [
        "192.0.2.1",
        "client 192.0.2.1",
        "version 192.0.2.1",
        f"client {prose(0)} 192.0.2.1",
    ]
    rows = collect_records(find_personal_data(make_docs_df(spark, texts)))
    assert [row["spans"][0]["score"] for row in rows] == [0.6, 0.9, 0.3, 0.6]


def test_detects_pii_after_very_long_runs(spark):
    texts = [
        f"{fragment * 400_000}; 1.1 +1 a@b.example"
        for fragment in ("a", "1", "1.", "1 ", "a@", "+1(", "a:")
    ]
    assert all(
        row["redacted_text"].endswith("[EMAIL]")
        for row in collect_records(find_personal_data(make_docs_df(spark, texts)))
    )


def test_edge_case_rows_pass_through_without_shuffle(odd_docs, no_docs):
    rows = collect_records(find_personal_data(odd_docs))
    assert [(row["spans"], row["redacted_text"], row["found"]) for row in rows] == [
        ([], row["text"], "own found") for row in collect_records(odd_docs)
    ]
    assert (
        "Exchange" not in get_physical_plan(find_personal_data(odd_docs))
        and collect_records(find_personal_data(no_docs)) == []
    )
