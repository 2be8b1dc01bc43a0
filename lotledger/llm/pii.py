"""Detect and redact PII: regexes find candidate spans, validators check them, and context keywords adjust their scores.

Email and IPv4 addresses, card numbers and international phone numbers are distinctive enough to be reported regardless
of context. Other formats, such as nine digits with two dashes, are reported only if their score reaches a threshold.
"""

import datetime
import ipaddress
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from lotledger.llm.rows import unwrap_rows, wrap_rows
from lotledger.llm.texts import map_texts

SPAN_TYPE = (
    "struct<kind: string, start: bigint, end: bigint, score: double, always: boolean>"
)

# Context window size in characters on each side of a span, and the score adjustment for a keyword match within it.
CONTEXT_BEFORE, CONTEXT_AFTER = 40, 15
CONTEXT_EFFECT = 0.3

# Context keywords that raise the score for one PII kind or lower it for all, in English, German, French and Spanish.
EMAIL_WORDS = ("email", "e-mail", "mail", "contact", "kontakt", "courriel", "correo")
IP_WORDS = (
    "ip",
    "ipv4",
    "ipv6",
    "address",
    "adresse",
    "dirección",
    "host",
    "client",
    "login",
)
CARD_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "karte",
    "kreditkarte",
    "carte",
    "tarjeta",
)
PHONE_WORDS = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "handy",
    "téléphone",
    "teléfono",
    "móvil",
)
IBAN_WORDS = (
    "iban",
    "bank",
    "account",
    "transfer",
    "konto",
    "compte",
    "virement",
    "cuenta",
)
SSN_WORDS = ("ssn", "social security", "taxpayer")
BIRTH_WORDS = (
    "born",
    "birth",
    "birthday",
    "dob",
    "geboren",
    "geburtsdatum",
    "naissance",
    "nacimiento",
)
NEGATIVE_CONTEXT_WORDS = (
    "version",
    "build",
    "order",
    "invoice",
    "serial",
    "isbn",
    "sku",
    "tracking",
    "example",
    "sample",
)

# Country codes from the public IBAN registry, keyed by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
IBAN_LENGTHS = {
    country: length
    for length, countries in IBAN_COUNTRIES.items()
    for country in countries.split()
}


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if "0" <= char <= "9"]


def passes_luhn(digits: Sequence[int]) -> bool:
    """Return whether the digits pass the Luhn checksum used for payment card numbers."""
    return (
        sum(digits[-1::-2])
        + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """Return whether the IBAN has 15 to 34 characters, ignoring spaces, and passes the mod-97 checksum."""
    compact = iban.replace(" ", "")
    number = "".join(str(int(char, 36)) for char in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def _is_iban(text: str) -> bool:
    """Validate an IBAN's length and checksum.

    One in 97 random identifiers passes the checksum, so a candidate with an unregistered country code must also be
    uppercase and must not contain the IBAN prefix of a registered country.
    """
    if length := IBAN_LENGTHS.get(text[:2].upper()):
        return len(text.replace(" ", "")) == length and passes_mod_97(text)
    embedded_countries = IBAN_LENGTHS.keys() & regex.findall(
        " ([A-Z]{2})[0-9]{2}", text
    )
    return text.isupper() and not embedded_countries and passes_mod_97(text)


def _has_digit_count_between(fewest: int, most: int, text: str) -> bool:
    return fewest <= len(_extract_digits(text)) <= most


def _is_card(fewest_digits: int, text: str) -> bool:
    return _has_digit_count_between(fewest_digits, 19, text) and passes_luhn(
        _extract_digits(text)
    )


def _is_ipv4(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or "0") <= 255 for octet in octets)


def _is_ipv6(text: str) -> bool:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    # Matches with fewer than three groups are usually slices or scope operators in source code.
    return sum(map(bool, text.split(":"))) >= 3


def _is_ssn(text: str) -> bool:
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_date(text: str) -> bool:
    first, second, third = map(int, regex.split(r"[./-]", text))
    for year, month, day in (
        (first, second, third),
        (third, second, first),
        (third, first, second),
    ):
        try:
            if datetime.date(year, month, day).year >= 1900:
                return True
        except ValueError:
            continue
    return False


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one format of a PII `kind`.

    `pattern` is matched left to right, but only in texts that pass the cheap `hint` prefilter. Matches that fail
    `is_valid` are dropped. The rest get `score` as their base score and are reported if `always` is set or the adjusted
    score reaches the threshold.

    Matches do not overlap unless `may_run_on` is set, which marks a pattern that can over-match into the following
    text. An invalid match is then retried with trailing words removed one at a time before it is dropped.
    """

    kind: str
    pattern: str
    hint: str
    score: float
    context: Sequence[str]
    is_valid: Callable[[str], bool] = bool
    always: bool = False
    may_run_on: bool = False

    def confirmed(self, match: str) -> str:
        """Return the valid prefix of a match, or an empty string if there is none."""
        while match and not self.is_valid(match):
            match = match.rpartition(" ")[0] if self.may_run_on else ""
        return match


# (*SKIP) skips the whole run of characters after one failed attempt, which finds the same matches in linear time.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        hint="@",
        score=0.9,
        context=EMAIL_WORDS,
        always=True,
    ),
    Recognizer(
        "ip",
        r"[0-9]++(*SKIP)\.[0-9]+\.[0-9]+\.[0-9]+",
        hint=r"[0-9]\.[0-9]",
        is_valid=_is_ipv4,
        score=0.6,
        context=IP_WORDS,
        always=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])+",
        hint="[0-9][ 0-9-]{13}",
        is_valid=partial(_is_card, 14),
        score=0.7,
        context=CARD_WORDS,
        always=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        hint=r"\+[0-9]",
        is_valid=partial(_has_digit_count_between, 10, 15),
        score=0.7,
        context=PHONE_WORDS,
        always=True,
    ),
    Recognizer(
        "iban",
        r"\b[A-Za-z]{2}[0-9]{2}(?: ?[A-Za-z0-9]){11,30}\b",
        hint="[A-Za-z]{2}[0-9]{2}",
        is_valid=_is_iban,
        may_run_on=True,
        score=0.85,
        context=IBAN_WORDS,
    ),
    # The `always` patterns greedily consume an adjacent number and then fail validation. The next two stop before it.
    Recognizer(
        "card",
        r"(?<![\w-])(?:[0-9]{14,19}|(?<!(?<![\w-])[0-9]{4} )[0-9]{4}(?:[ -][0-9]{4}){3}(?! [0-9]{4}\b))(?![\w-])",
        hint="[0-9][ 0-9-]{13}",
        is_valid=partial(_is_card, 14),
        score=0.6,
        context=CARD_WORDS,
    ),
    Recognizer(
        "phone",
        r"(?<!\w)\+[0-9](?:[ ().-]{0,2}[0-9]){9,14}?(?=\.? [(0-9])",
        hint=r"\+[0-9]",
        score=0.6,
        context=PHONE_WORDS,
    ),
    # A short card number, or one followed by another group of digits, such as its expiry date.
    Recognizer(
        "card",
        r"\b(?:[2-6][0-9]{3}(?:[ .-]?[0-9]{4}){3}|4[0-9]{12})\b",
        hint="[0-9]{4}",
        is_valid=partial(_is_card, 13),
        score=0.4,
        context=CARD_WORDS,
    ),
    Recognizer(
        "ip",
        r"(?<![\w:])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        hint=":[0-9A-Fa-f]*:",
        is_valid=_is_ipv6,
        score=0.6,
        context=IP_WORDS,
    ),
    # A phone number without a country code.
    Recognizer(
        "phone",
        r"(?<![\w+.-])(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[ ./-]?[0-9]){5,10}(?![\w-])",
        hint="[0-9][ ./0-9-]{4}",
        is_valid=partial(_has_digit_count_between, 9, 12),
        score=0.3,
        context=PHONE_WORDS,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        hint="[0-9]-[0-9]{2}-[0-9]",
        is_valid=_is_ssn,
        score=0.4,
        context=SSN_WORDS,
    ),
    Recognizer(
        "birth_date",
        r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
        hint="[0-9][./-][0-9]+[./-][0-9]",
        is_valid=_is_date,
        score=0.25,
        context=BIRTH_WORDS,
    ),
)


class _Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float
    always: bool


def _build_keyword_matcher(keywords: Sequence[str]) -> Callable[[str], bool]:
    pattern = regex.compile(r"\b\L<words>\b", regex.IGNORECASE, words=keywords)
    return lambda text: pattern.search(text) is not None


class _PiiDetector:
    """Detect and redact PII in batches of text, using recognizers compiled once per task."""

    def __init__(self, recognizers: Sequence[Recognizer], min_score: float):
        self.recognizers = recognizers
        self.min_score = min_score
        self.patterns = [
            regex.compile(recognizer.pattern) for recognizer in recognizers
        ]
        self.speaks_for = [
            _build_keyword_matcher(recognizer.context) for recognizer in recognizers
        ]
        self.speaks_against = _build_keyword_matcher(NEGATIVE_CONTEXT_WORDS)
        self.kinds = list(dict.fromkeys(recognizer.kind for recognizer in recognizers))

    def proposals(self, recognizer_idx: int, text: str) -> Iterator[_Span]:
        recognizer = self.recognizers[recognizer_idx]
        for match in self.patterns[recognizer_idx].finditer(
            text, overlapped=recognizer.may_run_on
        ):
            if valid_prefix := recognizer.confirmed(match[0]):
                start = match.start()
                end = match.start() + len(valid_prefix)
                context = f"{text[max(start - CONTEXT_BEFORE, 0) : start]} {text[end : end + CONTEXT_AFTER]}"
                context_sign = self.speaks_for[recognizer_idx](
                    context
                ) - self.speaks_against(context)
                score = round(
                    min(
                        max(recognizer.score + CONTEXT_EFFECT * context_sign, 0.0), 1.0
                    ),
                    6,
                )
                if recognizer.always or score >= self.min_score:
                    yield _Span(recognizer.kind, start, end, score, recognizer.always)

    def settle(self, candidates: list[_Span], text_length: int) -> list[_Span]:
        """Resolve overlaps by keeping all `always` spans, then adding non-overlapping spans in descending score order.

        An IBAN's digits can also match as a card number, so only its first character is checked for overlap.
        """
        covered, spans = bytearray(text_length), []
        for span in sorted(candidates, key=lambda span: (not span.always, -span.score)):
            if (
                span.always
                or covered.find(
                    1, span.start, span.start + 1 if span.kind == "iban" else span.end
                )
                < 0
            ):
                covered[span.start : span.end] = b"\1" * (span.end - span.start)
                spans.append(span)
        return sorted(spans, key=lambda span: (span.start, self.kinds.index(span.kind)))

    def __call__(self, texts: pa.Array) -> pa.Array:
        candidates_by_row: dict[int, list[_Span]] = {}
        for recognizer_idx, recognizer in enumerate(self.recognizers):
            for row_idx in pc.indices_nonzero(
                pc.match_substring_regex(texts, recognizer.hint)
            ).to_pylist():
                candidates_by_row.setdefault(row_idx, []).extend(
                    self.proposals(recognizer_idx, texts[row_idx].as_py())
                )
        results: list[tuple] = [([], None)] * len(texts)
        for row_idx, candidates in candidates_by_row.items():
            if candidates:
                text = texts[row_idx].as_py()
                spans = self.settle(candidates, len(text))
                results[row_idx] = (spans, _redact(text, spans))
        fields = zip(
            _Span._fields,
            (pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.bool_()),
        )
        return pa.array(
            results,
            pa.struct({"spans": pa.list_(pa.struct(fields)), "redacted": pa.string()}),
        )


def _redact(text: str, spans: Sequence[_Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Return the documents with PII `spans` and a `redacted_text` that replaces each span with its kind in brackets.

    Each span has a `kind`, `start` and exclusive `end` offsets in code points, a `score`, and an `always` flag marking
    it as reported regardless of score. Spans are sorted by start, then by kind in recognizer order. Overlapping spans
    are redacted together and labelled with the first span's kind.

    Runs in a single pass with no shuffle, in time linear in the text length, so duplicate rows and long texts need no
    special handling. Null or empty text has no spans and is returned unchanged. Invalid UTF-8 bytes are treated as
    U+FFFD. Empty input returns no rows.
    """
    detector_factory = partial(_PiiDetector, recognizers, min_score)
    detection_col = map_texts(
        detector_factory, f"spans array<{SPAN_TYPE}>, redacted string", "row.text"
    )
    wrapped_df = wrap_rows(docs, ["text"]).withColumn("found", detection_col)
    return unwrap_rows(
        wrapped_df,
        spans="found.spans",
        redacted_text="coalesce(found.redacted, row.text)",
    )
