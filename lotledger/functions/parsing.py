"""Strict text parsers. Each returns null if the text is malformed or does not fit its type without rounding."""

import re
from dataclasses import dataclass

from lotledger.errors import InputError
from lotledger.functions.columns import case_when, literal
from lotledger.schemas import TIME

_TIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
# Scientific notation. Captures the sign, integer part, fraction and exponent.
_SCIENTIFIC = r"(-?)(\d+)(?:\.(\d+))?[eE]([-+]?\d+)"


def matches(text: str, pattern: str) -> str:
    """Check whether the entire text matches a regular expression."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored)})"


def _precision_and_scale(data_type: str) -> tuple[int, ...]:
    return tuple(map(int, re.fullmatch(r"decimal\((\d+),(\d+)\)", data_type).groups()))


def pattern_for_type(data_type: str) -> str:
    """Return the regular expression that matches values of a data type."""
    if data_type == TIME:
        return _TIME_PATTERN
    if data_type == "bigint":
        return r"-?\d+"
    precision, scale = _precision_and_scale(data_type)
    return rf"-?0*\d{{1,{precision - scale}}}(\.\d{{1,{scale}}}0*)?"


def parse(text: str, data_type: str, pattern: str | None = None) -> str:
    """Parse a string, a bigint, a plain decimal or a `yyyy-MM-dd HH:mm:ss[.ffffff]` timestamp.

    `pattern` restricts the accepted format, replacing the default pattern for the type.
    """
    if data_type == "string":
        return text
    return f"if({matches(text, pattern or pattern_for_type(data_type))}, try_cast({text} AS {data_type}), NULL)"


def parse_scientific(text: str, data_type: str) -> str:
    """Parse scientific notation of any length, such as 2.5e-05, if the value fits the decimal type without rounding."""
    precision, scale = _precision_and_scale(data_type)
    sign, integer_part, fraction, exponent = (
        f"regexp_extract({text}, {literal(_SCIENTIFIC)}, {n})" for n in range(1, 5)
    )
    digits = f"trim(TRAILING '0' FROM {integer_part} || {fraction})"
    significand = f"trim(LEADING '0' FROM {digits})"
    power = f"(bigint(try_cast({exponent} AS int)) + length({integer_part}) - length({digits}))"
    return f"""
        CASE WHEN NOT {matches(text, _SCIENTIFIC)} THEN NULL
             WHEN {digits} = '' THEN cast(0 AS {data_type})
             WHEN {power} >= -{scale} AND {power} + length({significand}) <= {precision - scale}
             THEN try_cast({sign} || {significand} || 'e' || {power} AS {data_type})
        END"""


@dataclass(frozen=True)
class Dialect:
    """CSV format options. Quotes in a quoted field are escaped by doubling, and `null` is treated as an empty field.

    `decimal_mark` applies to numbers and fractional seconds. `exponents` allows scientific notation such as 1e-05, and
    `float_integers` allows integers formatted as floats, such as 3.0.
    """

    delimiter: str = ","
    quote: str = '"'
    null: str = ""
    decimal_mark: str = "."
    exponents: bool = False
    float_integers: bool = False

    def __post_init__(self):
        if (
            len(self.delimiter) != 1
            or len(self.quote) != 1
            or self.delimiter == self.quote
        ):
            raise InputError(
                "the delimiter and the quote must be two different single characters"
            )
        if self.decimal_mark not in (".", ","):
            raise InputError(
                f"the decimal mark must be a point or a comma, not {self.decimal_mark!r}"
            )

    def pointed(self, text: str) -> str:
        """Normalize a number's or timestamp's decimal mark to a point. With decimal commas, a point is invalid."""
        if self.decimal_mark == ".":
            return text
        return f"replace(replace({text}, '.', '_'), ',', '.')"

    def value(self, text: str, data_type: str) -> str:
        """Parse a field already processed by `unquoted` and, for non-string types, by `pointed`."""
        if self.exponents and data_type.startswith("decimal"):
            return f"coalesce({parse(text, data_type)}, {parse_scientific(text, data_type)})"
        if self.float_integers and data_type == "bigint":
            decimal_value = self.value(text, "decimal(20,1)")
            return f"if({decimal_value} % 1 = 0, try_cast({decimal_value} AS bigint), NULL)"
        return parse(text, data_type)

    def fields(self, line: str) -> str:
        """Split a line into fields, preserving quotes. Return null if a quoted field is not closed properly."""
        delimiter, quote = (
            rf"\x{{{ord(character):x}}}" for character in (self.delimiter, self.quote)
        )
        field = f"{quote}[^{quote}]*+(?:{quote}{quote}[^{quote}]*+)*+{quote}|(?!{quote})[^{delimiter}]*+"
        well_formed = matches(line, f"(?:{field})(?:{delimiter}(?:{field}))*+")
        terminated_line = f"concat({line}, {literal(self.delimiter)})"
        return f"if({well_formed}, regexp_extract_all({terminated_line}, {literal(f'({field}){delimiter}')}, 1), NULL)"

    def unquoted(self, field: str) -> str:
        """Strip the enclosing quotes from one of the `fields` and unescape doubled quotes."""
        quote = literal(self.quote)
        content = f"substr({field}, 2, length({field}) - 2)"
        return f"if(startswith({field}, {quote}), replace({content}, {literal(self.quote * 2)}, {quote}), {field})"


@dataclass(frozen=True)
class PerRowDialects(Dialect):
    """Parses each row using its `delimiter` and `decimal_mark` columns, which must match a dialect in `choices`."""

    choices: frozenset[Dialect] = frozenset()

    def fields(self, line: str) -> str:
        return case_when(
            "delimiter",
            {
                dialect.delimiter: dialect.fields(line)
                for dialect in self.choices or [Dialect()]
            },
        )

    def pointed(self, text: str) -> str:
        return case_when(
            "decimal_mark",
            {
                dialect.decimal_mark: dialect.pointed(text)
                for dialect in self.choices or [Dialect()]
            },
        )
