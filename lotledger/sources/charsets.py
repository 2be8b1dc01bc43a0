"""Decode text line by line in SQL, so that an invalid byte affects only its own line."""

import codecs
from collections.abc import Iterable
from dataclasses import dataclass

from lotledger.errors import InputError
from lotledger.functions.columns import case_when, literal

_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"
_LATIN1_CHARS = bytes(range(256)).decode("latin-1")
_ASCII_SIZE = 128


@dataclass(frozen=True)
class Charset:
    """UTF-8, or a single-byte ASCII superset whose `upper_half` holds the characters for bytes 128-255."""

    upper_half: str | None = None

    @classmethod
    def named(cls, name: str) -> "Charset":
        """The character set of a name such as UTF-8, windows-1252, ISO-8859-15 or KOI8-R. Others are refused."""
        try:
            codec = codecs.lookup(name)
            if codec.name in ("utf-8", "utf-8-sig"):
                return cls()
            b"a".decode(name, "replace")
            characters = [
                codec.incrementaldecoder("replace").decode(bytes([byte]))
                for byte in range(len(_LATIN1_CHARS))
            ]
        except (LookupError, ValueError):
            characters = []
        if characters[:_ASCII_SIZE] != list(_LATIN1_CHARS[:_ASCII_SIZE]) or set(
            map(len, characters)
        ) != {1}:
            raise InputError(
                f"unsupported character set: {name} (use UTF-8, or one that extends ASCII in one byte)"
            )
        return cls("".join(characters[_ASCII_SIZE:]))

    def text(self, raw: str) -> str:
        """Return SQL that decodes a binary value, replacing undecodable bytes with U+FFFD."""
        if self.upper_half is None:
            return f"make_valid_utf8(string({raw}))"
        latin1_sql = f"decode({raw}, 'ISO-8859-1')"
        translated_sql = f"translate({latin1_sql}, {literal(_LATIN1_CHARS[_ASCII_SIZE:])}, {literal(self.upper_half)})"
        return f"if(octet_length({latin1_sql}) = length({raw}), string({raw}), {translated_sql})"

    def is_valid(self, raw: str, text: str) -> str:
        """Return a SQL predicate that is true if the binary value `raw` decoded to `text` without errors."""
        if self.upper_half is None:
            return f"is_valid_utf8(string({raw}))"
        return f"NOT contains({text}, {literal(_REPLACEMENT_CHAR)})"


class CharsetDecoder:
    """Decodes each row according to its `charset` column, which must be UTF-8 or one of `names`."""

    def __init__(self, names: Iterable[str]):
        self._charsets = {
            name: Charset.named(name) for name in sorted({"UTF-8", *names})
        }

    def text(self, raw: str) -> str:
        """Return SQL that applies `Charset.text` for each row's charset."""
        return case_when(
            "charset",
            {name: charset.text(raw) for name, charset in self._charsets.items()},
        )

    def is_valid(self, raw: str, text: str) -> str:
        """Return SQL that applies `Charset.is_valid` for each row's charset."""
        return case_when(
            "charset",
            {
                name: charset.is_valid(raw, text)
                for name, charset in self._charsets.items()
            },
        )
