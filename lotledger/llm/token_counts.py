"""Token counts per field or section of a document.

Tokens can merge across section boundaries, so encoding each section separately would count tokens the model never
sees. Instead, each document is encoded once and the tokens' character spans are range-joined to the section spans.
"""

import base64
from collections.abc import Iterator
from enum import Enum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from lotledger.llm.rows import unwrap_rows, wrap_rows
from lotledger.llm.texts import lengths_to_offsets, segment_sums, iter_text_slices
from lotledger.llm.vocabularies import read_vocabulary

RANKS_FILE = "byte_bpe_50k.tiktoken"
# Standard byte-level BPE pre-tokenization, except that long whitespace runs match in chunks to avoid a stack overflow.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{64}(?=\s\s))*\s+(?!\S)|\s+"""
LINES = r"split(text, '\n')"

_SECTION_FIELDS = ("start", "end", "n_tokens", "n_crossing")
_SECTION_SCHEMA = ", ".join(f"{name}: bigint" for name in _SECTION_FIELDS)


class BoundaryPolicy(Enum):
    """Policy for assigning a token that overlaps multiple sections."""

    FIRST = "the first"
    LAST = "the last"
    LARGEST = "the one with most of its characters, and of two such the earlier"


class _SpanEncoder:
    """A byte-level BPE encoder that returns the character span of each token."""

    def __init__(self, ranks_data: bytes, pattern: str):
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, ranks_data.splitlines())
        }
        self.encoding = tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        continuation_bytes = bytes(range(0x80, 0xC0))
        self.begun, self.touched = np.zeros((2, max(ranks.values()) + 1), np.int32)
        self.begun[list(ranks.values())] = [
            len(token.translate(None, continuation_bytes)) for token in ranks
        ]
        self.touched[list(ranks.values())] = [
            1 + len(token[1:].translate(None, continuation_bytes)) for token in ranks
        ]

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token start and end offsets, in code points across the concatenated texts.

        A token that contains only part of a character spans that whole character.
        """
        ids = np.concatenate(
            [
                self.encoding.encode_to_numpy(text, disallowed_special=())
                for text in texts.to_pylist()
            ]
        )
        ends = np.cumsum(self.begun[ids], dtype=np.int64)
        return ends - self.touched[ids], ends


def _assign_tokens_to_sections(
    starts: np.ndarray, ends: np.ndarray, boundaries: np.ndarray, rule: BoundaryPolicy
) -> tuple[np.ndarray, ...]:
    """Assign each token span to a section and return the total and boundary-crossing token counts per section."""
    assignments = np.searchsorted(boundaries, starts, "right") - 1
    crossing = np.flatnonzero(ends > boundaries[assignments + 1])
    candidate_counts = (
        np.searchsorted(boundaries, ends[crossing], "left") - assignments[crossing]
    )
    offsets = lengths_to_offsets(candidate_counts)[:-1]
    tokens = np.repeat(crossing, candidate_counts)
    sections = (
        assignments[tokens]
        + np.arange(len(tokens))
        - np.repeat(offsets, candidate_counts)
    )
    overlap = np.minimum(ends[tokens], boundaries[sections + 1]) - np.maximum(
        starts[tokens], boundaries[sections]
    )
    sort_key = {
        BoundaryPolicy.FIRST: sections,
        BoundaryPolicy.LAST: -sections,
        BoundaryPolicy.LARGEST: -overlap,
    }[rule]
    assignments[crossing] = sections[np.lexsort((sections, sort_key, tokens))[offsets]]
    return tuple(
        np.bincount(section_ids, minlength=len(boundaries) - 1)
        for section_ids in (assignments, assignments[crossing])
    )


def _count_section_tokens(
    encoder: _SpanEncoder,
    parts: pa.ListArray,
    texts: pa.Array,
    separator_length: int,
    rule: BoundaryPolicy,
) -> pa.StructArray:
    section_counts = parts.value_lengths().to_numpy()
    offsets = lengths_to_offsets(section_counts)
    lengths = pc.utf8_length(parts.flatten()).to_numpy() + separator_length
    lengths[offsets[1:][section_counts > 0] - 1] -= separator_length
    boundaries = lengths_to_offsets(lengths)
    n_tokens, n_crossing = _assign_tokens_to_sections(
        *encoder.spans(texts), boundaries, rule
    )
    starts = boundaries[:-1] - np.repeat(boundaries[offsets[:-1]], section_counts)
    sections = pa.StructArray.from_arrays(
        [starts, starts + lengths, n_tokens, n_crossing], _SECTION_FIELDS
    )
    totals = [
        segment_sums(n_tokens, offsets),
        segment_sums(n_crossing, offsets),
        pa.ListArray.from_arrays(offsets, sections),
    ]
    return pa.StructArray.from_arrays(totals, ["n_tokens", "n_crossing", "sections"])


def count_tokens(
    docs_df: DataFrame,
    parts_expr: str = LINES,
    separator: str = "\n",
    rule: BoundaryPolicy = BoundaryPolicy.LARGEST,
    ranks_file: str = RANKS_FILE,
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Add `n_tokens`, `n_crossing` (tokens that overlap multiple sections) and `sections` to each document.

    `parts_expr` is a SQL expression for an array of strings, such as `array(title, body)`. The parts are joined with
    `separator` to form the text, and each part plus its trailing separator is a section. Each section has a `start` and
    an exclusive `end` in code points, and `n_tokens` and `n_crossing` counts. `rule` assigns every token to exactly one
    section, so section counts always sum to the document totals.

    Null parts are treated as empty, and empty sections have no tokens. A null text has no sections and no tokens. There
    is no length limit, special tokens are encoded as ordinary text, and invalid UTF-8 is replaced by U+FFFD. Duplicate
    rows are counted separately, and empty input returns no rows. Spans are joined within the encoding task, so there is
    no shuffle.
    """
    ranks_data = read_vocabulary(ranks_file)

    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = None
        for batch in batches:
            encoder = encoder or _SpanEncoder(ranks_data, pattern)
            for row_slice, texts in iter_text_slices(
                pc.binary_join(batch.cast(pa.list_(pa.string())), separator)
            ):
                yield _count_section_tokens(
                    encoder, batch[row_slice], texts, len(separator), rule
                )

    count_udf = arrow_udf(
        count_batch_tokens,
        f"n_tokens bigint, n_crossing bigint, sections array<struct<{_SECTION_SCHEMA}>>",
    )
    clean_parts_expr = f"transform(coalesce({parts_expr}, array()), part -> coalesce(make_valid_utf8(part), ''))"
    wrapped_df = wrap_rows(docs_df, [], parts=clean_parts_expr)
    totals_df = wrapped_df.select(
        "row", count_udf.asNondeterministic()("parts").alias("totals")
    ).select("row", "totals.*")
    return unwrap_rows(totals_df, "n_tokens", "n_crossing", "sections")
