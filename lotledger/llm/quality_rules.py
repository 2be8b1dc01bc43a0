"""Quality rules based on repetition within a document and boilerplate lines shared across a host.

A page that is mostly boilerplate has little training value. Frequent lines are removed, and the page is rejected if too
little content remains.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from lotledger.functions.columns import derive
from lotledger.llm.host_lines import remove_frequent_lines
from lotledger.llm.rows import unwrap_rows, with_text
from lotledger.llm.texts import (
    as_bytes,
    map_texts,
    dictionary_encode_words,
    segment_sums,
    word_count,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 5
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Odd multiplier: the 64-bit golden ratio constant.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for `evaluate_quality`. A value exactly at a threshold passes.

    A document fails the base rules if it has fewer than `min_words` words, or more than `max_repeat_percent` of them
    are in repeated windows. A line is removed if it appears in more than `max_documents` documents of its `host`, a SQL
    expression. For smaller hosts the threshold is `max_host_percent` of the host's documents, with a floor of
    `harmless_documents`. A document is flagged as `depleted` if line removal leaves fewer than `min_words` words or
    less than `min_left_percent` of its words. Documents in which frequent lines make up at least `near_copy_percent`
    are treated as near duplicates and counted once.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_documents: int = 10_000
    max_host_percent: float = 3
    harmless_documents: int = 4
    min_left_percent: int = 30
    host: str = "source"
    near_copy_percent: int | None = 80


def _normalized(line: str) -> str:
    """Lowercase and strip digits, punctuation and whitespace in SQL, so templates match across dates and counters."""
    return rf"lower(regexp_replace({line}, r'[\s\p{{Z}}\p{{P}}\p{{N}}]+', ''))"


def _duplicate_mask(equals_next: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the indices of all duplicated items, given which adjacent items are equal when sorted by `order`."""
    return (
        order[np.append(equals_next, False) | np.insert(equals_next, 0, False)]
        if len(order)
        else order
    )


def _in_repeated_windows(word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a window that occurs more than once in the same document."""
    covered = np.zeros(len(word_ids), bool)
    if len(word_ids) < WINDOW_WORDS:
        return covered
    doc_indices = np.repeat(
        np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(offsets)
    )
    windows = sliding_window_view(word_ids.astype(np.uint64), WINDOW_WORDS)
    hashes = doc_indices[: len(windows)].copy()
    for column in windows.T:
        hashes *= np.uint64(_HASH_MULTIPLIER)
        hashes += column
    order = np.argsort(hashes)
    candidates = _duplicate_mask(np.diff(hashes[order]) == 0, order)
    candidates = candidates[
        doc_indices[candidates] == doc_indices[candidates + WINDOW_WORDS - 1]
    ]
    # Hashes can collide, so verify the candidates by comparing their words.
    keys = np.column_stack([windows[candidates], doc_indices[candidates]])
    order = np.lexsort(keys.T)
    repeated = candidates[
        _duplicate_mask(~np.diff(keys[order], axis=0).any(axis=1), order)
    ]
    for position in range(WINDOW_WORDS):
        covered[repeated + position] = True
    return covered


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _compute_metrics(texts: pa.Array) -> pa.StructArray:
    vocabulary, word_ids, offsets = dictionary_encode_words(texts)
    columns = [
        np.diff(offsets),
        segment_sums(pc.utf8_length(vocabulary).to_numpy()[word_ids], offsets),
        segment_sums(
            pc.count_substring_regex(vocabulary, SYMBOL_PATTERN).to_numpy()[word_ids],
            offsets,
        ),
        [_count_duplicate_lines(text) for text in as_bytes(texts)],
        segment_sums(_in_repeated_windows(word_ids, offsets), offsets),
    ]
    return pa.StructArray.from_arrays(
        [pa.array(column, pa.int64()) for column in columns], METRIC_COLUMNS
    )


def _with_quality_flags(docs: DataFrame, rules: QualityRules) -> DataFrame:
    exceeds_share = f"n_pages > {rules.harmless_documents} AND 100 * n_pages > {rules.max_host_percent} * host_pages"
    is_frequent = f"n_pages > {rules.max_documents} OR {exceeds_share}"
    cleaned = remove_frequent_lines(
        docs, rules.host, _normalized, is_frequent, rules.near_copy_percent
    )
    metrics = map_texts(
        lambda: _compute_metrics,
        ", ".join(f"{name} bigint" for name in METRIC_COLUMNS),
        "row.text",
    )
    remaining = "(n_words - n_removed_words)"
    return derive(
        cleaned.withColumn("measures", metrics).select("*", "measures.*"),
        base_failed=f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words",
        n_removed_lines="cast(size(cut_lines) AS bigint)",
        n_removed_words=word_count("array_join(cut_lines, ' ')"),
        little_left=f"{remaining} < {rules.min_words} OR 100 * {remaining} < {rules.min_left_percent} * n_words",
        depleted="n_removed_words > 0 AND little_left",
        kept="NOT (base_failed OR depleted)",
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics, quality flags and `clean_text` (the text without frequent lines) to each document.

    Metrics are computed on the full original text: `n_words`; `word_chars`, the number of code points in words;
    `n_symbols`; `n_dup_lines`, the number of non-blank lines that duplicate an earlier line; and `n_repeat_words`, the
    number of words in repeated five-word windows. A document is `kept` unless it is `base_failed` or `depleted` by line
    removal. `n_removed_lines` and `n_removed_words` report how much was removed.

    Identical texts within a host are counted once, so exact duplicates do not inflate line frequencies, and duplicate
    rows get the same result. Null hosts are grouped together. A null or empty text has no words and fails. There is no
    limit on text length, ids may be null, and empty input returns no rows.
    """
    result_columns = (
        "base_failed",
        "kept",
        "depleted",
        "n_removed_lines",
        "n_removed_words",
    )
    return unwrap_rows(
        _with_quality_flags(docs, rules),
        *METRIC_COLUMNS,
        *result_columns,
        clean_text="kept_text",
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass `evaluate_quality`, with their original columns and frequent lines removed."""
    return with_text(_with_quality_flags(docs, rules).where("kept"), "kept_text")
