"""Removing passages that an earlier document already holds, found by recompression.

1. Each round is a Spark job that compresses every document by some levels and then looks up, across the corpus, which
   documents share each name. Only shared symbols go on to the next round, where they merge into higher ones.
2. A high symbol that an earlier document has too proves every window inside it to be a repeat, with one row.
3. The first round also looks up each window's anchor, an interior symbol that all equal windows have. A window whose
   anchor no other document has is no repeat.
4. What remains, mostly the ends of repeats, is verified window by window.

Passages are held equal if a 64-bit name and an independent 64-bit checksum agree. A task settles among its own
documents first and asks only on behalf of the earliest, so a passage that very many share is no hot key.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from lotledger.distributed.joins import lookup_join
from lotledger.errors import InputError
from lotledger.functions.columns import derive, named, union_by_name
from lotledger.llm.arrays import (
    range_coverage_mask,
    hash_columns,
    run_start_mask,
    run_starts_and_lengths,
)
from lotledger.llm.recompression import Symbols, find_window_anchors, compress
from lotledger.llm.rows import settle
from lotledger.llm.texts import (
    as_bytes,
    byte_view,
    from_byte_view,
    dictionary_encode_words,
    lengths_to_offsets,
    segment_sums,
    iter_text_slices,
)
from lotledger.schemas import require_columns

# `variant` distinguishes rows with the same id.
_ROW_KEY = ("doc_id", "variant")

# A candidate holds the hash of `size` words from `start`. For an anchor, `size` counts the windows it covers instead.
_CANDIDATE_SCHEMA = pa.schema(
    dict.fromkeys([*_ROW_KEY, "name", "checksum"], pa.int64())
    | dict.fromkeys(["start", "size"], pa.int32())
    | dict.fromkeys(["kind", "standing"], pa.int8())
)
# Values of `kind`: a window's anchor, a symbol from a round's top level, or any other passage.
_ANCHOR, _TOP, _PASSAGE = range(3)
# Values of `standing`, local to a task: in no other document, also in later ones only, or also in an earlier one.
_ALONE, _EARLIEST, _LATER = range(3)

_CANDIDATES_PER_CHUNK = 500_000
# Small enough for a slice's working arrays to fit in the CPU cache.
_SLICE_BYTES = 1 << 18
_RESULT_SCHEMA = """doc_id long, n_words long, n_removed long, removed array<struct<start: long, stop: long>>,
    kept_text string"""


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Settings for substring deduplication.

    `window` is the minimum duplicate length in words. `levels` is the number of compression levels per round and
    affects only performance: 12 levels shorten a text about 30-fold.
    """

    window: int = 13
    levels: int = 12

    def __post_init__(self):
        if min(self.window, self.levels) < 1:
            raise InputError(
                "a window needs at least one word, and a round at least one level"
            )


@dataclass(frozen=True)
class _Sequences:
    """Symbol sequences with source positions: sequence i starts at word `starts[i]` of row `owners[i]` in `rows`."""

    symbols: Symbols
    rows: pa.RecordBatch
    owners: np.ndarray
    starts: np.ndarray

    def offers(
        self,
        kind: int,
        hashes: np.ndarray,
        checksums: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> pa.Table:
        """Build candidates for ranges given as word offsets into the concatenated sequences."""
        sequence_offsets = self.symbols.edges[:-1][self.symbols.opens]
        sequence_ids = np.searchsorted(sequence_offsets, starts, "right") - 1
        key_columns = (
            self.rows[column].to_numpy()[self.owners[sequence_ids]]
            for column in _ROW_KEY
        )
        span_columns = (
            self.starts[sequence_ids] + starts - sequence_offsets[sequence_ids],
            stops - starts,
        )
        labels = (np.full(len(starts), label, np.int8) for label in (kind, _ALONE))
        return pa.table(
            [
                *key_columns,
                hashes.view(np.int64),
                checksums.view(np.int64),
                *span_columns,
                *labels,
            ],
            _CANDIDATE_SCHEMA,
        )

    def joined_offers(
        self,
        kind: int,
        hashes: np.ndarray,
        checksums: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        gap: int = 0,
    ) -> pa.Table:
        """Like `offers`, but merge identical candidates at most `gap` words apart, which collapses periodic text."""
        order = np.argsort(hashes, kind="stable")
        hashes = hashes[order]
        checksums = checksums[order]
        starts = starts[order]
        stops = stops[order]
        is_run_start = run_start_mask(
            hashes, checksums, np.cumsum(self.symbols.opens)[starts]
        )
        is_run_start[1:] |= starts[1:] > stops[:-1] + gap
        run_starts, run_lengths = run_starts_and_lengths(is_run_start)
        # Candidates compress better in text order.
        order = np.argsort(starts[run_starts])
        run_starts, run_ends = run_starts[order], (run_starts + run_lengths - 1)[order]
        return self.offers(
            kind,
            hashes[run_starts],
            checksums[run_starts],
            starts[run_starts],
            stops[run_ends],
        )

    def symbol_offers(self, kind: int, level: Symbols, indices: np.ndarray) -> pa.Table:
        """Build candidates for the symbols at `indices` in a higher compression level."""
        checksums = level.sums[indices + 1] - level.sums[indices]
        return self.offers(
            kind,
            level.names[indices],
            checksums,
            level.edges[indices],
            level.edges[indices + 1],
        )

    def window_starts(self, window: int) -> np.ndarray:
        """Return a mask of the word positions where a full window starts."""
        lengths = run_starts_and_lengths(self.symbols.opens)[1]
        return (
            np.repeat(np.cumsum(lengths), lengths) - self.symbols.edges[:-1] >= window
        )


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.cumsum(np.append(np.uint64(0), values))


def _tokenize_words(
    batch: pa.RecordBatch, texts: pa.Array
) -> tuple[_Sequences, np.ndarray, np.ndarray]:
    """Tokenize texts, returning the word symbols, the word offset of each text and the byte offset of each word."""
    vocabulary, word_ids, offsets = dictionary_encode_words(texts)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(vocabulary)), np.uint64, len(vocabulary)
    )
    row_indices = np.flatnonzero(np.diff(offsets))
    is_start = np.zeros(len(word_ids), bool)
    is_start[offsets[row_indices]] = True
    words = Symbols(
        hashes[word_ids],
        is_start,
        np.arange(len(is_start) + 1),
        _prefix_sums(hash_columns(hashes, 0)[word_ids]),
    )
    byte_lengths = pc.binary_length(vocabulary).to_numpy()[word_ids]
    return (
        _Sequences(words, batch, row_indices, np.zeros_like(row_indices)),
        offsets,
        lengths_to_offsets(byte_lengths),
    )


def _slice_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    return (
        (batch[rows], texts)
        for batch in batches
        for rows, texts in iter_text_slices(batch["text"], _SLICE_BYTES)
    )


def _flatten_struct_lists(lists: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Flatten a list-of-structs column into the parent row indices, followed by one array per struct field."""
    row_indices = np.repeat(
        np.arange(len(lists)), pc.list_value_length(lists).fill_null(0).to_numpy()
    )
    return row_indices, *(
        field.to_numpy(zero_copy_only=False) for field in lists.flatten().flatten()
    )


def _compare_local_candidates(tables: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Set `standing` by comparing the candidates within a task, in chunks of bounded size."""

    def classify_chunk(candidates: pa.Table) -> list[pa.RecordBatch]:
        order = np.argsort(candidates["name"].to_numpy())
        hashes, checksums, doc_ids = (
            candidates[column].to_numpy()[order]
            for column in ("name", "checksum", "doc_id")
        )
        run_starts, run_lengths = run_starts_and_lengths(
            run_start_mask(hashes, checksums)
        )
        min_ids, max_ids = (
            np.repeat(ufunc.reduceat(doc_ids, run_starts), run_lengths)
            for ufunc in (np.minimum, np.maximum)
        )
        statuses = np.empty(len(doc_ids), np.int8)
        statuses[order] = np.select(
            [doc_ids > min_ids, doc_ids < max_ids], [_LATER, _EARLIEST], _ALONE
        )
        return (
            candidates.drop_columns("standing")
            .append_column("standing", pa.array(statuses))
            .to_batches()
        )

    buffer, num_rows = [], 0
    for table in filter(len, tables):
        buffer.append(table)
        num_rows += len(table)
        if num_rows >= _CANDIDATES_PER_CHUNK:
            yield from classify_chunk(pa.concat_tables(buffer))
            buffer, num_rows = [], 0
    if buffer:
        yield from classify_chunk(pa.concat_tables(buffer))


def _find_shared_candidates(df: DataFrame, generate_candidates: partial) -> DataFrame:
    """Return the candidates shared with another document, flagged as `repeated` if they occur in an earlier one."""
    # Sort for determinism: a retried task must see its rows in the same order to assign the same `standing` values.
    candidates = df.sortWithinPartitions(*reversed(_ROW_KEY)).mapInArrow(
        lambda batches: _compare_local_candidates(generate_candidates(batches)),
        from_arrow_schema(_CANDIDATE_SCHEMA),
    )
    over_clause = (
        f"OVER (PARTITION BY name, checksum, if(standing = {_LATER}, doc_id, NULL))"
    )
    return derive(
        candidates,
        repeated=f"standing = {_LATER} OR doc_id > min(doc_id) {over_clause}",
        copied=f"standing = {_EARLIEST} OR doc_id < max(doc_id) {over_clause}",
    ).where("repeated OR copied")


def _compress_texts(
    repeats: SubstringDedupConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.Table]:
    """Run the first compression round, yielding candidates for all window anchors and top-level symbols."""
    for batch, texts in _slice_batches(batches):
        words, _, byte_offsets = _tokenize_words(batch, texts)
        anchors, top_level = find_window_anchors(
            words.symbols, byte_offsets, repeats.window, range(repeats.levels)
        )
        is_full_window = words.window_starts(repeats.window)
        run_starts, run_lengths = run_starts_and_lengths(
            run_start_mask(anchors, is_full_window) | words.symbols.opens
        )
        starts = run_starts[is_full_window[run_starts]]
        stops = (run_starts + run_lengths)[is_full_window[run_starts]]
        yield words.joined_offers(
            _ANCHOR,
            anchors[starts],
            np.zeros_like(starts),
            starts,
            stops,
            gap=repeats.window,
        )
        yield words.symbol_offers(_TOP, top_level, np.arange(len(top_level.names)))


def _compress_symbols(
    window: int, levels: range, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.Table]:
    """Further compress each contiguous run of shared symbols, yielding candidates for the resulting symbols."""
    for batch in batches:
        row_indices, starts, sizes, hashes, checksums = _flatten_struct_lists(
            batch["symbols"]
        )
        offsets = lengths_to_offsets(sizes)
        is_start = run_start_mask(row_indices, starts - offsets[:-1])
        symbols = Symbols(
            hashes.view(np.uint64),
            is_start,
            offsets,
            _prefix_sums(checksums.view(np.uint64)),
        )
        sequences = _Sequences(symbols, batch, row_indices[is_start], starts[is_start])
        steps = compress(symbols, levels)
        for step in steps:
            covers_window = np.diff(step.symbols.edges)[step.new] >= window
            yield sequences.symbol_offers(
                _PASSAGE, step.symbols, step.new[covers_window]
            )
        top_level = steps[-1].symbols
        yield sequences.symbol_offers(
            _TOP,
            top_level,
            np.flatnonzero(~(top_level.opens & np.append(top_level.opens[1:], True))),
        )


def _hash_windows(window: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield candidates for windows with a shared anchor, skipping those already confirmed as duplicates by a symbol."""
    for batch, texts in _slice_batches(batches):
        words, offsets, _ = _tokenize_words(batch, texts)
        row_indices, mark_starts, sizes, is_proof = _flatten_struct_lists(
            batch["marks"]
        )
        starts, hashes, prefix_sums = (
            offsets[row_indices] + mark_starts,
            words.symbols.names,
            words.symbols.sums,
        )
        has_shared_anchor = range_coverage_mask(
            starts[~is_proof], (starts + sizes)[~is_proof], len(hashes)
        )
        is_confirmed = range_coverage_mask(
            starts[is_proof], (starts + sizes - window + 1)[is_proof], len(hashes)
        )
        starts = np.flatnonzero(has_shared_anchor & ~is_confirmed)
        digests = hash_columns(
            np.zeros_like(starts), *(hashes[starts + i] for i in range(window))
        )
        yield words.joined_offers(
            _PASSAGE,
            digests,
            prefix_sums[starts + window] - prefix_sums[starts],
            starts,
            starts + window,
        )


def _remove_marked_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the marked words and their trailing whitespace."""
    for batch, texts in _slice_batches(batches):
        data, byte_offsets = byte_view(texts)
        is_word_byte = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        follows_word_byte = np.append(False, is_word_byte)
        follows_word_byte[byte_offsets] = False
        word_starts = np.flatnonzero(is_word_byte & ~follows_word_byte[:-1])
        offsets = np.searchsorted(word_starts, byte_offsets)
        row_indices, mark_starts, sizes = _flatten_struct_lists(batch["marks"])
        is_removed = range_coverage_mask(
            offsets[row_indices] + mark_starts,
            offsets[row_indices] + mark_starts + sizes,
            len(word_starts),
        )
        word_rows = np.repeat(np.arange(len(batch)), np.diff(offsets))
        run_starts, run_lengths = run_starts_and_lengths(
            run_start_mask(is_removed, word_rows)
        )
        starts = run_starts[is_removed[run_starts]]
        stops = (run_starts + run_lengths)[is_removed[run_starts]]
        row_indices = word_rows[starts]
        byte_spans = np.stack(
            [
                word_starts[starts],
                np.minimum(
                    np.append(word_starts, len(data))[stops],
                    byte_offsets[row_indices + 1],
                ),
            ],
            1,
        )
        keep_mask = np.repeat(
            np.arange(byte_spans.size + 1) % 2 == 0,
            np.diff(byte_spans.ravel(), prepend=0, append=len(data)),
        )
        list_offsets = np.searchsorted(row_indices, np.arange(len(batch) + 1))
        word_spans = pa.StructArray.from_arrays(
            [starts - offsets[row_indices], stops - offsets[row_indices]],
            ["start", "stop"],
        )
        kept_texts = from_byte_view(
            data[keep_mask],
            byte_offsets
            - lengths_to_offsets(byte_spans[:, 1] - byte_spans[:, 0])[list_offsets],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(offsets),
                "n_removed": segment_sums(is_removed, offsets),
                "removed": pa.ListArray.from_arrays(list_offsets, word_spans),
                "kept_text": kept_texts.cast(pa.string()),
            }
        )


def _find_shared_symbols(texts: DataFrame, repeats: SubstringDedupConfig) -> DataFrame:
    """Compress in rounds until no shared symbols are adjacent, and return the shared candidates from all rounds."""
    shared = _find_shared_candidates(texts, partial(_compress_texts, repeats))
    rounds = []
    for level in count(repeats.levels, repeats.levels):
        hash_exprs = {
            column: f"if(kind = {_TOP}, {column}, NULL)"
            for column in ("name", "checksum")
        }
        rounds.append(
            settle(
                shared.select(
                    *_ROW_KEY, "start", "size", "kind", "repeated", *named(**hash_exprs)
                )
            )
        )
        top_level = rounds[-1].where(f"kind = {_TOP}")
        if top_level.isEmpty():
            return union_by_name(*rounds)
        symbols_by_doc = top_level.groupBy(*_ROW_KEY).agg(
            *named(
                symbols="sort_array(collect_list(struct(start, size, name, checksum)))"
            )
        )
        compress_next_round = partial(
            _compress_symbols, repeats.window, range(level, level + repeats.levels)
        )
        shared = _find_shared_candidates(
            symbols_by_doc.where("size(symbols) > 1"), compress_next_round
        )


def _join_marks(texts: DataFrame, marks: DataFrame, fields: str) -> DataFrame:
    # Repartition first: a document's marks are spread across all tasks, so map-side aggregation would only add cost.
    marks_by_doc = (
        marks.repartition(*_ROW_KEY)
        .groupBy(*_ROW_KEY)
        .agg(*named(marks=f"collect_list(struct({fields}))"))
    )
    return lookup_join(texts, marks_by_doc, _ROW_KEY)


def remove_duplicate_substrings(
    docs: DataFrame, repeats: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Remove duplicate passages, returning `doc_id`, `n_words`, `n_removed`, `removed` and `kept_text` for each row.

    A word and its trailing whitespace are removed if the word is in a window that also occurs in a document with a
    smaller id. Words are compared without normalization, and windows are matched against the original input, so the
    first occurrence is always kept. `removed` holds zero-based word ranges with an exclusive `stop`.

    Duplicates within a single document are kept. Rows with the same id are not deduplicated against each other, and
    identical rows get the same result. Rows with a null id are excluded from matching and keep all their words. A null
    text has no words and is returned as an empty string. There is no maximum text length, other columns are ignored,
    and empty input returns no rows.
    """
    require_columns(docs, ["doc_id", "text"], "documents")
    (has_duplicate_ids,) = docs.selectExpr(
        "count(doc_id) > count(DISTINCT doc_id)"
    ).first()
    # Skip the text hash when ids are unique, as it would account for a quarter of the shuffled bytes.
    variant_expr = "xxhash64(text)" if has_duplicate_ids else "bigint(isnull(doc_id))"
    texts = docs.select(
        *named(
            doc_id="bigint(doc_id)", variant=variant_expr, text="make_valid_utf8(text)"
        )
    )
    distinct_texts = texts.distinct() if has_duplicate_ids else texts
    shared = _find_shared_symbols(distinct_texts.where("doc_id IS NOT NULL"), repeats)
    shared = derive(
        shared, is_proof=f"kind != {_ANCHOR} AND repeated AND size >= {repeats.window}"
    )
    marked_texts = _join_marks(
        distinct_texts,
        shared.where(f"is_proof OR kind = {_ANCHOR}"),
        "start, size, is_proof",
    )
    verified = _find_shared_candidates(
        marked_texts.where("marks IS NOT NULL"), partial(_hash_windows, repeats.window)
    )
    # Keep both joins in one query plan so that they reuse the same shuffle of the texts.
    duplicate_spans = union_by_name(
        shared.where("is_proof"), verified.where("repeated")
    )
    return _join_marks(texts, duplicate_spans, "start, size").mapInArrow(
        _remove_marked_words, _RESULT_SCHEMA
    )
