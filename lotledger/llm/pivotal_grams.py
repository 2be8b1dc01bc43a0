"""Find word pairs at edit distance 1 using a pivotal prefix filter (Deng, Li and Feng, SIGMOD 2014).

Bigrams are ranked by ascending frequency. A word's prefix is its three rarest bigrams, and its pivots are two
non-overlapping bigrams from that prefix. A single edit leaves at least one pivot intact, so in a matching pair, the
word whose prefix ends at the rarer gram has a pivot in the other word's prefix. The words also match on one whole side
of that pivot: the first pivot keeps its offset from the start if the edit comes after it, and otherwise the second
keeps its offset from the end.

Each index entry therefore encodes a constraint: the longer word of the pair has `span` characters, and both words share
their first `head` and last `tail` characters. Entries with the same constraint form a bucket. Oversized buckets are
split by bisecting the range of possible edit positions, which neither drops nor duplicates pairs. Splitting runs in
Spark until each bucket fits in a task, then continues within the task until each bucket has only a few words.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, fields, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lotledger.distributed.blocks import block_rows
from lotledger.distributed.joins import semi_join, anti_join
from lotledger.llm.arrays import (
    hash_columns,
    expand_ranges,
    run_start_mask,
    run_starts_and_lengths,
)
from lotledger.llm.texts import lengths_to_offsets, iter_text_slices
from lotledger.sources.scratch import materialize

GRAM, PIVOTS = 2, 2
PREFIX_LENGTH = GRAM * (PIVOTS - 1) + 1

# Number of hash slots for gram counts, regardless of alphabet size. Collisions only overestimate frequencies.
_HASH_TABLE_SIZE = 1 << 16
# Candidate pairs are generated once a bucket is small and the substrings left to verify are short.
_FEW_WORDS, _FEW_PLACES = 4, 64
_SAMPLES_PER_BLOCK = 64
_HASH_BASE = 0x9E3779B97F4A7C15

# An entry acts as a pivot for edits before position `reach`. `last` is the rank of the last gram in its word's prefix.
_ENTRY_SCHEMA = "id long, word string, n long, last long, bucket long, span long, head long, tail long, reach long"
_CANDIDATE_SCHEMA = "id long, word string, n long, other_id long, other_word string, other_n long, head long, tail long"


class _SubstringHasher:
    """Polynomial rolling hash over the code points of a batch of words, for constant-time substring hashing."""

    def __init__(self, words: pa.Array):
        self.lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        self.offsets = lengths_to_offsets(self.lengths)
        self.codes = np.frombuffer(
            "".join(words.to_numpy(zero_copy_only=False)).encode("utf-32-le"), np.uint32
        )
        powers = np.cumprod(np.full(len(self.codes), _HASH_BASE, np.uint64))
        self._sums = np.cumsum(np.append(np.uint64(0), powers * (self.codes + 1)))
        self._shifts = np.cumprod(
            np.full(len(self._sums), pow(_HASH_BASE, -1, 2**64), np.uint64)
        )

    def grams(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word index, position within the word and hash slot of every gram."""
        counts = np.maximum(self.lengths - GRAM + 1, 0)
        word_indices = np.repeat(np.arange(len(counts)), counts)
        starts = expand_ranges(self.offsets[:-1], counts)
        slots = (
            hash_columns(*(self.codes[starts + offset] for offset in range(GRAM)))
            % _HASH_TABLE_SIZE
        )
        return word_indices, starts - self.offsets[word_indices], slots.astype(np.int64)

    def hash_head(self, words: np.ndarray, n_chars: np.ndarray) -> np.ndarray:
        """Hash the first `n_chars` characters of each selected word, or the whole word if it is shorter."""
        return self._hash(self.offsets[words], np.minimum(n_chars, self.lengths[words]))

    def hash_tail(self, words: np.ndarray, n_chars: np.ndarray) -> np.ndarray:
        """Hash the last `n_chars` characters of each selected word."""
        return self._hash(self.offsets[words + 1] - n_chars, n_chars)

    def _hash(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return (self._sums[starts + lengths] - self._sums[starts]) * self._shifts[
            starts
        ]


@dataclass(frozen=True)
class _Entries:
    """Columnar index entries within a task. `rows` holds the batch row index of each entry's word."""

    rows: np.ndarray
    bucket: np.ndarray
    span: np.ndarray
    head: np.ndarray
    tail: np.ndarray
    reach: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "_Entries":
        return cls(
            np.arange(len(batch)),
            *(batch[field.name].to_numpy() for field in fields(cls)[1:]),
        )

    @classmethod
    def joined(cls, parts: Iterable["_Entries"]) -> "_Entries":
        return cls(*map(np.concatenate, zip(*(vars(part).values() for part in parts))))

    def __getitem__(self, selection: np.ndarray) -> "_Entries":
        return _Entries(*(column[selection] for column in vars(self).values()))

    @property
    def places(self) -> np.ndarray:
        """The number of possible edit positions remaining for each entry."""
        return self.span - self.tail - self.head

    def refined(self, hasher: _SubstringHasher) -> "_Entries":
        """Drop entries with no possible edit position and subdivide the buckets by their current constraints."""
        valid = self[self.places > 0]
        affix_hashes = hasher.hash_head(valid.rows, valid.head), hasher.hash_tail(
            valid.rows, valid.tail
        )
        buckets = hash_columns(
            valid.bucket, valid.span, valid.head << 32 | valid.tail, *affix_hashes
        )
        return replace(valid, bucket=buckets.view(np.int64))

    def halves(self, hasher: _SubstringHasher) -> "_Entries":
        """Split each entry in two, one for each half of its range of possible edit positions."""
        midpoint = self.head + self.places // 2
        return self.joined(
            [replace(self, tail=self.span - midpoint), replace(self, head=midpoint)]
        ).refined(hasher)

    def owns(self, other_rows: np.ndarray, hasher: _SubstringHasher) -> np.ndarray:
        """Return a mask that deduplicates pairs by selecting only the entry that covers their first mismatch."""
        stop = np.minimum(self.reach, self.span - self.tail)
        differs = hasher.hash_head(self.rows, stop) != hasher.hash_head(
            other_rows, stop
        )
        return differs & (
            np.maximum(hasher.lengths[self.rows], hasher.lengths[other_rows])
            == self.span
        )

    def with_words(self, words: pa.RecordBatch) -> pa.RecordBatch:
        word_columns = {
            column: words[column].take(self.rows)
            for column in ("id", "word", "n", "last")
        }
        return pa.record_batch(word_columns | vars(self)).drop_columns("rows")


def choose_pivots(positions: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the positions of the `PIVOTS` non-overlapping grams with the lowest total weight in each row.

    Each row of `positions` must be ascending. Uses dynamic programming: the cheapest selection ending at a gram is that
    gram plus the cheapest shorter selection that ends before it without overlap.
    """
    can_precede = positions[:, None, :] + GRAM <= positions[:, :, None]
    costs, predecessors = weights.astype(float), []
    for _ in range(PIVOTS - 1):
        candidate_costs = np.where(can_precede, costs[:, None, :], np.inf)
        predecessors.append(candidate_costs.argmin(axis=2))
        costs = candidate_costs.min(axis=2) + weights
    selected = [costs.argmin(axis=1, keepdims=True)]
    for predecessor in reversed(predecessors):
        selected.insert(0, np.take_along_axis(predecessor, selected[0], axis=1))
    return np.take_along_axis(positions, np.hstack(selected), axis=1)


def _count_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_HASH_TABLE_SIZE, np.int64)
    for batch in batches:
        for _, words in iter_text_slices(batch["word"]):
            counts += np.bincount(
                _SubstringHasher(words).grams()[2], minlength=_HASH_TABLE_SIZE
            )
    yield pa.record_batch({"cell": np.flatnonzero(counts), "grams": counts[counts > 0]})


def _collect_gram_counts(words: DataFrame) -> np.ndarray:
    totals = (
        words.select("word")
        .mapInArrow(_count_grams, "cell long, grams long")
        .groupBy("cell")
        .sum("grams")
    )
    counts = np.zeros(_HASH_TABLE_SIZE, np.int64)
    for slot, total in totals.collect():
        counts[slot] = total
    return counts


def _index(
    counts: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield index entries for every combination of prefix gram, matching side (head or tail) and pair length."""
    ranks = counts.argsort(kind="stable").argsort()
    for batch in (
        batch[rows] for batch in batches for rows, _ in iter_text_slices(batch["word"])
    ):
        hasher = _SubstringHasher(batch["word"])
        words, positions, slots = hasher.grams()
        order = np.argsort(words * _HASH_TABLE_SIZE + ranks[slots], kind="stable")
        # The sort keeps each word's grams contiguous, so the original positions double as within-word ranks.
        rank_in_word = positions
        positions = positions[order]
        slots = slots[order]
        prefixes = np.flatnonzero(rank_in_word < PREFIX_LENGTH).reshape(
            -1, PREFIX_LENGTH
        )
        last_rank = ranks[slots[prefixes[:, -1]]]
        prefixes = np.take_along_axis(
            prefixes, positions[prefixes].argsort(axis=1), axis=1
        )
        pivots = choose_pivots(positions[prefixes], counts[slots[prefixes]])
        # The last gram of a prefix may repeat, and an edit can insert new grams before the matching occurrence.
        is_probe = (ranks[slots] <= last_rank[words]) & (
            rank_in_word < PREFIX_LENGTH + GRAM
        )
        words = words[is_probe]
        positions = positions[is_probe]
        (first, second), lengths, zeros = (
            pivots[words].T,
            hasher.lengths[words],
            np.zeros_like(words),
        )
        tails, parts = lengths - positions, []
        for span in (lengths, lengths + 1):
            parts.append(
                _Entries(
                    words,
                    zeros,
                    span,
                    positions + GRAM,
                    zeros,
                    np.where(positions == first, span, 0),
                )
            )
            parts.append(
                _Entries(
                    words,
                    zeros,
                    span,
                    zeros,
                    tails,
                    np.where(positions == second, first + GRAM, 0),
                )
            )
        yield _Entries.joined(parts).refined(hasher).with_words(
            batch.append_column("last", pa.array(last_rank))
        )


def _bisect_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _Entries.of(batch).halves(_SubstringHasher(batch["word"])).with_words(
            batch
        )


def _build_balanced_index(words: DataFrame) -> DataFrame:
    """Build the index, splitting skewed buckets until each fits in a task. Sampling only affects which are split."""
    index_fn = partial(_index, _collect_gram_counts(words))
    block_size = block_rows(words.sparkSession)
    max_samples = min(block_size, _SAMPLES_PER_BLOCK)
    entries, sample = words.mapInArrow(index_fn, _ENTRY_SCHEMA), words.sample(
        max_samples / block_size, seed=0
    ).mapInArrow(index_fn, _ENTRY_SCHEMA)
    while True:
        skewed = materialize(
            sample.where("span - tail - head > 1")
            .groupBy("bucket")
            .count()
            .where(f"count > {max_samples}")
        )
        if skewed.isEmpty():
            return entries
        entries, sample = (
            anti_join(df, skewed, ["bucket"]).union(
                semi_join(df, skewed, ["bucket"]).mapInArrow(
                    _bisect_entries, _ENTRY_SCHEMA
                )
            )
            for df in map(materialize, (entries, sample))
        )


def _rebatch_by_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        last_bucket_start = pc.index(rows["bucket"], rows["bucket"][-1]).as_py()
        yield rows[:last_bucket_start]
        pending = [rows[last_bucket_start:]]
    yield from pending


def _generate_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair each pivot with the later words in its bucket, once the bucket is small or has one edit position left."""
    for batch in _rebatch_by_bucket(batches):
        hasher = _SubstringHasher(batch["word"])
        entries = _Entries.of(batch)
        words = batch.select(["id", "word", "n"])
        while len(entries.rows):
            entries = entries[np.argsort(entries.bucket, kind="stable")]
            starts, sizes = run_starts_and_lengths(run_start_mask(entries.bucket))
            pair_counts = (
                np.repeat(starts + sizes, sizes) - np.arange(len(entries.rows)) - 1
            )
            pair_counts[entries.head >= entries.reach] = 0
            is_oversized = entries.places[starts] > np.where(
                sizes > _FEW_WORDS, 1, _FEW_PLACES
            )
            needs_split = np.repeat(
                is_oversized & (np.add.reduceat(pair_counts, starts) > 0), sizes
            )
            pivots = np.flatnonzero(~needs_split & (pair_counts > 0))
            left = entries[np.repeat(pivots, pair_counts[pivots])]
            right_rows = entries.rows[expand_ranges(pivots + 1, pair_counts[pivots])]
            is_owner = left.owns(right_rows, hasher)
            left = left[is_owner]
            right_rows = right_rows[is_owner]
            entries = entries[needs_split].halves(hasher)
            pairs = [
                *words.take(left.rows).columns,
                *words.take(right_rows).columns,
                left.head,
                left.tail,
            ]
            yield pa.record_batch(pairs, names=_CANDIDATE_SCHEMA.split()[::2])


def find_one_edit_pairs(words: DataFrame) -> DataFrame:
    """Return each pair of words at edit distance 1 exactly once, as `id`, `n`, `other_id` and `other_n`.

    The input must hold distinct words (`id`, `word`, `n`) of at least `PREFIX_LENGTH + 1` code points. It is scanned
    several times, so materialize it first.
    """
    buckets = (
        _build_balanced_index(words)
        .repartition("bucket")
        .sortWithinPartitions("bucket", "last", "id")
    )
    infix_exprs = (
        f"substr({column}, head + 1, length({column}) - head - tail)"
        for column in ("word", "other_word")
    )
    verified = buckets.mapInArrow(_generate_candidates, _CANDIDATE_SCHEMA).where(
        f"""levenshtein({", ".join(infix_exprs)}, 1) = 1
        AND left(word, head) = left(other_word, head) AND right(word, tail) = right(other_word, tail)"""
    )
    return verified.select("id", "n", "other_id", "other_n")
