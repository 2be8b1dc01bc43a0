"""Recompression (Jez, JACM 2016): iteratively replace runs and pairs of symbols with new symbols.

Each level first collapses runs of equal symbols. It then pseudorandomly labels every symbol as left or right and merges
each adjacent left-right pair. Symbol ids and labels are content hashes, so all tasks assign the same id to a run or
pair without a shared dictionary, and identical passages produce the same symbols except near their boundaries.
"""

from dataclasses import dataclass, replace

import numpy as np

from lotledger.llm.arrays import hash_columns, run_start_mask, run_starts_and_lengths

_RUN, _PAIR = 1, 2
_WEIGHT_BITS = 8
# Word sequences of at least this many bytes rarely repeat by chance.
_TELLING_BYTES = 24


@dataclass(frozen=True)
class Symbols:
    """Concatenated symbol sequences. Symbol i has id `names[i]` and covers the words from `edges[i]` to `edges[i + 1]`.

    `opens` marks the first symbol of each sequence. `sums` holds the prefix sum of the word hashes at each boundary,
    which gives every symbol a checksum that is independent of its id.
    """

    names: np.ndarray
    opens: np.ndarray
    edges: np.ndarray
    sums: np.ndarray

    def _merged(self, starts: np.ndarray) -> "Symbols":
        boundaries = np.append(starts, len(self.names))
        return Symbols(
            self.names[starts],
            self.opens[starts],
            self.edges[boundaries],
            self.sums[boundaries],
        )

    def merge_runs(self) -> "Step":
        """Collapse each run of equal symbols into a single symbol."""
        starts, lengths = run_starts_and_lengths(
            self.opens | run_start_mask(self.names)
        )
        merged = self._merged(starts)
        new = np.flatnonzero(lengths > 1)
        merged.names[new] = hash_columns(merged.names[new], _RUN, lengths[new])
        return Step(merged, new, starts, starts + lengths - 1)

    def merge_pairs(self, is_left: np.ndarray) -> "Step":
        """Merge each adjacent left-right pair into a single symbol."""
        is_start = self.opens | is_left
        is_start[1:] |= ~is_left[:-1]
        starts, lengths = run_starts_and_lengths(is_start)
        merged = self._merged(starts)
        new = np.flatnonzero(lengths > 1)
        merged.names[new] = hash_columns(
            merged.names[new], _PAIR, self.names[starts[new] + 1]
        )
        return Step(merged, new, starts, starts + lengths - 1)

    def coins(self, level: int) -> np.ndarray:
        """Return a mask of the symbols labelled left at the given level."""
        multiplier = hash_columns(np.array([level]), _PAIR) | 1
        return (self.names * multiplier).view(np.int64) < 0


@dataclass(frozen=True)
class Step:
    """A merge result: the output `symbols`, the indices of the `new` ones, and each one's first and last input index."""

    symbols: Symbols
    new: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray


def compress(symbols: Symbols, levels: range) -> list[Step]:
    """Merge runs and then pairs at each level, and return all steps in order."""
    steps = []
    for level in levels:
        steps.append(symbols.merge_runs())
        steps.append(steps[-1].symbols.merge_pairs(steps[-1].symbols.coins(level)))
        symbols = steps[-1].symbols
    return steps


@dataclass(frozen=True)
class _Contexts:
    """The word range `[low, high)` that determines each symbol. The same words always produce the same symbol."""

    low: np.ndarray
    high: np.ndarray

    def after(
        self, step: Step, depends_on_left: np.ndarray, depends_on_right: np.ndarray
    ) -> "_Contexts":
        """Extend each symbol's context to include that of any neighbour it could have merged with in `step`."""
        low = np.append(-1, self.low)
        high = np.append(self.high, step.symbols.edges[-1] + 1)
        return _Contexts(
            low[step.firsts + ~depends_on_left], high[step.lasts + depends_on_right]
        )

    def after_runs(self, step: Step, padded_words: np.ndarray) -> "_Contexts":
        """Return the contexts after merging runs.

        Equal symbols share their first and last words, so one word of a neighbour usually rules out a longer run.
        """
        edges = step.symbols.edges
        prev_words = padded_words[edges]
        next_words = padded_words[edges + 1]
        merged = self.after(
            step, prev_words[:-1] == prev_words[1:], next_words[:-1] == next_words[1:]
        )
        return replace(
            merged,
            low=np.minimum(merged.low, edges[:-1] - 1),
            high=np.maximum(merged.high, edges[1:] + 1),
        )


def _max_key_per_window(
    keys: np.ndarray, low: np.ndarray, high: np.ndarray, n_words: int, window: int
) -> np.ndarray:
    """For each window start, return the maximum key whose word range is fully contained in the window."""
    max_keys = np.zeros(n_words, np.uint64)
    lengths = np.minimum(high - low, window + 1)
    order = np.argsort(lengths.astype(np.min_scalar_type(window + 1)), kind="stable")
    ends = np.cumsum(np.bincount(lengths, minlength=window + 1))
    for length in range(1, window + 1):
        max_keys[:-1] = np.maximum(max_keys[:-1], max_keys[1:])
        indices = order[ends[length - 1] : ends[length]]
        np.maximum.at(max_keys, low[indices], keys[indices])
    return max_keys


def find_window_anchors(
    words: Symbols, offsets: np.ndarray, window: int, levels: range
) -> tuple[np.ndarray, Symbols]:
    """Compress `words` and return the anchor of the window starting at each word, plus the final level's symbols.

    The anchor is chosen among the symbols whose context lies entirely within the window. The longest is preferred,
    measured by the words' byte `offsets`; among those of at least `_TELLING_BYTES`, the one contained in the most
    windows is preferred. Identical windows therefore have the same anchor regardless of surrounding text, and every
    window has one, even if it is a single word. The anchor is undefined for a window that extends past the end of its
    sequence.
    """
    symbols, contexts, padded_words = (
        words,
        _Contexts(words.edges[:-1], words.edges[1:]),
        np.pad(words.names, 1),
    )
    candidates = []

    def add_candidates(indices: np.ndarray) -> None:
        indices = indices[contexts.high[indices] - contexts.low[indices] <= window]
        n_bytes = offsets[symbols.edges[indices + 1]] - offsets[symbols.edges[indices]]
        coverage = np.maximum(
            2**_WEIGHT_BITS - (contexts.high[indices] - contexts.low[indices]),
            _TELLING_BYTES,
        )
        weight = np.where(n_bytes < _TELLING_BYTES, n_bytes, coverage).astype(np.uint64)
        keys = weight << (64 - _WEIGHT_BITS) | symbols.names[indices] >> _WEIGHT_BITS
        candidates.append((keys, contexts.low[indices], contexts.high[indices]))

    add_candidates(np.arange(len(words.names)))
    for level in levels:
        step = symbols.merge_runs()
        symbols, contexts = step.symbols, contexts.after_runs(step, padded_words)
        add_candidates(step.new)
        is_left = symbols.coins(level)
        step = symbols.merge_pairs(is_left)
        symbols, contexts = step.symbols, contexts.after(
            step, ~is_left[step.firsts], is_left[step.lasts]
        )
        add_candidates(step.new)
    return (
        _max_key_per_window(
            *map(np.concatenate, zip(*candidates)), len(words.names), window
        ),
        symbols,
    )
