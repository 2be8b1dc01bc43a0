"""Whole-array steps on runs of rows, for code that works inside one task."""

import numpy as np

from lotledger.llm.texts import lengths_to_offsets

# The odd multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def hash_columns(first: np.ndarray, *others: np.ndarray | int) -> np.ndarray:
    """An unsigned 64-bit hash of each row of some integer columns. Their order matters."""
    state = first.astype(np.uint64)
    for other in others:
        state *= _GOLDEN
        state += np.asarray(other).astype(np.uint64, copy=False)
        for shift, factor in ((30, _FIRST), (27, _SECOND)):
            state ^= state >> shift
            state *= factor
        state ^= state >> 31
    return state


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first or differs from the one before in some column."""
    opens = np.zeros(len(columns[0]), bool)
    opens[:1] = True
    for column in columns:
        opens[1:] |= column[1:] != column[:-1]
    return opens


def run_starts_and_lengths(opens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first row and the length of each run, given the rows that open one."""
    firsts = np.flatnonzero(opens)
    return firsts, np.diff(firsts, append=len(opens))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All the integers of some ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def range_coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Whether each of the integers below `size` lies in any of some ranges, which may overlap."""
    changes = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(changes[:size]) > 0
