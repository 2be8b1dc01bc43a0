"""Upper bounds on group sizes, collected during a write so that later steps avoid an extra scan.

Each task counts its rows in a few hundred buckets by hashing the group key, so no group is larger than its bucket. The
bounds only determine whether groups are scanned for split points; they never affect results.
"""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from weakref import WeakKeyDictionary

import numpy as np
from pyspark.sql import DataFrame, Observation

from lotledger.functions.columns import named

# Each task reports 4 KB, enough to show that no group exceeds the default block size for up to about 50 million rows.
_NUM_HASH_BUCKETS = 512
# Spark delivers observed metrics through a listener event, which may be dropped under load.
_METRICS_TIMEOUT_SECONDS = 10


@dataclass(frozen=True)
class GroupSizes:
    """Row counts per hash bucket (`cells`). Rows with the same `keys` always fall into the same bucket."""

    keys: frozenset[str]
    cells: np.ndarray


_group_sizes_cache: WeakKeyDictionary[DataFrame, GroupSizes] = WeakKeyDictionary()


def save_with_size_stats(
    save_fn: Callable[[DataFrame], DataFrame], df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Write and reload `df` with `save_fn`, caching the group size statistics observed during the write."""
    observation = Observation()
    sketch = f"count_min_sketch(xxhash64({', '.join(keys)}), {2 / _NUM_HASH_BUCKETS}D, 0.4D, 0)"
    saved_df = save_fn(df.observe(observation, *named(sketch=sketch)))
    deadline = time.monotonic() + _METRICS_TIMEOUT_SECONDS
    metrics_future = observation._jo.future()
    while not metrics_future.isCompleted() and time.monotonic() < deadline:
        time.sleep(0.005)
    if metrics_future.isCompleted():
        # At this confidence the sketch has a single row of counters, stored at the end of its serialized form.
        _group_sizes_cache[saved_df] = GroupSizes(
            frozenset(keys),
            np.frombuffer(observation.get["sketch"][-8 * _NUM_HASH_BUCKETS :], ">i8"),
        )
    return saved_df


def propagate_size_stats(
    source_df: DataFrame, derived_df: DataFrame, times: int = 1
) -> DataFrame:
    """Return `derived_df` with scaled size stats. Each source row must yield at most `times` rows, keys unchanged."""
    if stats := _group_sizes_cache.get(source_df):
        _group_sizes_cache[derived_df] = GroupSizes(stats.keys, times * stats.cells)
    return derived_df


def size_bounds(df: DataFrame, keys: Sequence[str]) -> np.ndarray | None:
    """Return the bucket counts that bound the group sizes for `keys`, or None if no cached statistics apply."""
    stats = _group_sizes_cache.get(df)
    return stats.cells if stats and stats.keys <= set(keys) else None


def get_row_count_upper_bound(df: DataFrame) -> int:
    """Return an upper bound on the row count from cached statistics, falling back to `count()`."""
    stats = _group_sizes_cache.get(df)
    return int(stats.cells.sum()) if stats else df.count()
