"""Helpers for processing Arrow record batches in Python on executors."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Composes the state updates of earlier rows with those of later rows, given one array per field. Must be associative.
Compose = Callable[[np.ndarray, np.ndarray], Sequence[np.ndarray]]

_DECIMAL128_DTYPE = np.dtype([("low", "<u8"), ("high", "<i8")])


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], start_flag_col: str
) -> Iterator[tuple[pa.RecordBatch, list[range]]]:
    """Yield batches of complete groups with each group's row range. `start_flag_col` marks a group's first row."""
    pending = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        starts = pc.indices_nonzero(combined[start_flag_col]).to_pylist()
        if len(starts) > 1:
            yield combined.slice(0, starts[-1]), [
                range(*bounds) for bounds in pairwise(starts)
            ]
        pending = combined.slice(starts[-1])
    if pending is not None:
        yield pending, [range(pending.num_rows)]


def stream_groups(
    batches: Iterable[pa.RecordBatch], start_flag_col: str, max_rows: int
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Stream each group as batches of at most `max_rows` rows, without buffering the whole group.

    `start_flag_col` marks a group's first row.
    """

    def iter_group_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        group_id = 0
        for batch in batches:
            starts = set(pc.indices_nonzero(batch[start_flag_col]).to_pylist())
            for start, stop in pairwise(
                sorted({*starts, *range(0, len(batch), max_rows), len(batch)})
            ):
                group_id += start in starts
                yield group_id, batch.slice(start, stop - start)

    return (
        map(itemgetter(1), slices)
        for _, slices in groupby(iter_group_slices(), itemgetter(0))
    )


def align_to_schema(batch: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
    """Select and cast a batch's columns to match `schema`, filling missing columns with nulls."""
    columns = (
        batch[name] if name in batch.schema.names else pa.nulls(len(batch))
        for name in schema.names
    )
    return pa.record_batch(
        [column.cast(data_type) for column, data_type in zip(columns, schema.types)],
        schema=schema,
    )


def to_list(column: pa.Array) -> list:
    """Convert a column to a Python list via NumPy, which is much faster than converting each value."""
    values = np.full(len(column), None, dtype=object)
    values[column.is_valid().to_numpy(zero_copy_only=False)] = (
        column.drop_null().to_numpy(zero_copy_only=False)
    )
    return values.tolist()


def to_tuples(column: pa.StructArray) -> list[tuple | None]:
    """Convert a struct column to a list of tuples, with None for null structs."""
    tuples = zip(*map(to_list, column.flatten()))
    return [
        value if is_valid else None
        for value, is_valid in zip(tuples, to_list(column.is_valid()))
    ]


def to_unscaled_ints(column: pa.Decimal128Array) -> list[int]:
    """Return the exact unscaled integer values of a decimal column, which must not contain nulls."""
    words = np.frombuffer(
        column.buffers()[1],
        _DECIMAL128_DTYPE,
        len(column),
        column.offset * _DECIMAL128_DTYPE.itemsize,
    )
    return ((words["high"].astype(object) << 64) + words["low"].astype(object)).tolist()


def from_unscaled_ints(
    unscaled_values: Sequence[int], data_type: pa.Decimal128Type
) -> pa.Decimal128Array:
    """Build a decimal column from unscaled integers. This is the inverse of `to_unscaled_ints`."""
    values = np.array(unscaled_values, object)
    words = np.empty(len(unscaled_values), _DECIMAL128_DTYPE)
    words["low"], words["high"] = values & (2**64 - 1), values >> 64
    return pa.Array.from_buffers(
        data_type, len(unscaled_values), [None, pa.py_buffer(words.tobytes())]
    )


def segmented_prefix_scan(
    compose: Compose, updates: np.ndarray, blocks: Sequence[range]
) -> np.ndarray:
    """Compute an inclusive prefix scan over the columns of `updates` per block, using vectorized recursive doubling."""
    offsets = np.arange(updates.shape[1]) - np.repeat(
        [block.start for block in blocks], list(map(len, blocks))
    )
    prefixes = updates.copy()
    indices = np.flatnonzero(offsets)
    stride = 1
    while len(indices):
        prefixes[:, indices] = compose(
            prefixes[:, indices - stride], prefixes[:, indices]
        )
        stride *= 2
        indices = indices[offsets[indices] >= stride]
    return prefixes


def to_matrix(column: pa.StructArray) -> np.ndarray:
    """Convert a struct column of numeric fields to a matrix with one row per field."""
    return np.array([field.to_numpy() for field in column.flatten()])
