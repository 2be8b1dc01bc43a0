"""Word splitting and helpers for processing Arrow text columns in size-bounded slices."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

# Words are delimited by ASCII whitespace. `bytes.split` and Arrow's ASCII split use the same six characters.
SPACE = r"\x20\x09-\x0D"
WORD = rf"[^{SPACE}]+"

# Intermediate arrays are many times larger than the input text, so the slice size bounds Python worker memory.
SLICE_BYTES = 1 << 20

TextFunction = Callable[[pa.Array], pa.Array]


def word_count(text_expr: str) -> str:
    """Return a SQL expression that counts the words in a text, or gives 0 for null."""
    return f"cast(coalesce(regexp_count({text_expr}, r'{WORD}'), 0) AS bigint)"


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum integer or boolean values per segment. Segments may be empty."""
    return np.diff(lengths_to_offsets(values)[offsets])


def chunk_ranges(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive index ranges, each smaller than `target_size` when its last item is excluded."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    )
    return pairwise([*starts.tolist(), len(sizes)])


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield consecutive (row slice, texts) pairs. Nulls become empty strings, and no text is split across slices."""
    filled = texts.fill_null("")
    for start, stop in chunk_ranges(pc.binary_length(filled).to_numpy(), slice_bytes):
        yield slice(start, stop), filled[start:stop]


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return the texts as a list of UTF-8 byte strings."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets into that buffer."""
    binary = texts.cast(pa.large_binary())
    offsets = np.frombuffer(binary.buffers()[1], np.int64)[binary.offset :][
        : len(binary) + 1
    ]
    return (
        np.frombuffer(binary.buffers()[2], np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_view(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one value per segment. This is the inverse of `byte_view`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts into words and return the dictionary, each word's dictionary index, and the per-text offsets."""
    words = pc.ascii_split_whitespace(texts)
    encoded = words.values.dictionary_encode()
    indices = encoded.indices.to_numpy()
    # Leading or trailing whitespace produces an empty string in the split.
    empty_positions = np.flatnonzero(
        indices == pc.index(encoded.dictionary, "").as_py()
    )
    offsets = words.offsets.to_numpy()
    return (
        encoded.dictionary,
        np.delete(indices, empty_positions),
        offsets - np.searchsorted(empty_positions, offsets),
    )


def map_texts(
    func_factory: Callable[[], TextFunction], result_type: str, text_col: str | Column
) -> Column:
    """Map each text to one value in an Arrow UDF, calling `func_factory` once per task to create the function.

    Only the text column is sent to Python, with invalid UTF-8 replaced by U+FFFD.
    """

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            for _, texts in iter_text_slices(batch):
                yield func(texts)

    # Mark the UDF as nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    return arrow_udf(map_batches, result_type).asNondeterministic()(
        make_valid_utf8(text_col)
    )
