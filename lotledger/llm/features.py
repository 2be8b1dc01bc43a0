"""Extract two separate feature views for document classifiers: text content and page metadata."""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column
from pyspark.sql.functions import expr, struct
from xxhash import xxh32_intdigest

from lotledger.distributed.batches import to_list
from lotledger.llm.texts import (
    as_bytes,
    byte_view,
    from_byte_view,
    map_texts,
    dictionary_encode_words,
    segment_sums,
)

WORD_SLOTS = 128
CATEGORY_SLOTS = 64

# Content features: 256 byte frequencies, the word hash buckets and two repetition rates.
_CONTENT_SIZE = 256 + WORD_SLOTS + 2
SHAPE_SIZE = 5

# ASCII punctuation plus non-ASCII quotes and punctuation used in European languages.
_PUNCTUATION = string.punctuation + "«»„“”‘’¿¡…"
# G-test critical value: a word that is independent of the label reaches it with probability 0.001.
_CHI_SQUARED_THRESHOLD = 10.83


def _word_hashes(vocabulary: pa.Array) -> np.ndarray:
    normalized = pc.utf8_lower(pc.utf8_trim(vocabulary, _PUNCTUATION))
    return np.fromiter(
        map(xxh32_intdigest, to_list(normalized.cast(pa.large_binary()))), np.int64
    )


def _content_features(
    encoded: list[bytes], word_ids: np.ndarray, hashes: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Return square-root frequencies of bytes, hashed words, consecutive duplicate words and repeated bigrams."""
    n_texts = len(encoded)
    word_counts = np.bincount(
        text_ids * WORD_SLOTS + hashes % WORD_SLOTS, minlength=n_texts * WORD_SLOTS
    ).reshape(n_texts, -1)
    starts = np.flatnonzero(text_ids[1:] == text_ids[:-1])
    vocab_size = int(word_ids.max(initial=0)) + 1
    bigrams = np.sort(
        (text_ids[starts] * vocab_size + word_ids[starts]) * vocab_size
        + word_ids[starts + 1]
    )
    dup_word_rows = text_ids[starts[word_ids[starts] == word_ids[starts + 1]]]
    dup_bigram_rows = bigrams[1:][np.diff(bigrams) == 0] // vocab_size**2
    word_features = np.column_stack(
        [
            word_counts,
            *(
                np.bincount(rows, minlength=n_texts)
                for rows in (dup_word_rows, dup_bigram_rows)
            ),
        ]
    )
    byte_freqs = [
        np.bincount(np.frombuffer(data, np.uint8), minlength=256) / max(len(data), 1)
        for data in encoded
    ]
    return np.sqrt(
        np.hstack(
            [
                byte_freqs,
                word_features / np.maximum(word_counts.sum(axis=1), 1)[:, None],
            ]
        )
    )


def _shape_features(encoded: list[bytes]) -> np.ndarray:
    """Return log-scaled page statistics: size, line count, mean line length, bytes per space and compression ratio."""
    compress = zstandard.ZstdCompressor(1).compress
    stats = [
        (len(data), data.count(b"\n"), data.count(b" "), len(compress(data)))
        for data in encoded
    ]
    size, n_lines, n_spaces, compressed_size = np.array(stats).T + 1
    return np.log(
        np.column_stack(
            [size, n_lines, size / n_lines, size / n_spaces, size / compressed_size]
        )
    )


def _pack_word_sets(hashes: np.ndarray, text_ids: np.ndarray, texts: int) -> pa.Array:
    pairs = np.sort(text_ids << 32 | hashes)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    offsets = np.searchsorted(pairs, np.arange(texts + 1) << 32)
    return from_byte_view(pairs.astype(np.uint32).view(np.uint8), 4 * offsets).cast(
        pa.binary()
    )


def _unpack_word_sets(features: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct word hashes, and the per-text offsets into it."""
    data, offsets = byte_view(features.field("text").field("words"))
    return data.view(np.uint32), offsets // 4


def _extract_text_features(texts: pa.Array) -> pa.StructArray:
    encoded, (vocabulary, word_ids, offsets) = as_bytes(texts), dictionary_encode_words(
        texts
    )
    hashes = _word_hashes(vocabulary)[word_ids]
    text_ids = np.repeat(np.arange(len(texts)), np.diff(offsets))
    views = (
        _content_features(encoded, word_ids, hashes, text_ids),
        _shape_features(encoded),
    )
    packed = [
        pa.array([row.tobytes() for row in view.astype(np.float16)], pa.binary())
        for view in views
    ]
    word_sets = _pack_word_sets(hashes, text_ids, len(texts))
    return pa.StructArray.from_arrays(
        [*packed, word_sets], ["content", "shape", "words"]
    )


def build_features_column(categories: Sequence[str]) -> Column:
    """Build a feature struct from `text` and the `categories` SQL expressions (1 KB plus 4 bytes per distinct word)."""
    buckets = [
        f"int(pmod(xxhash64({index}, {category}), {CATEGORY_SLOTS}))"
        for index, category in enumerate(categories)
    ]
    text_features = map_texts(
        lambda: _extract_text_features,
        "content binary, shape binary, words binary",
        "text",
    )
    return struct(
        text_features.alias("text"),
        expr(f"cast(array({', '.join(buckets)}) AS array<int>)").alias("slots"),
    )


def _log_likelihood(negatives: np.ndarray, positives: np.ndarray) -> np.ndarray:
    """Return the log-likelihood of two class counts under their observed proportions."""
    return sum(
        count * np.log(np.maximum(count, 1) / np.maximum(negatives + positives, 1))
        for count in (negatives, positives)
    )


class Lexicon:
    """All words whose presence is significantly associated with label 0 or 1, by a G-test (Dunning, 1993).

    A single insult or spam word barely affects the frequencies of a long text, so these words are counted separately.
    """

    def __init__(self, features: pa.StructArray, labels: np.ndarray):
        hashes, offsets = _unpack_word_sets(features)
        vocabulary, word_ids = np.unique(hashes, return_inverse=True)
        cell_indices = np.repeat(labels, np.diff(offsets)) * len(vocabulary) + word_ids
        doc_freqs = np.bincount(cell_indices, minlength=2 * len(vocabulary)).reshape(
            2, -1
        )
        totals = np.bincount(labels, minlength=2)[:, None]
        g_statistic = 2 * (
            _log_likelihood(*doc_freqs)
            + _log_likelihood(*(totals - doc_freqs))
            - _log_likelihood(*totals)
        )
        significant = np.flatnonzero(g_statistic > _CHI_SQUARED_THRESHOLD)
        self.words = vocabulary[significant]
        self.classes = (doc_freqs[:, significant] / np.maximum(totals, 1)).argmax(
            axis=0
        )

    def counts(self, features: pa.StructArray) -> np.ndarray:
        """Count the distinct lexicon words of each class in each text."""
        hashes, offsets = _unpack_word_sets(features)
        lexicon_indices = pc.index_in(hashes, pa.array(self.words))
        matches = np.flatnonzero(lexicon_indices.is_valid())
        classes = self.classes[lexicon_indices.drop_null().to_numpy()]
        match_offsets = np.searchsorted(matches, offsets)
        return np.column_stack(
            [segment_sums(classes == label, match_offsets) for label in (0, 1)]
        )


def to_view_matrices(
    features: pa.StructArray, lexicon: Lexicon
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a `features` column to content and metadata matrices. The metadata matrix starts with shape features."""
    content, shape = (
        byte_view(features.field("text").field(view))[0]
        .view(np.float16)
        .reshape(-1, size)
        .astype(np.float32)
        for view, size in (("content", _CONTENT_SIZE), ("shape", SHAPE_SIZE))
    )
    buckets = features.field("slots")
    categories = np.zeros((len(features), CATEGORY_SLOTS), np.float32)
    categories[
        buckets.value_parent_indices().to_numpy(), buckets.flatten().to_numpy()
    ] = 1
    lexicon_features = np.log1p(lexicon.counts(features), dtype=np.float32)
    return np.hstack([content, lexicon_features]), np.hstack([shape, categories])
