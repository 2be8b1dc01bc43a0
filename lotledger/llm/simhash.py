"""Near-duplicate detection with SimHash (Charikar, STOC 2002) and blocking (Manku, Jain and Das Sarma, WWW 2007).

Each fingerprint is split into b blocks. By the pigeonhole principle, two fingerprints within Hamming distance d match
on at least b - d blocks, so they share a bucket for some combination of blocks. Buckets are self-joined within sorted
partitions, which check the Hamming distance and emit a spanning forest instead of all pairs. Fingerprints are
deduplicated first, and oversized buckets are split recursively in the same way, so no match is lost and no task holds
more than a few buckets in memory.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_digest

from lotledger.distributed.components import connected_components
from lotledger.distributed.joins import lookup_join
from lotledger.errors import InputError
from lotledger.functions.columns import derive, named
from lotledger.llm.rows import hint_build_side, unwrap_rows, wrap_rows
from lotledger.llm.texts import as_bytes, map_texts
from lotledger.sources.scratch import materialize

BITS = 64
SEED = 42

_SHINGLES_PER_CHUNK = 32_768
# Comparing a fingerprint with this many others is cheaper than shuffling it into another set of buckets.
_TARGET_BUCKET_SIZE = 64
# Expected sample count for a bucket at the size limit. A bucket twice that size is missed with probability 1e-9.
_SAMPLES_PER_BUCKET = 64
_ENTRIES_PER_TASK = 2_000_000
_BUCKET_KEY = ("mask", "bits")
_ROW_KEY = "struct(doc_id IS NULL AS unnamed, doc_id, xxhash64(text) AS digest)"


@dataclass(frozen=True)
class SimHash:
    """SimHash settings: shingles have `shingle_words` words, and matches are within Hamming distance `max_distance`.

    Buckets with more than about `bucket_rows` fingerprints are split further. This affects performance, not results.
    """

    shingle_words: int = 4
    max_distance: int = 4
    bucket_rows: int = 2048

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or self.max_distance < 0
            or self.bucket_rows < 2**self.max_distance
        ):
            raise InputError(
                "SimHash needs shingle_words >= 1 and bucket_rows >= 2 ** max_distance >= 1"
            )


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(width)))
    )
    hashes = map(xxh64_digest, shingles, repeat(SEED))
    bit_counts = np.zeros(BITS, np.int64)
    while digests := b"".join(islice(hashes, _SHINGLES_PER_CHUNK)):
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return np.packbits(2 * bit_counts > len(words) - width + 1).tobytes()


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    packed = b"".join(
        _compute_fingerprint(text, shingle_words) for text in as_bytes(texts)
    )
    return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))


def build_block_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Build signed bit masks such that any two fingerprints within `max_distance` match under at least one.

    The masks get wider as the number of fingerprints grows.
    """
    num_blocks = max_distance + 2
    while (
        _TARGET_BUCKET_SIZE << (BITS * (num_blocks - max_distance) // num_blocks)
        < num_fingerprints
    ):
        num_blocks += 1
    block_bits = [
        sum(1 << bit for bit in range(block, BITS, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [
        sum(subset) for subset in combinations(block_bits, num_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_buckets(fingerprints: DataFrame, masks_expr: str) -> DataFrame:
    return derive(
        fingerprints.selectExpr("fingerprint", f"explode({masks_expr}) AS mask"),
        bits="fingerprint & mask",
    )


def _find_oversized_buckets(entries: DataFrame, config: SimHash) -> DataFrame:
    """Return the oversized buckets, each with `finer` masks that assign its varying bits to blocks round-robin.

    Sizes and varying bits are estimated from a sample. This cannot lose a match: near-duplicate fingerprints agree on
    at least one of any `max_distance + 1` disjoint blocks.
    """
    stride = max(
        1, config.bucket_rows // max(_SAMPLES_PER_BUCKET, 2**config.max_distance)
    )
    sample = entries.where(f"xxhash64(fingerprint) % {stride} = 0")
    bucket_stats = sample.groupBy(*_BUCKET_KEY).agg(
        *named(size="count(*)", varying="bit_or(fingerprint) ^ bit_and(fingerprint)")
    )
    num_blocks = config.max_distance + 1
    varying_bits = f"filter(sequence(0, {BITS - 1}), bit -> getbit(varying, bit) = 1)"
    block_bits = f"filter({varying_bits}, (bit, place) -> place % {num_blocks} = block)"
    refined_mask = (
        f"aggregate({block_bits}, mask, (wider, bit) -> wider | shiftleft(1L, bit))"
    )
    masks = named(
        finer=f"transform(sequence(0, {num_blocks - 1}), block -> {refined_mask})"
    )
    return bucket_stats.where(f"size > {config.bucket_rows // stride}").select(
        *_BUCKET_KEY, *masks
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each node pair in place, compressing paths so every node points to its set's smallest node."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _build_spanning_forest(entries: np.ndarray, max_distance: int) -> pa.RecordBatch:
    """Return spanning forest edges connecting near-duplicate fingerprints. Buckets must be complete and sorted."""
    masks, bits, fingerprints = entries
    bucket_ids = np.append(
        np.cumsum(np.append(True, (masks[1:] != masks[:-1]) | (bits[1:] != bits[:-1]))),
        -1,
    )
    distinct, nodes = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(distinct))
    left = np.arange(len(fingerprints))
    offset = 1
    while len(left := left[bucket_ids[left] == bucket_ids[left + offset]]):
        diff_bits = (fingerprints[left] ^ fingerprints[left + offset]).view(np.uint64)
        matches = left[np.bitwise_count(diff_bits) <= max_distance]
        _union_sets(roots, nodes[matches], nodes[matches + offset])
        offset += 1
    has_parent = roots != np.arange(len(roots))
    return pa.record_batch(
        {"one": distinct[has_parent], "other": distinct[roots[has_parent]]}
    )


def _link_bucket_batches(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pending = np.zeros((3, 0), np.int64)
    for batch in batches:
        entries = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        in_last_bucket = (entries[:2] == entries[:2, -1:]).all(axis=0)
        yield _build_spanning_forest(entries[:, ~in_last_bucket], max_distance)
        pending = entries[:, in_last_bucket]
    yield _build_spanning_forest(pending, max_distance)


def find_near_duplicate_edges(
    fingerprints: DataFrame, config: SimHash = SimHash()
) -> DataFrame:
    """Return edges (`one`, `other`) with the same connected components as the full set of near-duplicate pairs.

    `fingerprints` must be distinct and materialized.
    """
    num_fingerprints = fingerprints.count()
    masks = build_block_masks(num_fingerprints, config.max_distance)
    # Each 8-byte fingerprint explodes to one row per mask, so partitioning by input size would give far too few tasks.
    num_partitions = max(
        fingerprints.sparkSession.sparkContext.defaultParallelism,
        num_fingerprints * len(masks) // _ENTRIES_PER_TASK,
    )
    entries = _assign_buckets(
        fingerprints.repartition(num_partitions),
        f"array({', '.join(f'{mask}L' for mask in masks)})",
    )
    levels = []
    while not (
        oversized := materialize(_find_oversized_buckets(entries, config))
    ).isEmpty():
        joined = lookup_join(entries, hint_build_side(oversized), _BUCKET_KEY)
        levels.append(joined.where("finer IS NULL"))
        entries = materialize(_assign_buckets(joined, "finer").distinct())
    edges_by_level = [
        level.select(*_BUCKET_KEY, "fingerprint")
        .repartition(*_BUCKET_KEY)
        .sortWithinPartitions("bits", "mask", "fingerprint")
        .mapInArrow(
            partial(_link_bucket_batches, config.max_distance),
            "one bigint, other bigint",
        )
        for level in (*levels, entries)
    ]
    return reduce(DataFrame.union, edges_by_level)


def _assign_clusters(wrapped: DataFrame, config: SimHash) -> DataFrame:
    """Return each row's `key` and `fingerprint`, with the smallest key in its cluster as `first`."""
    fingerprint = map_texts(
        lambda: partial(_compute_fingerprints, config.shingle_words),
        "bigint",
        "row.text",
    )
    fingerprinted = materialize(wrapped.select("key", fingerprint.alias("fingerprint")))
    nodes = materialize(fingerprinted.select("fingerprint").distinct())
    labels = connected_components(
        find_near_duplicate_edges(nodes, config), "one", "other"
    ).toDF("fingerprint", "component")
    labelled = lookup_join(
        fingerprinted, hint_build_side(materialize(labels)), ["fingerprint"]
    )
    members = materialize(
        derive(labelled, component="coalesce(component, fingerprint)")
    )
    return lookup_join(
        members,
        members.groupBy("component").agg(*named(first="min(key)")),
        ["component"],
    )


def cluster_near_duplicates(docs: DataFrame, config: SimHash = SimHash()) -> DataFrame:
    """Return each document's `doc_id`, bigint `fingerprint` and `component_id`, the smallest id in its cluster.

    Only A-Z are lowercased. Every shingle, including duplicates, is hashed with XXH64. A fingerprint bit is set if it
    is set in more than half of the hashes, so a tie gives 0. A text shorter than a shingle is treated as one shingle.
    A null or blank text has fingerprint 0, which is matched like any other. Texts are never truncated.

    Duplicate rows are preserved. `component_id` is null only if every id in the cluster is null. Other columns are
    ignored, and empty input returns no rows.
    """
    clusters = _assign_clusters(
        wrap_rows(docs, ["doc_id", "text"], key=_ROW_KEY), config
    )
    return clusters.selectExpr(
        "key.doc_id", "fingerprint", "first.doc_id AS component_id"
    )


def drop_near_duplicates(docs: DataFrame, config: SimHash = SimHash()) -> DataFrame:
    """Keep only the row with the smallest id in each `cluster_near_duplicates` cluster, preserving its columns.

    Ties are broken by the hash of the text, then by the remaining columns.
    """
    wrapped = wrap_rows(docs, ["doc_id", "text"], key=_ROW_KEY)
    key_counts = (
        _assign_clusters(wrapped, config)
        .groupBy("key", *named(stays="key = first"))
        .count()
    )
    duplicate_keys = materialize(key_counts.where("count > 1 OR NOT stays"))
    deduplicated = wrapped.join(
        hint_build_side(duplicate_keys.select("key")), "key", "left_anti"
    ).select("row")
    if not (tied_keys := duplicate_keys.where("stays").select("key")).isEmpty():
        tied_rows = wrapped.join(hint_build_side(tied_keys), "key", "left_semi")
        deduplicated = deduplicated.union(
            tied_rows.groupBy("key")
            .agg(*named(row="min_by(row, to_json(row))"))
            .select("row")
        )
    return unwrap_rows(deduplicated)
