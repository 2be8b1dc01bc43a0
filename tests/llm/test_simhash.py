"""Test SimHash clustering against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from lotledger.llm import queries, simhash
from lotledger.llm.simhash import (
    SimHash,
    build_block_masks,
    find_near_duplicate_edges,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.builders import override_block_size
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    make_docs_df,
    make_edge_case_table,
    prose,
    collect_records,
    saved,
)

ALL_BITS = 2**64 - 1


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & (1 << bit)) > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints: set[int]) -> list[tuple[int, int]]:
    return [
        pair
        for pair in combinations(fingerprints, 2)
        if ((pair[0] ^ pair[1]) & ALL_BITS).bit_count() <= 4
    ]


def find_connected_components(
    nodes: set[int], edges: list[tuple[int, int]]
) -> dict[int, frozenset[int]]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def test_query_matches_brute_force(spark, sample_tables, tmp_path):
    for data_dir in (sample_tables, saved(tmp_path, documents=make_edge_case_table())):
        docs = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
        doc_fingerprints = [
            (doc["doc_id"], reference_fingerprint(doc["text"])) for doc in docs
        ]
        distinct_fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
        components = find_connected_components(
            distinct_fingerprints, find_near_duplicate_pairs(distinct_fingerprints)
        )
        docs_with_id = [
            (doc_id, fingerprint)
            for doc_id, fingerprint in doc_fingerprints
            if doc_id is not None
        ]
        min_doc_ids = {
            components[fingerprint]: doc_id
            for doc_id, fingerprint in sorted(docs_with_id, reverse=True)
        }
        expected = [
            (doc_id, f"{value:016x}", min_doc_ids.get(components[value]))
            for doc_id, value in doc_fingerprints
        ]
        assert_same_rows(queries.near_duplicates(spark, data_dir), expected)


@pytest.mark.parametrize("bucket_rows", [2048, 128, 40])
def test_skewed_buckets_preserve_connectivity_without_emitting_all_pairs(
    spark, bucket_rows
):
    rng, centre = random.Random(1), 0x8123456789ABCDEF
    dense_cluster = {
        centre ^ sum(1 << bit for bit in rng.sample(range(0, 64, 7), 4))
        for _ in range(400)
    }
    sparse_cluster = {
        centre ^ sum(1 << bit for bit in rng.sample(range(40, 64), 6))
        for _ in range(500)
    }
    values = np.array(
        [*(dense_cluster | sparse_cluster), 0, 15, 255, 0x1F00], np.uint64
    ).view(np.int64)
    edges = collect_rows(
        find_near_duplicate_edges(
            spark.createDataFrame(pa.table({"fingerprint": values})),
            SimHash(4, 4, bucket_rows),
        )
    )
    nodes = set(values.tolist())
    assert find_connected_components(nodes, edges) == find_connected_components(
        nodes, find_near_duplicate_pairs(nodes)
    )
    assert len(set(edges)) < len(find_near_duplicate_pairs(nodes)) / 3


def test_sampling_finds_all_oversized_buckets_and_splitting_preserves_connectivity(
    spark,
):
    rng = random.Random(2)
    config = SimHash(bucket_rows=256)
    nodes = {sum(1 << bit for bit in rng.sample(range(30), 4)) for _ in range(2500)}
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": list(nodes)}))
    masks = build_block_masks(len(nodes), 4)
    bucket_sizes = Counter((mask, node & mask) for node in nodes for mask in masks)
    bucketed_df = simhash._assign_buckets(
        fingerprints_df, f"array({', '.join(f'{mask}L' for mask in masks)})"
    )
    oversized = set(
        collect_rows(
            simhash._find_oversized_buckets(bucketed_df, config).select("mask", "bits")
        )
    )
    assert oversized and oversized == {
        bucket for bucket, size in bucket_sizes.items() if size > config.bucket_rows
    }
    assert find_connected_components(
        nodes, collect_rows(find_near_duplicate_edges(fingerprints_df, config))
    ) == find_connected_components(nodes, find_near_duplicate_pairs(nodes))


@pytest.mark.parametrize("fingerprints", [0, 10**9, 10**11])
def test_block_masks_tolerate_four_bit_flips_at_any_scale(fingerprints):
    masks = build_block_masks(fingerprints, 4)
    rng = random.Random(0)
    assert all(
        64 << (mask & ALL_BITS).bit_count() >= fingerprints / 2 for mask in masks
    )
    for _ in range(2000):
        flipped = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flipped == 0 for mask in masks)


def test_clusters_are_unchanged_when_edges_exceed_block_size(spark):
    docs_df = make_docs_df(
        spark, [f"{prose(seed % 3, 400)} {prose(seed, 6)}" for seed in range(120)]
    )
    expected = cluster_near_duplicates(docs_df).toArrow()
    assert len(expected["fingerprint"].unique()) > 30 + len(
        expected["component_id"].unique()
    )
    with override_block_size(spark, 20):
        assert_same_rows(cluster_near_duplicates(docs_df), expected)


def test_keeps_one_document_per_cluster(spark, either_join):
    article = prose(1, 3000)
    texts = [
        prose(2),
        f"{article} more",
        article.replace("th", "TH"),
        *[article] * 200,
        prose(3),
    ]
    assert [
        row["doc_id"]
        for row in collect_records(drop_near_duplicates(make_docs_df(spark, texts)))
    ] == [0, 1, 203]


def test_deduplicates_repeated_rows_and_blank_texts(odd_docs, either_join):
    assert_same_rows(
        drop_near_duplicates(odd_docs), make_edge_case_table().take([0, 3, 4, 6, 7, 8])
    )


def test_empty_input_returns_no_rows(no_docs):
    assert collect_records(cluster_near_duplicates(no_docs)) == []
