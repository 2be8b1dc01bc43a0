"""Tests for nearest neighbour search against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lotledger.errors import InputError
from lotledger.llm import queries
from lotledger.llm.neighbours import (
    SearchConfig,
    critical_distance_ratios,
    measure_recall,
    nearest_neighbours,
    prune_candidate_pairs,
)
from lotledger.llm.vector_index import (
    IndexSettings,
    build_index,
    load_index,
    save_index,
)
from lotledger.sources.scratch import scratch_scope
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import saved


def make_embeddings_table(vectors: list, ids: list | None = None) -> pa.Table:
    columns = {
        "vec_id": range(len(vectors)) if ids is None else ids,
        "embedding": vectors,
    }
    return pa.table(
        columns, pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    )


def brute_force_neighbours(embeddings: pa.Table, query_step: int) -> list[tuple]:
    ids = embeddings["vec_id"].to_pylist()
    vectors = np.array(embeddings["embedding"].to_pylist())
    results = []
    for query_id, query in zip(ids, vectors):
        if query_id % query_step == 0:
            distances = np.linalg.norm(vectors - query, axis=1).tolist()
            candidates = [pair for pair in zip(distances, ids) if pair[1] != query_id]
            results += [
                (query_id, rank, neighbour_id, score)
                for rank, (score, neighbour_id) in enumerate(sorted(candidates)[:10], 1)
            ]
    return results


def compute_recall(actual: list[tuple], expected: list[tuple]) -> float:
    scores = {
        (query_id, neighbour_id): score for query_id, _, neighbour_id, score in actual
    }
    return np.mean(
        [
            scores.get((query_id, neighbour_id)) == pytest.approx(score, 1e-14)
            for query_id, _, neighbour_id, score in expected
        ]
    )


def test_query_recall_is_at_least_90_percent(spark, sample_tables):
    expected = brute_force_neighbours(
        pq.read_table(f"{sample_tables}/embeddings.parquet"), 100
    )
    actual = collect_rows(queries.nearest_embeddings(spark, sample_tables))
    assert len(actual) == len(expected) and compute_recall(actual, expected) >= 0.9


def test_skewed_clusters_need_few_probes_and_keep_cells_small(spark):
    rng = np.random.default_rng(0)
    vectors = 3 * rng.normal(size=(30, 40))[rng.integers(0, 30, 3000)] + rng.normal(
        size=(3000, 40)
    )
    vectors[::3] = vectors[0]
    embeddings = make_embeddings_table(vectors.tolist())
    index = build_index(
        spark.createDataFrame(embeddings),
        IndexSettings(sample_rows=2000, cell_numbers=4000),
    )
    assert (
        index.list_rows.sum() == 3000
        and index.geometry.probes < len(index.list_rows) / 2
    )
    assert index.cells.selectExpr("max(length(ids)) / 8").first()[0] < 150
    queries_df = spark.createDataFrame(embeddings).where("vec_id % 10 = 0")
    config = SearchConfig(batch_cells=3, batch_queries=30)
    recall = compute_recall(
        collect_rows(nearest_neighbours(index, queries_df, config)),
        brute_force_neighbours(embeddings, 10),
    )
    assert recall >= 0.95 and measure_recall(
        index, queries_df, config
    ) == pytest.approx(recall)


def test_list_count_scales_with_input_size_and_probe_fraction_decreases(
    spark, record_property
):
    rng = np.random.default_rng(3)
    probe_fractions = []
    for size in (1500, 7500, 37_500):
        num_clusters = size // 50
        vectors = (
            2 * rng.normal(size=(num_clusters, 8))[rng.integers(0, num_clusters, size)]
        )
        embeddings = make_embeddings_table(
            (vectors + 0.5 * rng.normal(size=vectors.shape)).tolist()
        )
        index = build_index(
            spark.createDataFrame(embeddings),
            IndexSettings(sample_rows=600, block_dimensions=4),
        )
        assert index.list_rows.sum() == size and len(index.list_rows) > 0.8 * math.sqrt(
            size
        )
        probe_fractions.append(index.geometry.probes / len(index.list_rows))
    neighbours_df = nearest_neighbours(
        index, spark.createDataFrame(embeddings).where("vec_id % 1000 = 0")
    )
    recall = compute_recall(
        collect_rows(neighbours_df), brute_force_neighbours(embeddings, 1000)
    )
    record_property("shares_and_recall", (probe_fractions, recall))
    assert (
        probe_fractions[0] > probe_fractions[1] > probe_fractions[2] and recall >= 0.9
    )


def test_vectors_of_different_dimensions_are_searched_separately(spark, tmp_path):
    rng = np.random.default_rng(4)
    low_dim = make_embeddings_table(rng.normal(size=(160, 8)).tolist())
    high_dim = make_embeddings_table(
        rng.normal(size=(140, 16)).tolist(), range(160, 300)
    )
    embeddings = pa.concat_tables([low_dim, high_dim])
    expected = brute_force_neighbours(low_dim, 100) + brute_force_neighbours(
        high_dim, 100
    )
    actual = collect_rows(
        queries.nearest_embeddings(spark, saved(tmp_path, embeddings=embeddings))
    )
    assert len(actual) == 30 and compute_recall(actual, expected) >= 0.9
    with pytest.raises(InputError, match="lengths 8, 16"):
        build_index(spark.createDataFrame(embeddings))


def test_saved_index_loads_after_scratch_cleanup(spark, output):
    embeddings_df = spark.createDataFrame(
        make_embeddings_table(np.random.default_rng(2).normal(size=(400, 24)).tolist())
    )
    queries_df = embeddings_df.where("vec_id % 50 = 0")
    with scratch_scope(spark):
        index = build_index(embeddings_df)
        expected = collect_rows(nearest_neighbours(index, queries_df))
        save_index(index, output)
    assert len(expected) == 80
    assert_same_rows(
        nearest_neighbours(load_index(spark, output), queries_df), expected
    )


def test_prunes_distant_candidates_early_and_close_candidates_rarely():
    directions = np.random.default_rng(1).normal(size=(20_000, 64))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    thresholds = np.array(critical_distance_ratios(64, 16, 0.01))[:, None]

    def compute_pass_rate(distance: float, blocks: int) -> float:
        candidates = np.hsplit(distance * directions, 4)[:blocks]
        return len(
            prune_candidate_pairs(
                np.hsplit(np.zeros((1, 64)), 4), candidates, thresholds
            )[0]
        ) / len(directions)

    assert compute_pass_rate(1, blocks=1) == pytest.approx(0.99, abs=0.003)
    assert (
        compute_pass_rate(0.999, blocks=4) > 0.97
        and compute_pass_rate(1.001, blocks=4) == 0
    )
    assert compute_pass_rate(2, blocks=1) < 0.03


def test_ignores_invalid_rows_and_breaks_ties_by_smallest_id(spark, tmp_path):
    valid_rows = [(0, [1, 0]), (0, [1, 0]), (7, [0, 1]), (3, [0, -1]), (-100, [1, 0])]
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [math.nan, 1],
        [math.inf, 1],
        [1, 2, 3],
    ]
    ids, vectors = zip(
        *valid_rows, (None, [1, 1]), *zip(range(100, 800, 100), invalid_vectors)
    )
    embeddings = make_embeddings_table(vectors, ids)
    for name in ("vector", "list", "score", "query_id"):
        embeddings = embeddings.append_column(name, pa.array(["own"] * len(ids)))
    expected = [
        row
        for query_id, duplicate_id in ((0, -100), (-100, 0))
        for row in (
            (query_id, 1, duplicate_id, 0.0),
            (query_id, 2, 3, math.sqrt(2)),
            (query_id, 3, 7, math.sqrt(2)),
        )
    ]
    assert_same_rows(
        queries.nearest_embeddings(spark, saved(tmp_path, embeddings=embeddings)),
        expected,
    )


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]]])
def test_fewer_than_two_vectors_returns_no_rows(spark, tmp_path, vectors):
    assert (
        collect_rows(
            queries.nearest_embeddings(
                spark, saved(tmp_path, embeddings=make_embeddings_table(vectors))
            )
        )
        == []
    )
