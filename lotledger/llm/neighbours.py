"""Approximate nearest neighbour search with adaptive dimension sampling (Gao and Long, SIGMOD 2023).

After a random rotation, the fraction of a squared distance that lies in the first d of D dimensions follows a beta
distribution with parameters d/2 and (D - d)/2, regardless of the data. After each block of dimensions, a candidate's
partial distance is used to test the hypothesis that it is within the query's current radius, so most are pruned early.

A search runs in two passes (waves). The first scans the nearest inverted lists to set each query's radius, and the
second scans the remaining probed lists using that radius. Each task receives a section of consecutive cells and a
bounded batch of the queries that probe any of them. It tightens each query's radius after every cell and returns at
most k candidates per query.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lotledger.distributed.joins import lookup_join
from lotledger.functions.columns import derive, named, union_by_name
from lotledger.llm.arrays import expand_ranges, run_start_mask
from lotledger.llm.rows import coalesce_if_small, hint_build_side, settle
from lotledger.llm.texts import lengths_to_offsets
from lotledger.llm.vector_index import (
    IndexMetadata,
    TopKNeighbours,
    VectorIndex,
    to_matrix,
    squared_distances,
    select_valid_vectors,
)
from lotledger.sources.scratch import materialize

_FIRST_WAVE_FRACTION = 1 / 16
_PAIRS_PER_CHUNK = 32_768
# Upper bound on the rounding error in rotated distances, relative to the vectors' squared norms.
_ROUNDING_TOLERANCE = 1e-6
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class SearchConfig:
    """Configuration for a search that returns `neighbours` results per query.

    `significance` bounds the probability that a single test prunes a true neighbour. `probes` overrides the index's
    default number of lists to probe. Each task compares `batch_cells` cells with about `batch_queries` queries; larger
    batches use more memory but shuffle less data.
    """

    neighbours: int = 10
    significance: float = 0.002
    probes: int | None = None
    batch_cells: int = 16
    batch_queries: int = 16_384


def critical_distance_ratios(
    dimensions: int, block_dimensions: int, significance: float
) -> list[float]:
    """Return the critical ratio of partial to total squared distance after each block, at level `significance`."""
    grid = np.linspace(0, 1, 4097)
    midpoints, shares = (grid[1:] + grid[:-1]) / 2, []
    for scanned_dims in range(block_dimensions, dimensions, block_dimensions):
        log_density = (scanned_dims / 2 - 1) * np.log(midpoints) + (
            (dimensions - scanned_dims) / 2 - 1
        ) * np.log1p(-midpoints)
        tail_mass = np.cumsum(np.exp(log_density - log_density.max())[::-1])[::-1]
        shares.append(grid[np.count_nonzero(tail_mass >= significance * tail_mass[0])])
    return [*shares, 1.0]


def _route_queries(
    geometry: IndexMetadata,
    list_rows: np.ndarray,
    list_shards: np.ndarray,
    search: SearchConfig,
    first_wave: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and `section`, with the `cells` to probe in this wave.

    The first wave always covers enough rows for a full top-k result.
    """
    num_probes = search.probes or geometry.probes
    chunk_size = max(8, _PAIRS_PER_CHUNK // len(list_rows))
    cell_offsets = lengths_to_offsets(list_shards)
    for batch in (
        batch[start : start + chunk_size]
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    ):
        nearest_lists = squared_distances(
            to_matrix(batch["vector"], len(geometry.rotation)), geometry.centroids
        ).argsort(axis=1)
        ranks = np.arange(len(list_rows))
        preceding_rows = (
            list_rows[nearest_lists].cumsum(axis=1) - list_rows[nearest_lists]
        )
        in_first_wave = (ranks < num_probes * _FIRST_WAVE_FRACTION) | (
            preceding_rows <= search.neighbours
        )
        is_probed = np.zeros_like(in_first_wave)
        np.put_along_axis(
            is_probed,
            nearest_lists,
            in_first_wave if first_wave else ~in_first_wave & (ranks < num_probes),
            axis=1,
        )
        query_idx, list_idx = np.nonzero(is_probed)
        query_idx = np.repeat(query_idx, list_shards[list_idx])
        cells = expand_ranges(cell_offsets[list_idx], list_shards[list_idx])
        sections = cells // search.batch_cells
        run_starts = np.flatnonzero(run_start_mask(query_idx, sections))
        routed_batch = batch.take(query_idx[run_starts]).append_column(
            "section", pa.array(sections[run_starts])
        )
        yield routed_batch.append_column(
            "cells", pa.ListArray.from_arrays(np.append(run_starts, len(cells)), cells)
        )


def prune_candidate_pairs(
    query_blocks: list[np.ndarray],
    candidate_blocks: list[np.ndarray],
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of the pairs that are not pruned.

    A pair is kept if its partial squared distance is within `thresholds[block, query]` after every block.
    """
    partial_sums = squared_distances(query_blocks[0], candidate_blocks[0])
    query_idx, candidate_idx = np.nonzero(partial_sums <= thresholds[0][:, None])
    partial_sums = partial_sums[query_idx, candidate_idx]
    for query_block, candidate_block, threshold in zip(
        query_blocks[1:], candidate_blocks[1:], thresholds[1:]
    ):
        differences = query_block[query_idx] - candidate_block[candidate_idx]
        partial_sums += np.einsum("ij,ij->i", differences, differences)
        keep_idx = np.flatnonzero(partial_sums <= threshold[query_idx])
        query_idx = query_idx[keep_idx]
        candidate_idx = candidate_idx[keep_idx]
        partial_sums = partial_sums[keep_idx]
    return query_idx, candidate_idx


def _unpack_cell(
    cell: dict, dimensions: int
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Deserialize a cell's ids, original vectors and blocks, inferring the float precision from the byte length."""
    ids = np.frombuffer(cell["ids"], np.int64)

    def decode_matrices(buffers: Sequence[bytes]) -> list[np.ndarray]:
        dtype = f"f{sum(map(len, buffers)) // (len(ids) * dimensions)}"
        return [
            np.frombuffer(buffer, dtype).astype(float).reshape(len(ids), -1)
            for buffer in buffers
        ]

    return ids, decode_matrices([cell["originals"]])[0], decode_matrices(cell["blocks"])


def _scan_section(
    geometry: IndexMetadata,
    shares: list[float],
    neighbours: int,
    section: pa.Table,
    batch: pa.Table,
) -> pa.Table:
    if not len(batch):
        return _RESULT_SCHEMA.empty_table()
    query_ids = batch["query_id"].to_numpy()
    queries = to_matrix(batch["vector"], len(geometry.rotation))
    query_blocks = geometry.blocks(queries)
    query_sq_norms = (queries**2).sum(axis=1)
    radii = batch["radius"].to_numpy()
    cells_by_query = batch["cells"].combine_chunks()
    top_k = TopKNeighbours(len(batch), neighbours)
    probe_query_idx = np.repeat(np.arange(len(batch)), cells_by_query.value_lengths())
    probe_cells = cells_by_query.flatten().to_numpy()
    for cell in section.sort_by("cell").to_pylist():
        ids, vectors, blocks = _unpack_cell(cell, queries.shape[1])
        cell_query_idx = probe_query_idx[probe_cells == cell["cell"]]
        max_sq_norm = (vectors**2).sum(axis=1).max()
        for chunk in np.array_split(
            cell_query_idx, len(cell_query_idx) * len(ids) // _PAIRS_PER_CHUNK + 1
        ):
            current_radii = np.minimum(radii[chunk], top_k.scores[chunk, -1])
            thresholds = np.outer(shares, current_radii**2) + _ROUNDING_TOLERANCE * (
                query_sq_norms[chunk] + max_sq_norm
            )
            query_idx, candidate_idx = prune_candidate_pairs(
                [block[chunk] for block in query_blocks], blocks, thresholds
            )
            is_not_self = query_ids[chunk[query_idx]] != ids[candidate_idx]
            query_idx = chunk[query_idx[is_not_self]]
            candidate_idx = candidate_idx[is_not_self]
            top_k.offer(
                query_idx,
                np.sqrt(
                    ((queries[query_idx] - vectors[candidate_idx]) ** 2).sum(axis=1)
                ),
                ids[candidate_idx],
            )
    result_idx = np.nonzero(top_k.scores < np.inf)
    return pa.table(
        [query_ids[result_idx[0]], top_k.ids[result_idx], top_k.scores[result_idx]],
        _RESULT_SCHEMA,
    )


def _run_search_wave(
    index: VectorIndex, queries: DataFrame, search: SearchConfig, first_wave: bool
) -> DataFrame:
    geometry = index.geometry
    route = partial(
        _route_queries, geometry, index.list_rows, index.list_shards, search, first_wave
    )
    schema = derive(queries, section="0L", cells="array(0L, NULL)").schema
    routed_df = materialize(queries.mapInArrow(route, schema))
    batches = named(batches=f"ceil(count(*) / {search.batch_queries})")
    batch_counts_df = hint_build_side(
        coalesce_if_small(routed_df).groupBy("section").agg(*batches)
    )
    probes_df = derive(
        lookup_join(routed_df, batch_counts_df, ["section"]),
        batch="pmod(xxhash64(query_id), batches)",
    )
    probed_cells_df = derive(
        index.cells, section=f"cell div {search.batch_cells}"
    ).join(batch_counts_df, "section")
    replicated_cells_df = derive(
        probed_cells_df, batch="explode(sequence(0, batches - 1))"
    )
    shares = critical_distance_ratios(
        len(geometry.rotation), geometry.block_dimensions, search.significance
    )
    cogrouped = replicated_cells_df.groupBy("section", "batch").cogroup(
        probes_df.drop("batches").groupBy("section", "batch")
    )
    scan = partial(_scan_section, geometry, shares, search.neighbours)
    return cogrouped.applyInArrow(
        lambda section, batch: scan(section, batch),
        "query_id long, vec_id long, score double",
    )


def _select_top_k(candidates_df: DataFrame, neighbours: int) -> DataFrame:
    rank = named(
        rank="row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id)"
    )
    return candidates_df.select("query_id", *rank, "vec_id", "score").where(
        f"rank <= {neighbours}"
    )


def nearest_neighbours(
    index: VectorIndex, queries: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each query's approximate nearest neighbours, excluding self-matches.

    `queries` must have `vec_id` and `embedding` columns. The result has `query_id`, `rank`, `vec_id` and `score`, where
    the score is the double-precision Euclidean distance between the original vectors. Ties are broken by ascending id.
    If the index has too few rows, a query gets all rows other than itself.

    Rows with a null id or a null, empty, zero or non-finite vector are excluded. A query whose dimension differs from
    the index's has no candidates. Duplicate rows count once, other columns are ignored, and empty input on either side
    returns no rows.
    """
    valid_df = select_valid_vectors(queries).where(
        f"size(vector) = {len(index.geometry.rotation)}"
    )
    query_vectors_df = materialize(valid_df.withColumnRenamed("vec_id", "query_id"))
    first_wave_df = settle(
        _select_top_k(
            _run_search_wave(
                index, derive(query_vectors_df, radius="double('inf')"), search, True
            ),
            search.neighbours,
        )
    )
    radii_df = first_wave_df.where(f"rank = {search.neighbours}").selectExpr(
        "query_id", "score AS radius"
    )
    second_wave_df = _run_search_wave(
        index,
        query_vectors_df.join(hint_build_side(radii_df), "query_id"),
        search,
        False,
    )
    return _select_top_k(
        first_wave_df.drop("rank").unionByName(second_wave_df), search.neighbours
    )


def nearest_neighbours_by_dimension(
    indexes: Sequence[VectorIndex],
    queries: DataFrame,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Run `nearest_neighbours` for each query on the index of matching dimension, as returned by `build_indexes`."""
    return union_by_name(
        *(nearest_neighbours(index, queries, search) for index in indexes)
    )


def measure_recall(
    index: VectorIndex, queries: DataFrame, search: SearchConfig = SearchConfig()
) -> float:
    """Return recall@k against an exact search that probes every list and never prunes a true neighbour."""
    exact_df = nearest_neighbours(
        index, queries, replace(search, probes=len(index.list_rows), significance=0)
    )
    approx_df = nearest_neighbours(index, queries, search).selectExpr(
        "query_id", "vec_id", "1 AS hit"
    )
    return (
        exact_df.join(approx_df, ["query_id", "vec_id"], "left")
        .selectExpr("coalesce(avg(nvl(hit, 0)), 1D)")
        .first()[0]
    )
