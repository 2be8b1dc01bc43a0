"""An inverted file (IVF) index of randomly rotated vectors, stored in blocks of dimensions.

The index has about sqrt(rows) inverted lists at any scale. Coarse clusters (regions) are fitted on a bounded sample. If
that yields too few, executors subdivide each region into lists. Each vector is assigned to the nearest list in its
nearest region. Lists are hash-partitioned by id into cells of bounded size, so heavily duplicated vectors do not create
a hot key.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lotledger.errors import InputError
from lotledger.functions.columns import derive, named
from lotledger.jobs.outputs import Outputs, new_run
from lotledger.llm.arrays import hash_columns, run_start_mask, run_starts_and_lengths
from lotledger.llm.rows import bounded_sample, coalesce_if_small, settle, hash_uniform
from lotledger.llm.texts import lengths_to_offsets
from lotledger.schemas import require_columns
from lotledger.sources.scratch import materialize

_KMEANS_ITERATIONS = 10
_POINTS_PER_CENTROID = 16
_CALIBRATION_QUERIES = 400
# Maximum number of elements in a distance matrix.
_MAX_MATRIX_ELEMENTS = 1 << 17


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building an index.

    At most `sample_rows` vectors are collected to the driver or into a single task. Some are used as brute-force
    queries against the full table to calibrate how many lists a query must probe to reach `target_recall` on its top
    `neighbours`. Every task holds all centroids, which are limited to about `centroid_numbers` components in total; at
    64 dimensions that is enough for 17 billion rows. A cell holds up to about `cell_numbers` components, and no more
    than twice the average list size.
    """

    sample_rows: int = 20_000
    neighbours: int = 10
    target_recall: float = 0.97
    block_dimensions: int = 16
    cell_numbers: int = 65_536
    centroid_numbers: int = 1 << 23
    seed: int = 0


@dataclass(frozen=True)
class IndexMetadata:
    """Index metadata sent to every task. The list `centroids` for region i start at `first_lists[i]`."""

    rotation: np.ndarray
    regions: np.ndarray
    first_lists: np.ndarray
    centroids: np.ndarray
    block_dimensions: int
    probes: int = 1

    def blocks(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Rotate vectors and split them into column blocks, each contiguous in memory."""
        split_points = range(
            self.block_dimensions, len(self.rotation), self.block_dimensions
        )
        return [
            np.ascontiguousarray(block)
            for block in np.hsplit(vectors @ self.rotation, split_points)
        ]

    def lists_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the inverted list id for each vector."""
        region_ids = _find_nearest_centroids(vectors, self.regions)
        list_ids = self.first_lists[region_ids]
        order = np.argsort(region_ids)
        for start, length in zip(
            *run_starts_and_lengths(run_start_mask(region_ids[order]))
        ):
            row_indices = order[start : start + length]
            list_start, list_stop = self.first_lists[region_ids[row_indices[0]] :][:2]
            if list_stop - list_start > 1:
                list_ids[row_indices] += _find_nearest_centroids(
                    vectors[row_indices], self.centroids[list_start:list_stop]
                )
        return list_ids


@dataclass(frozen=True)
class VectorIndex:
    """Index metadata, persisted `cells` (`cell`, `ids`, `blocks`, `originals`), and per-list row and cell counts."""

    geometry: IndexMetadata
    cells: DataFrame
    list_rows: np.ndarray
    list_shards: np.ndarray


class TopKNeighbours:
    """Running top-k results per query: the lowest `scores` in ascending order and the corresponding `ids`."""

    def __init__(self, num_queries: int, neighbours: int):
        self.scores = np.full((num_queries, neighbours), np.inf)
        self.ids = np.zeros((num_queries, neighbours), np.int64)

    def offer(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge candidates into the top-k results of their respective queries."""
        affected_queries = np.unique(query_indices)
        k = self.ids.shape[1]
        query_indices = np.append(np.repeat(affected_queries, k), query_indices)
        scores = np.append(self.scores[affected_queries], scores)
        ids = np.append(self.ids[affected_queries], ids)
        order = np.lexsort((ids, scores, query_indices))
        top_k = order[
            np.searchsorted(query_indices[order], affected_queries)[:, None]
            + np.arange(k)
        ]
        self.scores[affected_queries], self.ids[affected_queries] = (
            scores[top_k],
            ids[top_k],
        )


def select_valid_vectors(embeddings_df: DataFrame) -> DataFrame:
    """Return `vec_id` and `vector` for rows with a non-null id and a finite, non-zero vector.

    Rows are deduplicated by id, keeping the lexicographically smallest valid vector.
    """
    dtype = dict(
        require_columns(embeddings_df, ["vec_id", "embedding"], "embeddings").dtypes
    )["embedding"]
    vector_expr = (
        "embedding" if dtype == "array<float>" else "cast(embedding AS array<double>)"
    )
    vectors_df = embeddings_df.select(
        *named(vec_id="bigint(vec_id)", vector=vector_expr)
    )
    is_finite = "forall(vector, x -> coalesce(abs(x) < double('inf'), false))"
    valid_df = vectors_df.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )
    return valid_df.groupBy("vec_id").agg(*named(vector="min(vector)"))


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert a column of equal-length vectors to a float64 matrix with one vector per row."""
    combined = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return (
        combined.flatten().to_numpy().astype(float, copy=False).reshape(-1, dimensions)
    )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances between the rows of two matrices, subject to rounding error."""
    return (left**2).sum(axis=1)[:, None] - 2 * left @ right.T + (right**2).sum(axis=1)


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = np.array_split(
        vectors, len(vectors) * len(centroids) // _MAX_MATRIX_ELEMENTS + 1
    )
    return np.concatenate(
        [squared_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
    )


def _fit_kmeans(points: np.ndarray, num_clusters: int) -> np.ndarray:
    centroids = np.unique(points[: max(num_clusters, 1)], axis=0)
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _find_nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        sizes = np.bincount(assignments, minlength=len(centroids))
        centroids = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _assign_regions(
    regions: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column(
            "region",
            pa.array(
                _find_nearest_centroids(
                    to_matrix(batch["vector"], regions.shape[1]), regions
                )
            ),
        )


def _fit_region_centroids(
    vectors_df: DataFrame,
    regions: np.ndarray,
    sample_fraction: float,
    settings: IndexSettings,
) -> list[np.ndarray]:
    """Sample `sample_fraction` of the vectors, group them by region, and fit each region's list centroids on executors."""

    def fit_region(points: pa.Table) -> pa.Table:
        shuffled = to_matrix(points.sort_by("draw")["vector"], regions.shape[1])
        centroids = _fit_kmeans(shuffled, round(len(points) / _POINTS_PER_CENTROID))
        return pa.table(
            {"region": points["region"][:1], "centroids": [centroids.tobytes()]}
        )

    sampled_df = derive(
        vectors_df, draw=hash_uniform(str(settings.seed + 1), "vec_id")
    ).where(f"draw < {sample_fraction}D")
    schema = derive(sampled_df, region="0L").schema
    assigned_df = materialize(
        sampled_df.mapInArrow(partial(_assign_regions, regions), schema)
    )
    with_counts_df = assigned_df.join(assigned_df.groupBy("region").count(), "region")
    downsampled_groups = with_counts_df.where(
        f"draw * count < {sample_fraction * settings.sample_rows}D"
    ).groupBy("region")
    centroids_by_region = dict(
        downsampled_groups.applyInArrow(
            fit_region, "region long, centroids binary"
        ).collect()
    )
    return [
        np.frombuffer(centroids_by_region.get(region_id, centre)).reshape(
            -1, len(centre)
        )
        for region_id, centre in enumerate(regions)
    ]


def _fit_index_metadata(
    vectors_df: DataFrame,
    training_vectors: np.ndarray,
    num_rows: int,
    settings: IndexSettings,
) -> IndexMetadata:
    dimensions = training_vectors.shape[1]
    max_regions = len(training_vectors) // _POINTS_PER_CENTROID
    num_lists = min(math.isqrt(num_rows), settings.centroid_numbers // dimensions)
    regions = _fit_kmeans(training_vectors, min(num_lists, max_regions))
    centroids_by_region = list(regions[:, None])
    if num_rows > settings.sample_rows and num_lists > max_regions:
        centroids_by_region = _fit_region_centroids(
            vectors_df, regions, _POINTS_PER_CENTROID * num_lists / num_rows, settings
        )
    rotation, _ = np.linalg.qr(
        np.random.default_rng(settings.seed).standard_normal((dimensions, dimensions))
    )
    list_offsets = lengths_to_offsets(
        np.array([len(centroids) for centroids in centroids_by_region])
    )
    return IndexMetadata(
        rotation,
        regions,
        list_offsets,
        np.concatenate(centroids_by_region),
        settings.block_dimensions,
    )


def _collect_calibration_stats(
    geometry: IndexMetadata,
    trials: pa.Table,
    neighbours: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the list ids and squared distances of each `trial` query's nearest neighbours in this partition.

    Additional rows with a null `trial` hold the partition's row count for each non-empty list.
    """
    queries = to_matrix(trials["vector"], len(geometry.rotation))
    query_ids = trials["vec_id"].to_numpy()[:, None]
    counts = np.zeros(len(geometry.centroids), np.int64)
    top_k = TopKNeighbours(len(queries), neighbours)
    batch_size = _MAX_MATRIX_ELEMENTS // _CALIBRATION_QUERIES
    for batch in (
        batch[start : start + batch_size]
        for batch in batches
        for start in range(0, len(batch), batch_size)
    ):
        vectors = to_matrix(batch["vector"], len(geometry.rotation))
        list_ids = geometry.lists_of(vectors)
        counts += np.bincount(list_ids, minlength=len(counts))
        distances = squared_distances(queries, vectors)
        candidates = np.nonzero(
            (distances < top_k.scores[:, -1:])
            & (query_ids != batch["vec_id"].to_numpy())
        )
        top_k.offer(candidates[0], distances[candidates], list_ids[candidates[1]])
    matches = np.nonzero(top_k.scores < np.inf)
    nonempty_lists = np.flatnonzero(counts)
    yield pa.record_batch(
        {
            "list": top_k.ids[matches],
            "trial": matches[0],
            "amount": top_k.scores[matches],
        }
    )
    yield pa.record_batch(
        {
            "list": nonempty_lists,
            "trial": pa.nulls(len(nonempty_lists), pa.int64()),
            "amount": counts[nonempty_lists] * 1.0,
        }
    )


def _calibrate_index(
    vectors_df: DataFrame,
    geometry: IndexMetadata,
    trials: pa.Table,
    settings: IndexSettings,
) -> tuple[np.ndarray, int]:
    """Compute the row count per list and the number of lists to probe in a single pass over the vectors."""
    collect_stats = partial(
        _collect_calibration_stats, geometry, trials, settings.neighbours
    )
    stats_df = coalesce_if_small(
        materialize(
            vectors_df.mapInArrow(collect_stats, "list long, trial long, amount double")
        )
    )
    list_sizes = np.zeros(len(geometry.centroids), np.int64)
    for list_id, num_rows in (
        stats_df.where("trial IS NULL").groupBy("list").sum("amount").collect()
    ):
        list_sizes[list_id] = num_rows
    rank_expr = "row_number() OVER (PARTITION BY trial ORDER BY amount, list)"
    ground_truth = (
        derive(stats_df.where("trial IS NOT NULL"), place=rank_expr)
        .where(f"place <= {settings.neighbours}")
        .toArrow()
    )
    if len(trials) <= settings.neighbours:
        return list_sizes, len(list_sizes)
    required_probes = []
    for query_index, query in enumerate(
        to_matrix(trials["vector"], len(geometry.rotation))
    ):
        (distances,) = squared_distances(query[None], geometry.centroids)
        list_ids = ground_truth["list"].to_numpy()[
            ground_truth["trial"].to_numpy() == query_index
        ]
        required_probes += (distances <= distances[list_ids, None]).sum(axis=1).tolist()
    return list_sizes, int(
        np.quantile(required_probes, settings.target_recall, method="higher")
    )


def _assign_cells(
    geometry: IndexMetadata, shards: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    cell_offsets = lengths_to_offsets(shards)
    for batch in batches:
        list_ids = geometry.lists_of(to_matrix(batch["vector"], len(geometry.rotation)))
        hashes = hash_columns(batch["vec_id"].to_numpy(), 0).view(np.int64)
        yield batch.append_column(
            "cell", pa.array(cell_offsets[list_ids] + hashes % shards[list_ids])
        )


def _build_cell(geometry: IndexMetadata, rows: pa.Table) -> pa.Table:
    """Pack a cell's vectors into one row.

    Original vectors keep their precision. Blocks are only used for pruning, so float32 is usually sufficient.
    """
    originals = rows["vector"].combine_chunks().flatten()
    vectors = to_matrix(rows["vector"], len(geometry.rotation))
    dtype = np.float32 if np.abs(np.log10(np.abs(vectors).max())) < 30 else np.float64
    columns = {
        "ids": [rows["vec_id"].to_numpy().tobytes()],
        "blocks": [
            [block.astype(dtype).tobytes() for block in geometry.blocks(vectors)]
        ],
        "originals": [originals.to_numpy().tobytes()],
    }
    return pa.table({"cell": rows["cell"][:1], **columns})


def _build_index_for_dimension(
    vectors_df: DataFrame, dimensions: int, num_rows: int, settings: IndexSettings
) -> VectorIndex:
    sample = bounded_sample(
        vectors_df, "vec_id", settings.sample_rows, settings.seed
    ).toArrow()
    training_vectors = (
        to_matrix(sample["vector"], dimensions)[::2]
        if num_rows
        else np.ones((1, dimensions))
    )
    geometry = _fit_index_metadata(vectors_df, training_vectors, num_rows, settings)
    calibration_queries = sample.take(
        np.arange(1, len(sample), 2)[:_CALIBRATION_QUERIES]
    )
    list_sizes, num_probes = _calibrate_index(
        vectors_df, geometry, calibration_queries, settings
    )
    rows_per_cell = max(
        1, min(settings.cell_numbers // dimensions, 2 * num_rows // len(list_sizes))
    )
    list_shards = list_sizes // rows_per_cell + 1
    assigned_df = vectors_df.mapInArrow(
        partial(_assign_cells, geometry, list_shards),
        derive(vectors_df, cell="0L").schema,
    )
    cells_df = assigned_df.groupBy("cell").applyInArrow(
        lambda cell: _build_cell(geometry, cell),
        "cell long, ids binary, blocks array<binary>, originals binary",
    )
    return VectorIndex(
        replace(geometry, probes=num_probes), settle(cells_df), list_sizes, list_shards
    )


def _count_by_dimension(vectors_df: DataFrame) -> dict[int, int]:
    return dict(
        sorted(vectors_df.groupBy(*named(dimensions="size(vector)")).count().collect())
    )


def build_index(
    embeddings_df: DataFrame, settings: IndexSettings = IndexSettings()
) -> VectorIndex:
    """Build an index over all vectors returned by `select_valid_vectors`.

    Mixed dimensions raise an `InputError` that lists them; use `build_indexes` for such input.
    """
    valid_df = settle(select_valid_vectors(embeddings_df))
    counts_by_dimension = _count_by_dimension(valid_df) or {1: 0}
    if len(counts_by_dimension) > 1:
        raise InputError(
            f"embeddings have the lengths {', '.join(map(str, counts_by_dimension))}, but an index holds only one"
        )
    return _build_index_for_dimension(
        valid_df, *counts_by_dimension.popitem(), settings
    )


def build_indexes(
    embeddings_df: DataFrame, settings: IndexSettings = IndexSettings()
) -> list[VectorIndex]:
    """Build one index per dimension among the valid vectors, since distance is undefined across dimensions."""
    valid_df = settle(select_valid_vectors(embeddings_df))
    counts_by_dimension = _count_by_dimension(valid_df) or {1: 0}
    return [
        _build_index_for_dimension(
            valid_df.where(f"size(vector) = {dimensions}"),
            dimensions,
            num_rows,
            settings,
        )
        for dimensions, num_rows in counts_by_dimension.items()
    ]


def save_index(index: VectorIndex, location: str) -> None:
    """Publish an index as a new version at `location`. An unsaved index is lost when the Spark application ends."""
    spark = index.cells.sparkSession
    metadata = vars(index.geometry) | {
        "list_rows": index.list_rows,
        "list_shards": index.list_shards,
    }
    row = {name: np.asarray(values).tolist() for name, values in metadata.items()}
    with new_run(spark, location) as run:
        run.save(
            cells=index.cells,
            outline=spark.createDataFrame(pa.Table.from_pylist([row])),
        )


def load_index(spark: SparkSession, location: str) -> VectorIndex:
    """Load the latest index saved at `location`. Cells are read lazily at search time."""
    outputs = Outputs.current(spark, location)
    row = outputs["outline"].first().asDict()
    metadata = {
        name: np.array(value) if isinstance(value, list) else value
        for name, value in row.items()
    }
    list_stats = metadata.pop("list_rows"), metadata.pop("list_shards")
    return VectorIndex(IndexMetadata(**metadata), outputs["cells"], *list_stats)
