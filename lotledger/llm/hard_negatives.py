"""Mine hard negatives using top-k selection over disjoint score ranges (slots).

Each positive of an anchor needs the top negatives in a window below its own score, and these windows overlap. Their
upper bounds split the score range into disjoint slots. Each task keeps only the top k rows per slot. The top rows below
a bound are the first rows of its slot and the following slots, so one scan gives exact results for all windows.

Anchors are scored against all rows in blocks. Blocks are hash-partitioned by id, so frequent labels and duplicate
vectors do not become hot keys.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lotledger.errors import InputError
from lotledger.functions.columns import derive, named
from lotledger.llm.arrays import run_start_mask, run_starts_and_lengths
from lotledger.schemas import require_columns
from lotledger.sources.scratch import materialize

_SCORES_PER_CHUNK = 1 << 19
_MIN_SCORE = np.iinfo(np.int64).min
_CANDIDATE_SCHEMA = pa.schema(
    dict.fromkeys(["anchor_id", "slot", "vec_id", "score"], pa.int64())
)
_BLOCK_SCHEMA = "block long, ids binary, labels binary, components binary, kind string"


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings: up to `positives` positives per anchor and `negatives` negatives per positive.

    A negative must score between `least_percent` and `most_percent` percent of its positive's score. Components are
    quantized by multiplying by `scale` and rounding down, which makes scores exact. A block holds about `block_numbers`
    components; larger blocks use more memory but shuffle less data.
    """

    positives: int = 5
    negatives: int = 3
    least_percent: int = 50
    most_percent: int = 95
    scale: int = 256
    block_numbers: int = 1 << 22


@dataclass(frozen=True)
class _Scores:
    """The score matrix (`values`) of a batch of `anchors` against a block's rows, which are sorted by `ids`."""

    anchors: pa.RecordBatch
    ids: np.ndarray
    same_label: np.ndarray
    values: np.ndarray


# Selects candidates from a score matrix, returning their anchor indices, block row indices and slots.
_SlotFunction = Callable[[_Scores], tuple[np.ndarray, np.ndarray, np.ndarray]]


def _quantize_embeddings(embeddings: DataFrame, anchors: str, scale: int) -> DataFrame:
    typed_df = require_columns(
        embeddings, ["vec_id", "label", "embedding"], "embeddings"
    ).selectExpr(
        "bigint(vec_id) AS vec_id",
        "bigint(label) AS label",
        "cast(embedding AS array<double>) AS vector",
        f"({anchors}) IS TRUE AS is_anchor",
    )
    valid_df = typed_df.dropna().where(
        "forall(vector, x -> coalesce(abs(x) < double('inf'), false))"
    )
    deduped_df = (
        valid_df.groupBy("vec_id")
        .agg(*named(row="min(struct(label, vector, is_anchor))"))
        .select("vec_id", "row.*")
    )
    return derive(deduped_df, vector=f"transform(vector, x -> floor({scale} * x))")


def _to_padded_matrix(lists: pa.ListArray, fill_value: int) -> np.ndarray:
    """Convert a list column to a matrix, right-padding shorter lists with `fill_value`."""
    lengths = pc.list_value_length(lists).to_numpy()
    matrix = np.full((len(lists), lengths.max()), fill_value)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix


def _pack_block(rows: pa.Table) -> pa.Table:
    """Serialize a block into one row, using the narrowest dtype that fits its components."""
    rows = rows.sort_by("vec_id")
    vectors = _to_padded_matrix(rows["vector"].combine_chunks(), 0)
    dtype = np.min_scalar_type(-np.abs(vectors).max(initial=0) - 1)
    arrays = {
        "ids": rows["vec_id"].to_numpy(),
        "labels": rows["label"].to_numpy(),
        "components": vectors.astype(dtype),
    }
    serialized = {name: [values.tobytes()] for name, values in arrays.items()}
    return pa.table({"block": rows["block"][:1], **serialized, "kind": [dtype.str]})


def _combine(
    choose: _SlotFunction,
    most: int,
    exact_kind: type,
    blocks: pa.Table,
    anchors: pa.Table,
) -> pa.Table:
    """Return each block's top `most` rows per anchor and slot."""
    results = []
    for block in blocks.to_pylist() if len(anchors) else []:
        ids = np.frombuffer(block["ids"], np.int64)
        labels = np.frombuffer(block["labels"], np.int64)
        vectors = (
            np.frombuffer(block["components"], block["kind"])
            .reshape(len(ids), -1)
            .astype(exact_kind)
        )
        for batch in anchors.to_batches(max(1, _SCORES_PER_CHUNK // len(ids))):
            anchor_vectors = _to_padded_matrix(batch["vector"], 0)[
                :, : vectors.shape[1]
            ].astype(exact_kind)
            score_matrix = (
                anchor_vectors @ vectors[:, : anchor_vectors.shape[1]].T
            ).astype(np.int64)
            rows, columns, slots = choose(
                _Scores(
                    batch,
                    ids,
                    batch["label"].to_numpy()[:, None] == labels,
                    score_matrix,
                )
            )
            scores = score_matrix[rows, columns]
            order = np.lexsort((-scores, slots, rows))
            run_starts, run_lengths = run_starts_and_lengths(
                run_start_mask(rows[order], slots[order])
            )
            top_k = order[
                np.arange(len(order)) - np.repeat(run_starts, run_lengths) < most
            ]
            candidates = [
                batch["vec_id"].take(rows[top_k]),
                slots[top_k],
                ids[columns[top_k]],
                scores[top_k],
            ]
            results.append(pa.record_batch(candidates, _CANDIDATE_SCHEMA))
    return pa.Table.from_batches(results, _CANDIDATE_SCHEMA)


def _positive_slot(
    most: int, scores: _Scores
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign the top `most` rows with the anchor's label to slot 0, including ties and excluding the anchor itself."""
    is_positive = scores.same_label & (
        scores.anchors["vec_id"].to_numpy()[:, None] != scores.ids
    )
    kth = max(0, len(scores.ids) - most)
    cutoff = np.partition(
        np.where(is_positive, scores.values, _MIN_SCORE), kth, axis=1
    )[:, [kth]]
    rows, columns = np.nonzero(is_positive & (scores.values >= cutoff))
    return rows, columns, np.zeros_like(rows)


def _negative_slots(scores: _Scores) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign negatives to slots. Slot i covers scores at or below the i-th highest upper bound and above the next."""
    upper_bounds = _to_padded_matrix(scores.anchors["limits"], _MIN_SCORE)
    lower_bound = scores.anchors["floor"].to_numpy()[:, None]
    rows, columns = np.nonzero(
        ~scores.same_label
        & (scores.values >= lower_bound)
        & (scores.values <= upper_bounds[:, :1])
    )
    return (
        rows,
        columns,
        (scores.values[rows, columns][:, None] <= upper_bounds[rows]).sum(axis=1) - 1,
    )


@dataclass(frozen=True)
class _Grid:
    """A blocked cross join that scores each of `blocks` packed row blocks against each of `batches` anchor batches."""

    packed: DataFrame
    blocks: int
    batches: int
    exact_kind: type

    @classmethod
    def of(cls, rows: DataFrame, config: MiningConfig) -> "_Grid":
        squared_norm = "aggregate(vector, 0D, (total, x) -> total + double(x) * x)"
        agg_exprs = (
            "count(*)",
            "count_if(is_anchor)",
            "max(size(vector))",
            f"max({squared_norm})",
        )
        n_rows, n_anchors, max_dim, max_score = (
            stat or 0 for stat in rows.selectExpr(*agg_exprs).first()
        )
        if max_score >= 2**62:
            raise InputError(
                f"at scale {config.scale}, inner products do not fit 64 bits: normalize the embeddings"
            )
        block_size = max(1, config.block_numbers // (max_dim + 1))
        n_blocks = max(
            math.ceil(n_rows / block_size),
            rows.sparkSession.sparkContext.defaultParallelism,
        )
        rows_by_block = derive(
            rows, block=f"pmod(xxhash64(vec_id), {n_blocks})"
        ).groupBy("block")
        # Doubles multiply much faster than integers and are exact as long as no partial sum can exceed 2^53.
        exact_kind = np.float64 if max_score < 2**52 else np.int64
        return cls(
            materialize(rows_by_block.applyInArrow(_pack_block, _BLOCK_SCHEMA)),
            n_blocks,
            n_anchors // block_size + 1,
            exact_kind,
        )

    def best_per_slot(
        self, anchors: DataFrame, choose: _SlotFunction, most: int
    ) -> DataFrame:
        """Return the global top `most` rows per `anchor_id` and `slot` as `best`, an array in descending score order."""
        blocks = self.packed.selectExpr(
            "*", f"explode(sequence(0L, {self.batches - 1})) AS batch"
        )
        batched_df = derive(anchors, batch=f"pmod(xxhash64(vec_id), {self.batches})")
        probes = batched_df.selectExpr(
            "*", f"explode(sequence(0L, {self.blocks - 1})) AS block"
        )
        # Task cost is the product of the two input sizes, so the partition count cannot be based on data size.
        n_partitions = min(
            self.blocks * self.batches,
            64 * anchors.sparkSession.sparkContext.defaultParallelism,
        )
        blocks, probes = (
            df.repartition(n_partitions, "block", "batch").groupBy("block", "batch")
            for df in (blocks, probes)
        )
        combine = partial(_combine, choose, most, self.exact_kind)
        candidates_df = blocks.cogroup(probes).applyInArrow(
            lambda block, batch: combine(block, batch),
            "anchor_id long, slot long, vec_id long, score long",
        )
        ranked_df = derive(
            candidates_df,
            place="row_number() OVER (PARTITION BY anchor_id, slot ORDER BY score DESC, vec_id)",
        )
        top_k_by_slot = ranked_df.where(f"place <= {most}").groupBy("anchor_id", "slot")
        return top_k_by_slot.agg(
            *named(best="sort_array(collect_list(struct(place, score, vec_id)))")
        )


def _percent_of_score(score_expr: str, percent: int, rounding: str) -> str:
    return f"bigint({rounding}(cast({score_expr} AS decimal(19,0)) * {percent} * 0.01))"


def mine_hard_negatives(
    embeddings: DataFrame, anchors: str = "true", config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return triplets as `anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score` and `negative_score`.

    `embeddings` must have `vec_id`, an integer `label` and `embedding`; `anchors` is a SQL predicate on it. Scores are
    integer inner products with the anchor, ranked in descending order with ties broken by the smaller id. Positives are
    the top other rows with the anchor's label. Negatives are the top rows with a different label within a positive's
    score window, bounds inclusive. If too few qualify, all are returned; a positive with no negatives produces no row.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. Shorter and empty vectors
    are zero-padded. Rows are deduplicated by id, keeping the one with the smallest label and vector. Other columns are
    ignored, and empty input returns no rows. Raises `InputError` if scores could exceed 62 bits.
    """
    quantized_df = materialize(_quantize_embeddings(embeddings, anchors, config.scale))
    grid = _Grid.of(quantized_df, config)
    anchors_df = quantized_df.where("is_anchor").drop("is_anchor")
    positive_slot_df = grid.best_per_slot(
        anchors_df, partial(_positive_slot, config.positives), config.positives
    )
    positives_df = materialize(
        positive_slot_df.selectExpr("anchor_id", "best AS positives")
    )
    bounds_df = positives_df.selectExpr(
        "anchor_id AS vec_id",
        f"transform(positives.score, score -> {_percent_of_score('score', config.most_percent, 'floor')}) AS limits",
        f"{_percent_of_score('array_min(positives.score)', config.least_percent, 'ceil')} AS floor",
    )
    negative_slots_df = grid.best_per_slot(
        anchors_df.join(bounds_df, "vec_id"), _negative_slots, config.negatives
    )
    sorted_slots_df = negative_slots_df.groupBy("anchor_id").agg(
        *named(slots="sort_array(collect_list(struct(slot, best)))")
    )
    pairs_df = sorted_slots_df.join(positives_df, "anchor_id").selectExpr(
        "anchor_id", "slots", "posexplode(positives) AS (own_slot, positive)"
    )
    # Slots are disjoint and in descending score order, so concatenating a suffix of them needs no further sort.
    negatives_expr = f"slice(flatten(filter(slots, kept -> kept.slot >= own_slot).best), 1, {config.negatives})"
    triplets_df = pairs_df.selectExpr(
        "anchor_id", "positive", f"posexplode({negatives_expr}) AS (place, negative)"
    )
    return triplets_df.where(
        f"negative.score >= {_percent_of_score('positive.score', config.least_percent, 'ceil')}"
    ).selectExpr(
        "anchor_id",
        "positive.vec_id AS positive_id",
        "place + 1 AS rank",
        "negative.vec_id AS negative_id",
        "positive.score AS positive_score",
        "negative.score AS negative_score",
    )
