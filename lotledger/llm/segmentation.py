"""SentencePiece encoding that samples several distinct segmentations per text, and the matching decoder.

Adding Gumbel noise to the log probability of every segmentation and taking the top k is sampling without replacement
(Kool, van Hoof and Welling, ICML 2019). A* search finds the top k without enumerating the rest: the noise is sampled
top-down, so each set of paths carries the exact maximum of its members (Maddison, Tarlow and Minka, NIPS 2014). The
`sentencepiece` library supports this only for unigram models, so it is used here only for the vocabulary.
"""

import heapq
import math
import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from lotledger.llm.lattice import Lattice, PieceVocabulary
from lotledger.llm.texts import lengths_to_offsets, chunk_ranges, iter_text_slices
from lotledger.llm.vocabularies import read_vocabulary
from lotledger.schemas import require_columns

MODEL = "piece_bpe_32k.model"

_RESULT_SCHEMA = "sample int, ids array<int>, log_probability double, log_inclusion double, decodes_to_text boolean"
# A lattice and its paths use up to 100 times as much memory as the input text.
_SLICE_BYTES = 384 << 10
_IDS_PER_BATCH = 1 << 20
# SplitMix64 constants: the increment and the (shift, multiplier) pairs.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX64_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))

# The edges of one random path through every segment, and the offsets of a text's segments into those edges.
_Rollout = tuple[np.ndarray, np.ndarray]


class _Sample(NamedTuple):
    row: int
    rank: int
    ids: np.ndarray
    log_probability: float
    log_inclusion: float


@dataclass(frozen=True)
class SamplingConfig:
    """Draw `samples` segmentations per text. A larger `alpha` favours fewer, more frequent pieces; 0 is uniform."""

    samples: int = 3
    alpha: float = 0.5
    seed: int = 0


@dataclass(order=True, slots=True)
class _Branch:
    """The set of paths whose prefix is the first `depth` edges of `path`.

    The prefix completes `segments` segments and has log probability `head`. If `tails` is set, `path` has already been
    sampled and is excluded; `tails[n]` is the log probability of `path[n:]`. `cost` is the negated maximum perturbed
    log probability in the set.
    """

    cost: float
    path: np.ndarray = field(compare=False)
    depth: int = field(compare=False)
    segments: int = field(compare=False)
    head: float = field(compare=False)
    tails: np.ndarray | None = field(compare=False)

    def log_mass(self) -> float:
        return (
            self.head
            if self.tails is None
            else self.head + _log_complement(self.tails[self.depth])
        )


def _log_complement(log_probability: float) -> float:
    return math.log(-math.expm1(log_probability)) if log_probability < 0 else -math.inf


def _log_add_exp(a: float, b: float) -> float:
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


class _PerturbedAStarSearch:
    """Gumbel-perturbed A* search over one text. A branch's best path is a plain random sample, taken from a rollout."""

    def __init__(self, lattice: Lattice, seed: int):
        self.lattice = lattice
        self.random = random.Random(seed)
        self.agenda = [_Branch(-self.gumbel(), np.zeros(0, np.int64), 0, 0, 0.0, None)]

    def gumbel(self) -> float:
        return -math.log(-math.log(self.random.random() or 0.5))

    def run(
        self, rollouts: Sequence[_Rollout]
    ) -> list[tuple[np.ndarray, float, float]]:
        """Return the piece ids, log probability and log inclusion probability of up to one path per rollout."""
        samples = []
        while self.agenda and len(samples) < len(rollouts):
            branch = heapq.heappop(self.agenda)
            if branch.tails is None:
                samples.append(self.take_best(branch, rollouts[len(samples)]))
            else:
                self.divide(branch)
        threshold = -self.agenda[0].cost if self.agenda else -math.inf
        return [
            (
                self.lattice.piece[path],
                score,
                _log_inclusion_probability(score - threshold),
            )
            for path, score in samples
        ]

    def take_best(self, branch: _Branch, rollout: _Rollout) -> tuple[np.ndarray, float]:
        lattice, (edges, offsets) = self.lattice, rollout
        prefix = branch.path.tolist()
        num_segments = branch.segments
        while prefix and (node := lattice.target[prefix[-1]]) != lattice.end:
            out_edges = range(lattice.first[node], lattice.first[node + 1])
            prefix.append(
                max(
                    out_edges,
                    key=lambda edge: lattice.log_probability[edge] + self.gumbel(),
                )
            )
            num_segments = branch.segments + 1
        path = np.concatenate(
            [np.array(prefix, edges.dtype), edges[offsets[num_segments] : offsets[-1]]]
        )
        suffix_log_probs = np.zeros(len(path) + 1)
        np.cumsum(lattice.log_probability[path][::-1], out=suffix_log_probs[-2::-1])
        remainder = _Branch(
            branch.cost,
            path,
            branch.depth,
            branch.segments,
            branch.head,
            suffix_log_probs,
        )
        if (log_mass := remainder.log_mass()) > -math.inf:
            remainder.cost = _log_add_exp(branch.cost, -log_mass - self.gumbel())
            heapq.heappush(self.agenda, remainder)
        return path, suffix_log_probs[0]

    def divide(self, branch: _Branch) -> None:
        """Split a branch on its next edge, shifting the children's noise so that their maximum equals the parent's."""
        lattice = self.lattice
        sampled_edge = branch.path.item(branch.depth)
        children = []
        node = lattice.source[sampled_edge]
        for edge in range(lattice.first[node], lattice.first[node + 1]):
            num_segments = branch.segments + (lattice.target.item(edge) == lattice.end)
            prefix_log_prob = branch.head + lattice.log_probability.item(edge)
            child = _Branch(
                0.0,
                branch.path,
                branch.depth + 1,
                num_segments,
                prefix_log_prob,
                branch.tails,
            )
            if edge != sampled_edge:
                child.path, child.tails = branch.path[: child.depth].copy(), None
                child.path[-1] = edge
            if (log_mass := child.log_mass()) > -math.inf:
                children.append((log_mass + self.gumbel(), child))
        max_score = max(score for score, _ in children)
        for score, child in children:
            child.cost = _log_add_exp(
                branch.cost, _log_complement(score - max_score) - score
            )
            heapq.heappush(self.agenda, child)


def _log_inclusion_probability(margin: float) -> float:
    """Return the log probability that a score plus Gumbel noise exceeds the threshold `score - margin`."""
    return margin if margin < -40 else _log_complement(-math.exp(min(margin, 40)))


def _splitmix64(values: np.ndarray) -> np.ndarray:
    for shift, multiplier in _SPLITMIX64_STEPS:
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(multiplier)
    return values


def _draw_samples(
    vocab: PieceVocabulary,
    sampling: SamplingConfig,
    seeds: np.ndarray,
    prefixed_texts: pa.Array,
) -> list[_Sample]:
    segments, bounds = vocab.segments(prefixed_texts)
    lattice = Lattice(vocab, segments.dictionary, sampling.alpha)
    start_nodes = lattice.starts[segments.indices.to_numpy()]
    # A segment's RNG state depends only on its row's seed and its position in the text, not on the rest of the batch.
    rng_states = np.repeat(
        seeds - bounds[:-1].astype(np.uint64) * _GOLDEN_GAMMA, np.diff(bounds)
    )
    rng_states += np.arange(len(start_nodes), dtype=np.uint64) * _GOLDEN_GAMMA
    walks = []
    for _ in range(sampling.samples):
        rng_states = _splitmix64(rng_states)
        walks.append(lattice.walk(start_nodes, rng_states))
    samples = []
    for row, seed in enumerate(seeds.tolist()):
        rollouts = [
            (edges, offsets[bounds[row] : bounds[row + 1] + 1])
            for edges, offsets in walks
        ]
        samples += [
            _Sample(row, rank, *result)
            for rank, result in enumerate(
                _PerturbedAStarSearch(lattice, seed).run(rollouts), 1
            )
        ]
    return samples


def _with_round_trip_check(
    vocab: PieceVocabulary,
    samples: list[_Sample],
    keys: pa.RecordBatch,
    prefixed_texts: pa.Array,
) -> pa.RecordBatch:
    rows, ranks, encodings, log_probs, log_inclusions = map(list, zip(*samples))
    ids = np.concatenate(encodings)
    offsets = lengths_to_offsets([len(encoding) for encoding in encodings])
    return pa.record_batch(
        {
            **{name: keys[name].take(rows) for name in keys.schema.names},
            "sample": pa.array(ranks, pa.int32()),
            "ids": pa.ListArray.from_arrays(offsets, ids),
            "log_probability": pa.array(log_probs, pa.float64()),
            "log_inclusion": pa.array(log_inclusions, pa.float64()),
            "decodes_to_text": pc.equal(
                vocab.spell(ids, offsets), prefixed_texts.take(rows)
            ),
        }
    )


def _sample_batches(
    model: bytes, sampling: SamplingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocab = None
    for batch in batches:
        vocab = vocab or PieceVocabulary(model)
        for rows, texts in iter_text_slices(batch["text"], _SLICE_BYTES):
            prefixed_texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
            )
            prefixed_texts = prefixed_texts.cast(pa.large_binary())
            samples = _draw_samples(
                vocab,
                sampling,
                batch["seed"][rows].to_numpy().view(np.uint64),
                prefixed_texts,
            )
            for start, stop in chunk_ranges(
                [len(sample.ids) for sample in samples], _IDS_PER_BATCH
            ):
                yield _with_round_trip_check(
                    vocab,
                    samples[start:stop],
                    batch[rows].drop_columns(["seed", "text"]),
                    prefixed_texts,
                )


def _select_texts(docs: DataFrame) -> DataFrame:
    return require_columns(docs, ["doc_id", "text"], "documents").selectExpr(
        "bigint(doc_id) AS doc_id", "text"
    )


def _sample_by_key(
    df: DataFrame, key_columns: list[str], sampling: SamplingConfig, model: str
) -> DataFrame:
    seeded = df.selectExpr(
        *key_columns,
        f"xxhash64({sampling.seed}L, {', '.join(key_columns)}) AS seed",
        "text",
    )
    schema = ", ".join([*(f"{key} bigint" for key in key_columns), _RESULT_SCHEMA])
    return seeded.mapInArrow(
        partial(_sample_batches, read_vocabulary(model), sampling), schema
    )


def sample_segmentations(
    docs: DataFrame, sampling: SamplingConfig = SamplingConfig(), model: str = MODEL
) -> DataFrame:
    """Sample distinct segmentations of each text, returning `doc_id`, `sample` (1-based draw order) and piece `ids`.

    `log_probability` is a segmentation's log probability in a single draw. `log_inclusion` is its log probability of
    being in the sample, conditional on the noise of the others. Weighting by the ratio of the two probabilities gives
    an unbiased estimate of an expectation over all segmentations. `decodes_to_text` is the result of a round-trip
    check. Texts are not normalized, so that decoding is lossless.

    The result is deterministic given the seed, `doc_id` and text: duplicate rows get the same samples, and a null id
    is treated as a regular key. A text with fewer segmentations than requested returns all of them, each with
    inclusion probability 1. A null or empty text has one segmentation with no ids. Other columns are ignored, and
    empty input returns no rows. No shuffle is needed. Texts are never split, so a worker needs about 60 times the size
    of the longest text in memory: 1 GB for 16 MB.
    """
    return _sample_by_key(_select_texts(docs), ["doc_id"], sampling, model)


def sample_segmentations_per_copy(
    docs: DataFrame, sampling: SamplingConfig = SamplingConfig(), model: str = MODEL
) -> DataFrame:
    """Like `sample_segmentations`, but give duplicate rows a 1-based `copy` number and sample each independently.

    Use this when a data mixture has upsampled documents. It costs one shuffle of the distinct rows.
    """
    copy_counts = _select_texts(docs).groupBy("doc_id", "text").count()
    copies = copy_counts.selectExpr(
        "doc_id", "explode(sequence(1, count)) AS copy", "text"
    )
    return _sample_by_key(copies, ["doc_id", "copy"], sampling, model)


def decode(ids: str | Column, model: str = MODEL) -> Column:
    """Decode an array of piece ids to text, preserving nulls, skipping control pieces and replacing invalid UTF-8."""
    model_bytes = read_vocabulary(model)

    def decode_batches(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocab = PieceVocabulary(model_bytes)
        for column in columns:
            text_bytes = vocab.spell(
                column.flatten(),
                lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy()),
            )
            texts = [
                data.removeprefix(b" ").decode(errors="replace")
                for data in text_bytes.to_pylist()
            ]
            yield pc.if_else(column.is_valid(), pa.array(texts, pa.string()), None)

    return arrow_udf(decode_batches, "string")(ids)
