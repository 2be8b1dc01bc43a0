"""Lattices of all possible SentencePiece tokenizations, stored as flat arrays for batch processing."""

import math
from array import array
from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from lotledger.errors import InputError
from lotledger.llm.texts import byte_view, from_byte_view, lengths_to_offsets

SPACE_MARK = "\u2581"

# Knuth's multiplier and increment for a 64-bit linear congruential generator.
_MULTIPLIER = 6364136223846793005
_INCREMENT = 1442695040888963407
# Each vectorized operation advances all segments one step. For the few very long ones, a scalar loop is much faster.
_ARRAY_LEVELS = 2048
_MIN_ARRAY_WALKERS = 32


class PieceVocabulary:
    """A model's vocabulary: the bytes and log probability of each piece, and a trie to find pieces in a text."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        self.byte_pieces = np.array(
            [piece for piece in ids if processor.is_byte(piece)], np.int32
        )
        if len(self.byte_pieces) != 256:
            raise InputError(
                "the SentencePiece model needs byte fallback to spell every text"
            )
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        regular_ids = [
            piece for piece in ids if not any(check(piece) for check in special_checks)
        ]
        piece_bytes = {
            piece: processor.id_to_piece(piece).replace(SPACE_MARK, " ").encode()
            for piece in regular_ids
        }
        self._index(piece_bytes)
        piece_bytes |= {
            piece: bytes([byte]) for byte, piece in enumerate(self.byte_pieces.tolist())
        }
        self.spellings = pa.array(
            [piece_bytes.get(piece, b"") for piece in ids], pa.large_binary()
        )
        scores = np.array([processor.get_score(piece) for piece in ids])
        # BPE scores are merge ranks, so derive probabilities from the piece order using Zipf's law.
        zipf = 1 / np.arange(1, len(scores) + 1)
        self.log_probabilities = (
            np.log(zipf / zipf.sum()) if (scores == scores.round()).all() else scores
        )

    def _index(self, piece_bytes: dict[int, bytes]) -> None:
        prefixes = dict.fromkeys(
            encoded[:end]
            for encoded in piece_bytes.values()
            for end in range(len(encoded) + 1)
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        self.trie = np.zeros(256 * len(states), np.min_scalar_type(len(states)))
        self.trie[
            [256 * states[prefix[:-1]] + prefix[-1] for prefix in states if prefix]
        ] = range(1, len(states))
        self.piece_at = np.full(len(states), -1, np.int32)
        self.piece_at[[states[encoded] for encoded in piece_bytes.values()]] = list(
            piece_bytes
        )
        self.separates = np.ones(256 * 256, bool)
        self.separates[
            [256 * prefix[-2] + prefix[-1] for prefix in states if len(prefix) > 1]
        ] = False

    def segments(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts between bytes that no piece spans. Return the segments (roughly words) and per-text offsets."""
        data, offsets = byte_view(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self.separates[
            (data[:-1].astype(np.uint16) << 8) | data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return from_byte_view(data, boundaries).dictionary_encode(), np.searchsorted(
            boundaries, offsets
        )

    def spell(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence of piece ids, delimited by `offsets`, to bytes."""
        data, byte_offsets = byte_view(self.spellings.take(ids))
        return from_byte_view(data, byte_offsets[offsets])

    def matches(
        self, data: np.ndarray, positions: np.ndarray, max_lengths: np.ndarray
    ) -> list[tuple]:
        """Find pieces of up to `max_lengths` bytes that start at `positions`.

        Returns tuples of (length, indices into `positions`, piece ids), shortest first.
        """
        results = []
        is_unmatched = np.ones(len(positions), bool)
        active = np.arange(len(positions))
        states = np.zeros(len(positions), np.int64)
        length = 0
        while len(active):
            states = self.trie[256 * states + data[positions[active] + length]].astype(
                np.int64
            )
            length += 1
            piece_ids = self.piece_at[states]
            matched = np.flatnonzero(piece_ids >= 0)
            results.append((length, active[matched], piece_ids[matched]))
            is_unmatched[active[matched]] = False
            still_active = np.flatnonzero((states > 0) & (max_lengths[active] > length))
            active = active[still_active]
            states = states[still_active]
        return [
            (
                1,
                np.flatnonzero(is_unmatched),
                self.byte_pieces[data[positions[is_unmatched]]],
            ),
            *results,
        ]


class Lattice:
    """A tokenization lattice with a node for each segment byte and an edge for each piece that starts there.

    A path's probability is proportional to the product of its pieces' probabilities raised to `alpha`. Each edge stores
    its probability conditional on its source node, so paths can be sampled left to right. A node's outgoing edges range
    from `first[node]` to `first[node + 1]`, and all segments share the terminal node `end`.
    """

    def __init__(self, pieces: PieceVocabulary, segments: pa.Array, alpha: float):
        data, offsets = byte_view(segments)
        remaining_bytes = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
            len(data)
        )
        # Number nodes by distance from their segment's end, so each node depends only on earlier levels.
        positions = np.argsort(
            remaining_bytes.astype(np.min_scalar_type(remaining_bytes.max(initial=0))),
            kind="stable",
        )
        remaining_bytes = remaining_bytes[positions]
        self.end = len(data)
        matches = pieces.matches(data, positions, remaining_bytes)
        degrees = np.bincount(
            np.concatenate([nodes for _, nodes, _ in matches]), minlength=self.end
        )
        index_dtype = np.int32 if degrees.sum() <= np.iinfo(np.int32).max else np.int64

        node_at = np.empty(len(data) + 1, index_dtype)
        node_at[positions] = np.arange(len(data))
        self.starts = node_at[offsets[:-1]]
        node_at[offsets] = self.end

        self.first = lengths_to_offsets(degrees).astype(index_dtype)
        self.source = np.repeat(np.arange(self.end, dtype=index_dtype), degrees)
        self.piece, self.target = np.empty(len(self.source), np.int32), np.empty_like(
            self.source
        )
        next_edge = self.first[:-1].copy()
        while matches:
            length, nodes, piece_ids = matches.pop()
            edges = next_edge[nodes]
            self.piece[edges], self.target[edges], next_edge[nodes] = (
                piece_ids,
                node_at[positions[nodes] + length],
                edges + 1,
            )
        self.log_probability = self._normalized(
            alpha * pieces.log_probabilities[self.piece], remaining_bytes
        )
        self._thresholds = self._cumulated(degrees)

    def _normalized(self, weights: np.ndarray, levels: np.ndarray) -> np.ndarray:
        """Convert edge weights in place to conditional log probabilities using the backward algorithm."""
        log_totals = np.zeros(self.end + 1)
        # The two loops may round differently, so choose by node level alone to keep results independent of batching.
        n_vectorized = np.count_nonzero(levels <= _ARRAY_LEVELS)
        for start, stop in pairwise(
            [
                *np.flatnonzero(np.diff(levels[:n_vectorized], prepend=0)).tolist(),
                n_vectorized,
            ]
        ):
            edges = slice(self.first[start], self.first[stop])
            edge_offsets = self.first[start:stop] - self.first[start]
            weights[edges] += log_totals[self.target[edges]]
            log_totals[start:stop] = np.maximum.reduceat(weights[edges], edge_offsets)
            exp_weights = np.exp(weights[edges] - log_totals[self.source[edges]])
            log_totals[start:stop] += np.log(
                np.bincount(self.source[edges] - start, exp_weights)
            )
        first_edge, target, weight, log_total = map(
            memoryview, (self.first, self.target, weights, log_totals)
        )
        for node in range(n_vectorized, self.end):
            scores = [
                weight[edge] + log_total[target[edge]]
                for edge in range(first_edge[node], first_edge[node + 1])
            ]
            max_score = max(scores)
            log_total[node] = max_score + math.log(
                sum([math.exp(score - max_score) for score in scores])
            )
        weights[first_edge[n_vectorized] :] += log_totals[
            self.target[first_edge[n_vectorized] :]
        ]
        weights -= log_totals[self.source]
        return weights

    def _cumulated(self, degrees: np.ndarray) -> np.ndarray:
        """Return the cumulative probabilities of each node's outgoing edges, scaled to 63 bits."""
        cumulative = np.exp(self.log_probability)
        nodes, rank = np.flatnonzero(degrees > 2), 1
        while len(nodes):
            edges = self.first[nodes] + rank
            cumulative[edges] += cumulative[edges - 1]
            rank += 1
            nodes = nodes[degrees[nodes] > rank + 1]
        cumulative[self.first[1:] - 1] = 1
        cumulative *= 2.0**63
        return cumulative.astype(np.uint64)

    def _walk_alone(self, node: int, seed: int) -> array:
        """Sample the edges of one path from `node`. This is the scalar equivalent of `walk`."""
        first_edge, target, thresholds = map(
            memoryview, (self.first, self.target, self._thresholds)
        )
        edges = array(first_edge.format)
        while node != self.end:
            seed = (seed * _MULTIPLIER + _INCREMENT) % 2**64
            draw, edge = seed >> 1, first_edge[node]
            while draw >= thresholds[edge]:
                edge += 1
            edges.append(edge)
            node = target[edge]
        return edges

    def walk(
        self, nodes: np.ndarray, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample a path from each node to `end`, determined only by its seed. Return all edges and per-path offsets."""
        path_ids = np.arange(len(nodes))
        lengths = np.zeros(len(nodes), np.int32)
        steps = []
        while len(path_ids) >= _MIN_ARRAY_WALKERS:
            seeds = seeds * _MULTIPLIER + _INCREMENT
            draws = seeds >> np.uint64(1)
            edges = self.first[nodes]
            to_advance = np.flatnonzero(draws >= self._thresholds[edges])
            while len(to_advance):
                edges[to_advance] += 1
                to_advance = to_advance[
                    draws[to_advance] >= self._thresholds[edges[to_advance]]
                ]
            steps.append((path_ids, edges))
            lengths[path_ids] = len(steps)
            nodes = self.target[edges]
            still_active = np.flatnonzero(nodes != self.end)
            path_ids = path_ids[still_active]
            nodes = nodes[still_active]
            seeds = seeds[still_active]
        suffixes = dict(
            zip(
                path_ids.tolist(), map(self._walk_alone, nodes.tolist(), seeds.tolist())
            )
        )
        for path_id, edges in suffixes.items():
            lengths[path_id] += len(edges)
        offsets = lengths_to_offsets(lengths)
        paths = np.empty(offsets[-1], self.first.dtype)
        for path_id, edges in suffixes.items():
            paths[offsets[path_id] + len(steps) : offsets[path_id + 1]] = edges
        for step, (path_ids, edges) in enumerate(steps):
            paths[offsets[path_ids] + step] = edges
        return paths, offsets
