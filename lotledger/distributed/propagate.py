"""Propagate values along the edges of a directed acyclic graph (DAG).

Nodes are sorted topologically, and each block of that order is evaluated in one scan. A group that fits in one block
is resolved in a single pass, regardless of its depth. In a larger group, a node that depends on another block stays
pending and is rewritten in terms of those external nodes if there are few of them. The next pass processes only the
pending nodes that other nodes still depend on; the rest are deferred and resolved by back-substitution. A narrow chain
of any length therefore contracts to a few nodes per block in one pass, and any other graph loses its roots and leaves
in every pass.
"""

import itertools
import operator
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from lotledger.distributed.batches import to_list, to_tuples
from lotledger.distributed.joins import lookup_join
from lotledger.distributed.ordered import OrderedGroups
from lotledger.errors import InputError
from lotledger.functions.columns import derive, union_by_name
from lotledger.sources.scratch import materialize
from lotledger.sources.sizes import propagate_size_stats

# Skipping a parent copies its edges to all its children, so only parents with at most this many edges are skipped.
_MAX_SKIPPED_EDGES = 8

# One term of a node's value: (parent, weight, None) for an edge, or (None, None, value) for a constant.
Term = tuple[str | None, float | None, tuple | None]


@dataclass(frozen=True)
class PropagationAlgebra:
    """Operations to scale values along an edge, merge them at a node, and combine weights along and across paths."""

    scale: Callable[[tuple, float], tuple]
    merge: Callable[[tuple, tuple], tuple]
    in_series: Callable[[float, float], float]
    in_parallel: Callable[[float, float], float]

    def through(self, term: Term, weight: float) -> Term:
        """Apply an edge weight to a parent's term to get the child's term."""
        parent, parent_weight, value = term
        if parent is None:
            return None, None, self.scale(value, weight)
        return parent, self.in_series(parent_weight, weight), None

    def simplify(self, terms: Iterable[Term]) -> list[Term]:
        """Combine like terms into one per parent, followed by at most one constant."""
        weights, constant = {}, None
        for parent, weight, value in terms:
            if parent is None:
                constant = value if constant is None else self.merge(constant, value)
            else:
                weights[parent] = (
                    self.in_parallel(weights[parent], weight)
                    if parent in weights
                    else weight
                )
        edges = [(parent, weight, None) for parent, weight in weights.items()]
        return edges if constant is None else [*edges, (None, None, constant)]


# A node's value is its own plus the weighted sum of its parents' values.
WEIGHTED_SUM = PropagationAlgebra(
    scale=lambda value, weight: tuple(weight * component for component in value),
    merge=lambda left, right: tuple(map(operator.add, left, right)),
    in_series=operator.mul,
    in_parallel=operator.add,
)


def _simplify_terms(
    algebra: PropagationAlgebra,
    identity: list[str],
    batch: pa.RecordBatch,
    blocks: list[range],
) -> pa.RecordBatch:
    """Simplify each node's terms and count its remaining `edges`. The count is null if the node spans blocks."""
    nodes, is_split, parents, weights = (
        to_list(batch[name]) for name in ("node", "divided", "parent", "weight")
    )
    values = to_tuples(batch["value"])
    results = []
    for block in blocks:
        skippable: dict[str, list[Term]] = {}
        for node, rows in itertools.groupby(block, nodes.__getitem__):
            terms = []
            for row in rows:
                parent, weight, value = parents[row], weights[row], values[row]
                if value is not None:
                    terms.append(
                        (
                            None,
                            None,
                            value if parent is None else algebra.scale(value, weight),
                        )
                    )
                elif parent in skippable:
                    terms += [
                        algebra.through(parent_term, weight)
                        for parent_term in skippable[parent]
                    ]
                else:
                    terms.append((parent, weight, None))
            terms = algebra.simplify(terms)
            edge_count = None if is_split[row] else len(terms) - 1
            if edge_count is not None and edge_count <= _MAX_SKIPPED_EDGES:
                skippable[node] = terms
            results += [(row, *term, edge_count) for term in terms]
    row_indices, *columns = zip(*results)
    fields = [
        *(batch.schema.field(name) for name in ("parent", "weight", "value")),
        pa.field("edges", pa.int32()),
    ]
    result = batch.select(identity).take(list(row_indices))
    for field, column in zip(fields, columns):
        result = result.append_column(field, pa.array(column, field.type))
    return result


def _with_parent_values(
    terms: DataFrame, resolved: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join the values of resolved parents onto the unresolved edges."""
    parent_values = resolved.selectExpr(*keys, "node AS parent", "value")
    unresolved = terms.where("value IS NULL").drop("value")
    return terms.where("value IS NOT NULL").unionByName(
        lookup_join(unresolved, parent_values, [*keys, "parent"])
    )


def _solve_node_values(
    terms: DataFrame, keys: Sequence[str], algebra: PropagationAlgebra
) -> DataFrame:
    """Compute node values from one row per term. Unresolved edges must not cross a `shard` boundary."""
    shard_keys = [*keys, "shard"]
    id_cols = [*shard_keys, "time", "node"]
    schema = terms.selectExpr(
        *id_cols, "parent", "weight", "value", "int(NULL) AS edges"
    ).schema
    terms = materialize(terms, group_by=shard_keys)
    passes = []
    while True:
        # Larger blocks mean fewer cross-block edges, and therefore fewer passes.
        groups = OrderedGroups.of(
            terms, shard_keys, ["time", "node", "parent"], spread=False
        )
        simplified = groups.mark_divided("divided", ["time", "node"]).map_blocks(
            partial(_simplify_terms, algebra, id_cols), schema
        )
        if not groups.is_cut:
            break
        simplified = materialize(simplified)
        if simplified.where("coalesce(edges, 0) = 0").isEmpty():
            raise InputError(
                "some edges form a cycle or name a parent that is not a node"
            )
        resolved = simplified.where("edges = 0")
        pending = _with_parent_values(
            simplified.where("edges IS DISTINCT FROM 0").drop("edges"), resolved, keys
        )
        dependencies = (
            simplified.where("parent IS NOT NULL")
            .selectExpr(*keys, "parent AS node", "true AS awaited")
            .distinct()
        )
        pending = materialize(
            lookup_join(pending, dependencies, [*keys, "node"]), group_by=shard_keys
        )
        passes.append((resolved, pending.where("awaited IS NULL").drop("awaited")))
        terms = propagate_size_stats(pending, pending.where("awaited").drop("awaited"))
    resolved_dfs = []
    for resolved, deferred in reversed(passes):
        resolved_dfs.append(materialize(simplified))
        ready = derive(
            _with_parent_values(deferred, union_by_name(*resolved_dfs), keys),
            shard="hash(node)",
        )
        simplified = _solve_node_values(ready, keys, algebra)
        resolved_dfs.append(resolved)
    return union_by_name(*resolved_dfs, simplified)


def propagate(
    nodes: DataFrame, edges: DataFrame, keys: Sequence[str], algebra: PropagationAlgebra
) -> DataFrame:
    """Merge the final values of each node's parents into its own value.

    `nodes` has the columns `keys`, `time`, a string `node` and a struct `value`. `edges` has `keys`, `time`, `node`,
    `parent` and a double `weight`. A parent must have the same keys as its child and sort before it by time and node.
    Returns `nodes` with their final values.
    """
    id_cols = [*keys, "time", "node"]
    terms = union_by_name(
        edges.select(*id_cols, "parent", "weight"), nodes.select(*id_cols, "value")
    )
    return _solve_node_values(derive(terms, shard="0"), keys, algebra).select(
        *id_cols, "value"
    )
