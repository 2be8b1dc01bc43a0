"""Connected components by randomized contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from lotledger.distributed.batches import to_list
from lotledger.distributed.blocks import block_rows
from lotledger.distributed.joins import lookup_join
from lotledger.functions.columns import named
from lotledger.sources.scratch import materialize


def _normalize_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    endpoints = edges.selectExpr(
        f"least({src_col}, {dst_col}) AS low", f"greatest({src_col}, {dst_col}) AS high"
    )
    return materialize(endpoints.where("low < high").distinct())


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for batch in batches:
        for low, high in zip(to_list(batch["low"]), to_list(batch["high"])):
            parents[find_root(high)] = find_root(low)
    nodes = list(parents)
    yield pa.record_batch(
        {
            "node": pa.array(nodes, pa.int64()),
            "component": pa.array(map(find_root, nodes), pa.int64()),
        }
    )


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each `node` linked by the bigint columns `src_col` and `dst_col` with an arbitrary `component` id.

    Each iteration merges every node into the neighbour with the smallest hash, which shrinks the graph by a constant
    factor regardless of its diameter. Once the remaining edges fit in one block, a single task runs union-find on them.
    """
    graph = _normalize_edges(edges, src_col, dst_col)
    contractions = []
    while graph.count() > block_rows(edges.sparkSession):
        endpoints = graph.selectExpr("explode(array(low, high)) AS node", "low", "high")
        neighbours = endpoints.selectExpr(
            "node", "explode(array(low, high)) AS neighbour"
        )
        leader_expr = f"min_by(neighbour, xxhash64(neighbour, {len(contractions)}))"
        leaders = materialize(
            neighbours.groupBy("node").agg(*named(leader=leader_expr))
        )
        contractions.append(leaders)
        for endpoint_col in ("low", "high"):
            graph = lookup_join(
                graph,
                leaders.toDF(endpoint_col, f"{endpoint_col}_leader"),
                [endpoint_col],
            )
        graph = _normalize_edges(graph, "low_leader", "high_leader")
    labels = graph.coalesce(1).mapInArrow(_union_find, "node bigint, component bigint")
    for leaders in reversed(contractions):
        expanded = lookup_join(leaders, labels.toDF("leader", "component"), ["leader"])
        labels = materialize(
            expanded.selectExpr("node", "coalesce(component, leader) AS component")
        )
    return labels
