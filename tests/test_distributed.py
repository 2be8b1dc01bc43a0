"""Tests for the distributed primitives: correctness and even work distribution on large, skewed groups."""

import operator
import random
from itertools import pairwise

import pytest

from lotledger import schemas
from lotledger.distributed.asof import asof_join
from lotledger.distributed.blocks import BLOCK, Cuts
from lotledger.distributed.components import connected_components
from lotledger.distributed.joins import lookup_join
from lotledger.distributed.ordered import Min, Nearest, OrderedGroups, Rows, Sum
from lotledger.distributed.propagate import WEIGHTED_SUM, propagate
from lotledger.errors import InputError
from lotledger.functions.columns import named
from tests.builders import override_block_size, day, make_df, settings
from tests.compare import assert_same_rows

SERIES = {"key": "string", "place": "bigint", "value": "bigint"}
NODES = {"key": "bigint", "time": schemas.TIME, "node": "string", "own": "double"}
EDGES = {
    "key": "bigint",
    "time": schemas.TIME,
    "node": "string",
    "parent": "string",
    "weight": "double",
}


def make_skewed_series(seed, size=600):
    """Generate skewed rows: about half share one key, a quarter have a null key, and most values are null."""
    rng = random.Random(seed)
    keys = ["hot"] * 20 + [None] * 10 + [str(i) for i in range(10)]
    values = [None] * 30 + list(range(-5, 6))
    positions = rng.sample(range(size * 2), size)
    return [
        {"key": rng.choice(keys), "place": position, "value": rng.choice(values)}
        for position in positions
    ]


def test_hot_key_is_split_into_balanced_ordered_blocks(spark):
    df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, -1, id % 5000) AS key", "id * id AS place"
    )
    with override_block_size(spark, 2000):
        groups = OrderedGroups.of(df, ["key"], ["place"])
    block_aggs = named(rows="count(*)", first="min(place)", last="max(place)")
    blocks = (
        groups.large.groupBy("key", BLOCK).agg(*block_aggs).orderBy(BLOCK).collect()
    )
    assert groups.small.count() == 200_000
    assert {block.key for block in blocks} == {-1}
    assert sum(block.rows for block in blocks) == 100_000
    assert max(block.rows for block in blocks) < 4000
    assert all(earlier.last < later.first for earlier, later in pairwise(blocks))


def test_oversized_sample_is_split_before_ranking(spark, monkeypatch):
    key_expr = "CASE WHEN id % 3 = 0 THEN NULL WHEN id % 30 = 1 THEN -1 ELSE id % 5000 END AS key"
    df = spark.range(300_000).selectExpr(key_expr, "id div 7 AS place")
    captured_dfs, original_place = [], Cuts.place
    monkeypatch.setattr(
        Cuts,
        "place",
        lambda *args: captured_dfs.append(original_place(*args)) or captured_dfs[-1],
    )
    monkeypatch.setattr("lotledger.distributed.blocks._SAMPLES_PER_TASK", 400)
    with override_block_size(spark, 2000):
        groups = OrderedGroups.of(df, ["key"], ["place"])
    block_aggs = named(rows="count(*)", first="min(place)", last="max(place)")
    blocks = (
        groups.large.groupBy("key", BLOCK)
        .agg(*block_aggs)
        .orderBy("key", BLOCK)
        .collect()
    )
    assert {block.key for block in blocks} == {None, -1}
    assert sum(block.rows for block in blocks) == 110_000
    assert max(block.rows for block in blocks) < 6000
    assert all(
        earlier.last < later.first
        for earlier, later in pairwise(blocks)
        if earlier.key == later.key
    )
    sample_counts = [
        count for *_, count in captured_dfs[0].groupBy("key", BLOCK).count().collect()
    ]
    assert sum(sample_counts) > 4000 and max(sample_counts) < 800


def test_key_with_few_blocks_is_still_distributed_across_cores(spark):
    df = spark.range(30_000).selectExpr("0 AS key", "id AS place")
    with override_block_size(spark, 10_000):
        distributed, compact = (
            OrderedGroups.of(df, ["key"], ["place"], spread) for spread in (True, False)
        )
    assert compact.blocks <= 4
    assert distributed.blocks >= min(spark.sparkContext.defaultParallelism, 20)


@pytest.mark.parametrize("block_rows", [None, 12], ids=["whole", "cut"])
def test_running_aggregates_match_brute_force(spark, block_rows):
    in_frame = {
        Rows.BEFORE: operator.lt,
        Rows.SO_FAR: operator.le,
        Rows.FROM_HERE: operator.ge,
        Rows.AFTER: operator.gt,
        Rows.ALL: lambda *_: True,
    }
    reducers = {
        Sum: sum,
        Min: lambda xs: min(xs, default=None),
        Nearest: lambda xs: next(iter(xs), None),
    }
    aggs = [
        cls("value", frame)
        for cls in reducers
        for frame in Rows
        if (cls, frame) != (Nearest, Rows.ALL)
    ]
    rows = make_skewed_series(1)

    def compute_expected(row, agg):
        group = [
            other
            for other in rows
            if other["key"] == row["key"] and other["value"] is not None
        ]
        group.sort(key=lambda other: abs(other["place"] - row["place"]))
        return reducers[type(agg)](
            [o["value"] for o in group if in_frame[agg.rows](o["place"], row["place"])]
        )

    with override_block_size(spark, block_rows):
        groups = OrderedGroups.of(make_df(spark, SERIES, rows), ["key"], ["place"])
        scanned = groups.scan(**{f"running{i}": agg for i, agg in enumerate(aggs)})
    assert groups.is_cut == bool(block_rows)
    assert_same_rows(
        scanned.rows,
        [
            (*row.values(), *(compute_expected(row, agg) for agg in aggs))
            for row in rows
        ],
    )


@pytest.mark.parametrize(
    ("direction", "allowed"),
    [("backward", operator.le), ("forward", operator.ge), ("nearest", lambda *_: True)],
)
def test_asof_join(spark, direction, allowed):
    rows = make_skewed_series(2, 200)
    quotes = [quote for quote in make_skewed_series(3, 200) if quote["key"]]

    def find_expected_match(row):
        candidates = [
            quote
            for quote in quotes
            if quote["key"] == row["key"] and allowed(quote["place"], row["place"])
        ]
        positions = sorted(quote["place"] for quote in candidates)
        return min(
            positions, key=lambda position: abs(position - row["place"]), default=None
        )

    quotes_df = make_df(spark, SERIES, quotes).selectExpr(
        "key", "place", "place AS matched"
    )
    joined_df = asof_join(
        make_df(spark, SERIES, rows), quotes_df, ["key"], "place", direction
    )
    assert_same_rows(
        joined_df, [(*row.values(), find_expected_match(row)) for row in rows]
    )


@pytest.mark.parametrize("block_rows", [None, 4])
@pytest.mark.parametrize(
    ("direction", "allowed"),
    [("backward", operator.le), ("forward", operator.ge), ("nearest", lambda *_: True)],
)
def test_asof_join_sorts_time_buckets_instead_of_rows(
    spark, monkeypatch, direction, allowed, block_rows
):
    times = range(-100, 100)
    quote_times = [-130, -61, -60, -57, -51, 0, 2, 9, 10, 70]
    sort_inputs = []
    original_saved = OrderedGroups.saved
    monkeypatch.setattr(
        OrderedGroups,
        "saved",
        lambda df, *args: sort_inputs.append(df) or original_saved(df, *args),
    )
    df = spark.range(times.start, times.stop).selectExpr("'a' AS key", "id AS place")
    quotes_df = spark.createDataFrame(
        [("a", t, t) for t in quote_times], "key string, place long, matched long"
    )

    def find_expected_match(time):
        candidates = [
            quote_time for quote_time in quote_times if allowed(quote_time, time)
        ]
        return min(
            candidates, key=lambda quote_time: abs(quote_time - time), default=None
        )

    with override_block_size(spark, block_rows):
        joined_df = asof_join(df, quotes_df, ["key"], "place", direction, span=10)
    assert_same_rows(
        joined_df, [("a", time, find_expected_match(time)) for time in times]
    )
    assert sort_inputs[0].count() == len(
        {time // 10 for time in (*times, *quote_times)}
    )


def test_lookup_join_on_aggregate_splits_skewed_partition(spark):
    df = spark.range(0, 200_000, 1, 8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "sha2(string(id), 256) AS load"
    )
    skew_join_settings = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1m",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m",
    }
    with settings(spark, skew_join_settings):
        result_df = lookup_join(df, df.groupBy("key").count(), ["key"]).selectExpr(
            "max(struct(count, load))"
        )
        result_df.collect()
    assert "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()


def propagate_weighted_sums(spark, parents):
    """Propagate weighted sums over nodes with base value 1, where `parents[i]` maps node i's parents to weights."""
    nodes = [
        {"key": 0, "time": day(node), "node": str(node), "own": 1.0}
        for node in range(len(parents))
    ]
    edges = [
        {**nodes[node], "parent": str(parent), "weight": weight}
        for node, weights in enumerate(parents)
        for parent, weight in weights.items()
    ]
    nodes_df = make_df(spark, NODES, nodes).selectExpr("*", "struct(own) AS value")
    return propagate(
        nodes_df, make_df(spark, EDGES, edges), ["key"], WEIGHTED_SUM
    ).selectExpr("int(node)", "value.own")


def test_propagate_needs_few_passes_for_long_chain_and_high_fan_in(spark, monkeypatch):
    parents = [
        {parent: 0.5 for parent in (node - 1, node - 2) if parent >= 0}
        for node in range(1500)
    ]
    parents += [dict.fromkeys(range(0, 1500, 2), 0.01), {1500: 2.0}]
    expected = []
    for weights in parents:
        expected.append(
            1 + sum(expected[parent] * weight for parent, weight in weights.items())
        )
    passes = []
    original_method = OrderedGroups.mark_divided
    monkeypatch.setattr(
        OrderedGroups,
        "mark_divided",
        lambda *args: passes.append(1) or original_method(*args),
    )
    with override_block_size(spark, 100):
        assert_same_rows(propagate_weighted_sums(spark, parents), enumerate(expected))
    assert 1 < len(passes) <= 12


def test_propagate_traverses_wide_and_deep_graph_across_blocks(spark):
    width, depth, rng = 40, 8, random.Random(0)
    parents = [{} for _ in range(width)]
    for level in range(1, depth):
        previous_level = range((level - 1) * width, level * width)
        parents += [
            dict.fromkeys(rng.sample(previous_level, 3), rng.random())
            for _ in range(width)
        ]
    expected = []
    for weights in parents:
        expected.append(
            1 + sum(expected[parent] * weight for parent, weight in weights.items())
        )
    with override_block_size(spark, 400):
        assert_same_rows(propagate_weighted_sums(spark, parents), enumerate(expected))


def test_propagate_rejects_unknown_parent(spark):
    with override_block_size(spark, 4), pytest.raises(InputError, match="not a node"):
        propagate_weighted_sums(spark, [{99: 1.0}] * 6)


@pytest.mark.parametrize("block_rows", [None, 100], ids=["whole", "contracted"])
def test_connected_components(spark, block_rows):
    path = list(range(1000))
    star = list(range(5000, 5500))
    edges = [
        *zip(path, path[1:]),
        *((star[7], leaf) for leaf in star),
        (-2, -1),
        (-1, -2),
        (9000, 9000),
    ]
    edges_df = make_df(
        spark, {"a": "bigint", "b": "bigint"}, [{"a": a, "b": b} for a, b in edges]
    )
    with override_block_size(spark, block_rows):
        groups = (
            connected_components(edges_df, "a", "b")
            .groupBy("component")
            .agg({"node": "collect_list"})
            .collect()
        )
    assert sorted(sorted(members) for _, members in groups) == [[-2, -1], path, star]
