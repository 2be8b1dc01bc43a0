"""Tests for Python lot matchers and wash sales on books too large for a single Spark task."""

import heapq
import pickle
import random
from pathlib import Path

import pyarrow as pa
import pytest

from lotledger.distributed import relay
from lotledger.distributed.batches import stream_groups
from lotledger.distributed.queues import SpillingPriorityQueue, snapshot
from lotledger.jobs.reports import priced_transactions
from lotledger.operators import strategies, wash_sales
from lotledger.operators.matchers import LongTermHighestCostFirst
from lotledger.sources.scratch import new_scratch_location, scratch_scope
from tests import brute_force
from tests.builders import override_block_size
from tests.compare import assert_same_rows
from tests.test_lots import ALLOCATION_COLUMNS, make_movement, make_purchases_df
from tests.test_restated_gains import Event, simulate_wash_sales, tables


def make_accumulating_book(num_rows: int) -> list[dict]:
    rng = random.Random(num_rows)
    return [
        make_movement(
            1, f"r{n}", n, rng.random() < 0.8, rng.choice("123"), rng.randrange(99)
        )
        for n in range(num_rows)
    ]


@pytest.fixture
def no_turns(monkeypatch):
    monkeypatch.setattr(
        relay, "_in_turns", lambda *_: pytest.fail("blocks had to take turns")
    )


@pytest.mark.parametrize("most", [1, 7, 300])
def test_spilling_queue_matches_heapq_with_bounded_memory(tmp_path, most):
    rng = random.Random(most)
    queue = SpillingPriorityQueue()
    heap = []
    queue.overflow_to(tmp_path.as_uri(), most)
    for step in range(4000):
        if heap and rng.random() < step / 3500:
            assert queue.pop() == heapq.heappop(heap)
        else:
            item = rng.randrange(50), step
            heapq.heappush(heap, item)
            queue.push(*item)
        assert len(queue) == len(heap) and len(queue._items) <= most


def test_retried_task_can_restore_queue_from_snapshot(tmp_path):
    queue = SpillingPriorityQueue()
    keys = random.Random(0).sample(range(20_000), 20_000)
    for key in keys:
        queue.push(key, f"lot {key}")
    serialized_state = snapshot(
        {"lots": queue}, (tmp_path / "with space").as_uri(), 500
    )
    assert len(serialized_state) < len(keys)
    for attempt_queue in (queue, pickle.loads(serialized_state)["lots"]):
        attempt_queue.replace_first("changed")
        assert [attempt_queue.pop()[1] for _ in keys] == [
            "changed",
            *(f"lot {key}" for key in range(1, 20_000)),
        ]


def test_scratch_space_grows_linearly_while_state_size_stays_bounded(spark):
    def measure_footprint(num_rows: int) -> tuple[int, int]:
        movements = make_accumulating_book(num_rows)
        unsplit_df = strategies.allocate(
            make_purchases_df(spark, movements), LongTermHighestCostFirst
        )
        with override_block_size(spark, 500), scratch_scope(spark):
            scratch_dir = Path(
                new_scratch_location(spark, "unused").removeprefix("file:")
            ).parent
            matched_df = strategies.allocate(
                make_purchases_df(spark, movements), LongTermHighestCostFirst
            )
            assert_same_rows(
                matched_df.select(*ALLOCATION_COLUMNS),
                unsplit_df.select(*ALLOCATION_COLUMNS),
            )
            state_df = spark.read.parquet(
                f"{next(scratch_dir.rglob('turns'))}/*"
            ).where("_piece IS NOT NULL")
            scratch_bytes = sum(
                file.stat().st_size for file in scratch_dir.rglob("*") if file.is_file()
            )
            return scratch_bytes, state_df.selectExpr("max(length(_state))").first()[0]

    (small_scratch, small_state), (large_scratch, large_state) = measure_footprint(
        1500
    ), measure_footprint(6000)
    assert large_scratch < 5 * small_scratch and large_state < 1.5 * small_state


def test_stream_groups_yields_bounded_batches_across_batch_boundaries():
    rows = pa.record_batch(
        {"n": range(12), "first": [n in (0, 1, 5, 6) for n in range(12)]}
    )
    batches = [rows.slice(0, 5), rows.slice(5, 0), rows.slice(5, 3), rows.slice(8)]
    groups = [
        [batch["n"].to_pylist() for batch in group]
        for group in stream_groups(batches, "first", 3)
    ]
    assert groups == [[[0]], [[1, 2], [3, 4]], [[5]], [[6, 7], [8, 9, 10], [11]]]


def test_books_that_never_empty_share_a_few_multi_block_rounds(spark):
    movements = make_accumulating_book(1200) + [
        {**row, "account_id": 2} for row in make_accumulating_book(300)
    ]
    with override_block_size(spark, 50, per_turn=10):
        matched_df = strategies.allocate(
            make_purchases_df(spark, movements), LongTermHighestCostFirst
        )
    assert (
        len(
            {Path(file).parent for file in matched_df.inputFiles() if "/turns/" in file}
        )
        == 3
    )
    assert_same_rows(
        matched_df.select(*ALLOCATION_COLUMNS),
        brute_force.compute_allocations(movements, brute_force.long_held_dearest),
    )


def test_relay_loads_one_block_at_a_time_and_passes_chunked_state_between_rounds(spark):
    def accumulate_state(
        batch: pa.RecordBatch, blocks: list[range], states: list
    ) -> pa.RecordBatch:
        [(queue, padding)] = states[:] = [
            states[0] or (SpillingPriorityQueue(), bytes(range(251)) * 10_000)
        ]
        assert padding == bytes(range(251)) * 10_000
        preceding_counts, in_memory_counts = [], []
        for row_id in batch["id"].to_pylist():
            preceding_counts.append(len(queue))
            queue.push(row_id, None)
            in_memory_counts.append(max(len(batch), len(queue._items)))
        return pa.record_batch(
            {"id": batch["id"], "earlier": preceding_counts, "held": in_memory_counts}
        )

    df = spark.range(3000).selectExpr("id", "string(NULL) AS book")
    schema = df.selectExpr("id", "id AS earlier", "id AS held").schema
    with override_block_size(spark, 100, per_turn=20):
        result_df = relay.relay(df, ["book"], ["id"], accumulate_state, schema)
    assert result_df.selectExpr(
        "count_if(earlier = id)", "count(*)", "max(held) <= 100"
    ).first() == (3000, 3000, True)


def test_chained_wash_sales_are_resolved_across_rounds(spark):
    rng = random.Random(0)
    history = [
        Event(n, 1, "sell" if n % 2 else "buy", 3 - n % 2, rng.randrange(5, 20), 2)
        for n in range(240)
    ]
    expected = list(simulate_wash_sales(history))
    priced_df = priced_transactions(*tables(spark, history))
    with override_block_size(spark, 20, per_turn=3):
        restated_df = wash_sales.defer_wash_losses(priced_df)
    assert any("/turns/1/" in file for file in restated_df.inputFiles())
    columns = (
        "refid",
        "net_gain",
        "replaced",
        "basis_added",
        "loss_deferred",
        "adjusted_gain",
    )
    assert_same_rows(restated_df.select(*columns), expected)


def test_book_segments_separated_by_zero_inventory_run_in_parallel(spark, no_turns):
    movements = make_accumulating_book(600) + [
        make_movement(1, "z" * n, n, False, 999) for n in range(15, 600, 15)
    ]
    with override_block_size(spark, 100):
        matched_df = strategies.allocate(
            make_purchases_df(spark, movements), LongTermHighestCostFirst
        )
    assert_same_rows(
        matched_df.select(*ALLOCATION_COLUMNS),
        brute_force.compute_allocations(movements, brute_force.long_held_dearest),
    )


def test_declared_lot_preference_bypasses_python_matcher_for_large_euro_book(
    spark, no_turns
):
    movements = [{**row, "asset": "EUR.HOLD"} for row in make_accumulating_book(600)]
    with override_block_size(spark, 100):
        matched_df = strategies.allocate(
            make_purchases_df(spark, movements), LongTermHighestCostFirst
        )
    assert_same_rows(
        matched_df.select(*ALLOCATION_COLUMNS),
        brute_force.compute_allocations(movements, brute_force.oldest),
    )


def test_independent_wash_sale_chains_are_resolved_in_parallel(spark, no_turns):
    trade_cycle = [
        (0, "buy", 4, 15),
        (40, "sell", 3, 9),
        (41, "buy", 2, 8),
        (50, "sell", 2, 9),
        (60, "sell", 9, 12),
    ]
    history = [
        Event(100 * i + time, 1, *rest, 2)
        for i in range(30)
        for time, *rest in trade_cycle
    ]
    expected = list(simulate_wash_sales(history))
    priced_df = priced_transactions(*tables(spark, history))
    assert any(deferred for *_, deferred, _ in expected)
    with override_block_size(spark, 30):
        restated_df = wash_sales.defer_wash_losses(priced_df)
    columns = (
        "refid",
        "net_gain",
        "replaced",
        "basis_added",
        "loss_deferred",
        "adjusted_gain",
    )
    assert_same_rows(restated_df.select(*columns), expected)
