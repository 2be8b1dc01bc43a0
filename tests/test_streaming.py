"""Streaming tests. Each stream gets shuffled rows in three batches, stops after each, and replays one batch."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lotledger import schemas
from lotledger.plans import expected
from lotledger.plans.catalog import QUERIES
from lotledger.sources.store import VersionedTable, VersionStore
from lotledger.sources.tables import stream_table
from lotledger.sources.uploads import LINE_KEY
from lotledger.streaming.aggregates import start_positions_stream
from lotledger.streaming.books import start_allocations_stream
from tests.builders import (
    day,
    make_entry,
    corrupt_parquet_files,
    make_tick,
    make_trade,
    write_table,
)
from tests.compare import assert_same_rows, open_tables
from tests.odd_tables import EdgeCaseTableGenerator

STREAMING_QUERIES = [name for name in QUERIES if name.startswith("stream_")]
STREAMED_TABLES = ("ledger_entries", "market_ticks", "export_files")
NUM_BATCHES = 3


def write_input_batch(source_dir: Path, target_dir: Path, batch_id: int) -> None:
    for table_path in source_dir.iterdir():
        table = pq.read_table(table_path)
        (target_dir / table_path.name).mkdir(parents=True, exist_ok=True)
        if table_path.stem in STREAMED_TABLES:
            pq.write_table(
                table[batch_id::NUM_BATCHES],
                target_dir / table_path.name / f"{batch_id}.parquet",
            )
        elif batch_id == 0:
            pq.write_table(table, target_dir / table_path.name / "all.parquet")


def delete_checkpoint_commit(output_dir: Path, batch_id: int) -> None:
    """Simulate a stream stopping after writing a batch but before committing it to the checkpoint."""
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        (output_dir / "checkpoint" / "commits" / name).unlink(missing_ok=True)


@pytest.fixture(scope="module")
def histories(spark, tmp_path_factory):
    """Yield a future per stream with its root directory and the actual and reference SQL results after each batch."""
    source_dir = Path(
        EdgeCaseTableGenerator(seed=4).write(tmp_path_factory.mktemp("source"))
    )

    def run_batches(name, root):
        snapshots = []
        for batch_id in range(NUM_BATCHES):
            write_input_batch(source_dir, root / "tables", batch_id)
            actual = QUERIES[name](
                spark, str(root / "tables"), str(root / "output")
            ).toArrow()
            snapshots.append(
                (
                    actual,
                    open_tables(root / "tables")
                    .sql(expected.sql(name))
                    .to_arrow_table(),
                )
            )
            if batch_id == 1:
                delete_checkpoint_commit(root / "output", batch_id)
        return root, snapshots

    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_batches, name, tmp_path_factory.mktemp(name))
            for name in STREAMING_QUERIES
        }


def test_rejected_refids_are_quarantined(spark, histories):
    root, _ = histories["stream_trade_pairing"].result()
    expected_rejections = (
        open_tables(root / "tables")
        .sql(expected.sql("rejected_refids"))
        .select("account_id, refid, reason")
    )
    assert_same_rows(
        VersionedTable(
            spark, f"{root}/output/rejected_refids", schemas.TRADE_KEY
        ).read(),
        expected_rejections.fetchall(),
    )


def test_invalid_uploads_are_quarantined_exactly_once(spark, histories):
    root, _ = histories["stream_export_ingest"].result()
    ledger_files = (
        open_tables(root / "tables")
        .sql(expected.sql("export_file_validation"))
        .filter("kind = 'ledger'")
    )
    expected_counts = ledger_files.select(
        "export_id, bad_lines + (status != 'ok')::INT AS faults"
    ).filter("faults > 0")
    quarantine_df = VersionedTable(spark, f"{root}/output/quarantine", LINE_KEY).read()
    assert_same_rows(
        quarantine_df.groupBy("export_id").count(), expected_counts.fetchall()
    )


def test_most_duplicates_are_dropped_before_stateful_deduplication(
    spark, tmp_path, output
):
    duplicates_path = write_table(
        tmp_path / "entries.parquet",
        schemas.LEDGER,
        [make_entry("A", day(1), "AAA", 2)] * 50_000,
    )
    stream = start_positions_stream(
        stream_table(spark, duplicates_path, schemas.LEDGER), output
    )
    assert_same_rows(stream.finish(), [(1, "AAA", 2, 1, day(1))])
    state_operators = {
        operator.operatorName: operator
        for operator in stream.query.recentProgress[0].stateOperators
    }
    assert state_operators["dedupe"].customMetrics["numDroppedDuplicateRows"] < 10


def test_interval_trigger_processes_new_files_in_initially_empty_directory(
    spark, tmp_path, output
):
    (tmp_path / "entries").mkdir()
    stream = start_positions_stream(
        stream_table(spark, str(tmp_path / "entries"), schemas.LEDGER),
        output,
        every="1 second",
    )
    try:
        assert stream.table.read().isEmpty()
        for expected_holding, refid in enumerate("AB", start=1):
            staged_path = Path(
                write_table(
                    tmp_path / f"{refid}.parquet",
                    schemas.LEDGER,
                    [make_entry(refid, day(1), "AAA", 1)],
                )
            )
            staged_path.rename(tmp_path / "entries" / staged_path.name)
            stream.query.processAllAvailable()
            assert_same_rows(
                stream.table.read().select("holding"), [(expected_holding,)]
            )
    finally:
        stream.query.stop()


def test_late_lot_rewrites_only_later_sales_for_same_account_and_asset(
    spark, tmp_path, output
):
    def process_batch(name, entries):
        write_table(tmp_path / "entries" / f"{name}.parquet", schemas.LEDGER, entries)
        stream_df = stream_table(spark, str(tmp_path / "entries"), schemas.LEDGER)
        return (
            start_allocations_stream(stream_df, output)
            .finish()
            .select("account_id", "refid", "refid_foundings")
        )

    def make_account_entries(account):
        lots = [
            make_entry("A", day(1), "AAA", 1, account=account),
            make_entry("B", day(5), "AAA", 1, account=account),
        ]
        sales = (
            make_trade(refid, day(day_offset), ("AAA", 1), ("ZEUR", 9), account)
            for refid, day_offset in (("X", 2), ("Y", 6))
        )
        return lots + [leg for sale in sales for leg in sale]

    process_batch("first", make_account_entries(1) + make_account_entries(2))
    updated_df = process_batch("late", [make_entry("LATE", day(3), "AAA", 1)])
    assert_same_rows(
        updated_df, [(1, "X", "A"), (1, "Y", "LATE"), (2, "X", "A"), (2, "Y", "B")]
    )
    patch_df = spark.read.parquet(
        VersionStore(spark, f"{output}/allocations").live()[-1].path
    )
    assert_same_rows(patch_df.select("account_id", "refid").distinct(), [(1, "Y")])
    corrupt_parquet_files(output, account_id=2)
    process_batch("later", [make_entry("LATER", day(2.5), "AAA", 1)])
    patch_df = spark.read.parquet(
        VersionStore(spark, f"{output}/allocations").live()[-1].path
    )
    assert_same_rows(
        patch_df.select("refid", "refid_foundings").dropna(), [("Y", "LATER")]
    )


def test_late_tick_reads_only_affected_months(spark, tmp_path, output):
    minute = 1 / 1440
    entries = [
        make_entry("A", day(31 - minute / 2), "AAA", 1),
        make_entry("B", day(200), "AAA", 1),
    ]
    write_table(
        tmp_path / "asset_pairs.parquet",
        schemas.ASSET_PAIRS,
        [{"asset": "AAA", "pair": "p"}],
    )
    write_table(
        tmp_path / "ledger_entries.parquet" / "0.parquet", schemas.LEDGER, entries
    )
    write_table(
        tmp_path / "market_ticks.parquet" / "0.parquet",
        schemas.TICKS,
        [make_tick("p", day(200), 5, 2)],
    )
    QUERIES["stream_entry_pricing"](spark, str(tmp_path), output)
    corrupt_parquet_files(f"{output}/prices", time=day(200))
    corrupt_parquet_files(f"{output}/first_ticks", pair="p")
    write_table(
        tmp_path / "market_ticks.parquet" / "1.parquet",
        schemas.TICKS,
        [make_tick("p", day(31 + 3 * minute), 7, 1)],
    )
    QUERIES["stream_entry_pricing"](spark, str(tmp_path), output)
    patch_df = spark.read.parquet(
        VersionStore(spark, f"{output}/prices").live()[-1].path
    )
    assert_same_rows(patch_df.select("time", "price"), [(entries[0]["time"], 7)])
