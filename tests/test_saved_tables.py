"""Tests for persisted tables: idempotency, out-of-order updates and interrupted writes."""

import csv
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from lotledger import schemas
from lotledger.errors import InputError
from lotledger.jobs import maintenance, reports
from lotledger.plans import expected
from lotledger.plans.inputs import Inputs
from lotledger.sources import scratch, store
from lotledger.sources.store import (
    Export,
    PartitionLayout,
    VersionedTable,
    VersionStore,
)
from tests.builders import (
    day,
    make_df,
    price,
    settings,
    corrupt_parquet_files,
    make_tick,
    make_trade,
)
from tests.compare import assert_same_rows, open_tables
from tests.odd_tables import EdgeCaseTableGenerator


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    return Inputs(
        spark, EdgeCaseTableGenerator(seed=3).write(tmp_path_factory.mktemp("odd"))
    )


def run_reference_sql(inputs, query_name):
    return open_tables(inputs.folder).sql(expected.sql(query_name)).to_arrow_table()


def make_key_value_df(spark, *rows):
    return make_df(
        spark,
        {"key": "string", "value": "int"},
        [{"key": key, "value": value} for key, value in rows],
    )


def test_merge_upserts_and_deletes_by_key_and_compacts_patches(
    spark, output, monkeypatch
):
    monkeypatch.setattr(store, "MAX_PATCHES", 3)
    table = VersionedTable(spark, output, ["key"])
    table.merge(
        make_key_value_df(spark, ("a", 1), ("a", 2), ("b", 3), (None, 4), ("c", 5))
    )
    table.merge(
        make_key_value_df(spark, ("a", 6), (None, 7)),
        clear=make_key_value_df(spark, ("a", 0), ("b", 0)),
    )
    assert_same_rows(
        VersionedTable(spark, output, ["key"]).read(), [("a", 6), (None, 7), ("c", 5)]
    )
    for expected_patches in (2, 0):
        table.merge(
            make_key_value_df(spark, ("b", 8), ("b", 8)),
            clear=make_key_value_df(spark, (None, 0)),
        )
        assert_same_rows(table.read(), [("a", 6), ("b", 8), ("b", 8), ("c", 5)])
        assert len(VersionStore(spark, output).live()) == 1 + expected_patches


def test_small_patches_are_compacted_without_rewriting_large_table(
    spark, output, monkeypatch
):
    monkeypatch.setattr(store, "MAX_PATCHES", 2)
    table = VersionedTable(spark, output, ["key"])
    versions = VersionStore(spark, output)
    table.replace(
        spark.range(50_000).selectExpr("string(id) AS key", "int(id) AS value")
    )
    base_version = versions.current()
    for key in "123":
        table.merge(
            make_key_value_df(spark, ("0", -int(key))),
            clear=make_key_value_df(spark, (key, 0)),
        )
    assert_same_rows(table.read().where("value < 5"), [("0", -3), ("4", 4)])
    assert (versions.current(), len(versions.live()), len(versions.superseded())) == (
        base_version,
        2,
        4,
    )


def test_failed_write_leaves_table_unchanged(spark, output):
    table = VersionedTable(spark, output, ["key"])
    table.replace(make_key_value_df(spark, ("a", 1)))
    failing_df = spark.range(0, 4, 1, 4).selectExpr(
        "'a' AS key", "int(if(id = 3, raise_error('stopped'), id)) AS value"
    )
    for write in (table.merge, table.replace):
        with pytest.raises(PySparkException, match="stopped"):
            write(failing_df)
        assert_same_rows(table.read(), [("a", 1)])
    table.merge(make_key_value_df(spark, ("b", 2)))
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])


def test_scratch_scope_uses_checkpoint_dir_and_removes_only_scratch_tables(
    spark, tmp_path
):
    (tmp_path / "kept.txt").touch()
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}):
        with settings(
            spark, {scratch.CHECKPOINT_DIR_SETTING: str(tmp_path)}
        ), scratch.scratch_scope(spark):
            scratch_files = scratch.materialize(spark.range(3)).inputFiles()
    assert scratch_files and all(str(tmp_path) in file for file in scratch_files)
    assert [path.name for path in tmp_path.iterdir()] == ["kept.txt"]


def test_ledger_upsert_is_idempotent_and_order_independent(spark, inputs, output):
    for batch_id in (2, 0, 1, 0):
        ledger_store = maintenance.LedgerStore(spark, output)
        ledger_store.create(inputs.ledger)
        ledger_store.revise(
            inputs.revisions.where(f"pmod(revision_id, 3) = {batch_id}")
        )
    assert_same_rows(ledger_store.read(), run_reference_sql(inputs, "ledger_upsert"))


def test_archiving_responses_is_idempotent_and_order_independent(spark, inputs, output):
    for batch_filter in ("response_id >= 40", "response_id < 40", "response_id >= 20"):
        archive = maintenance.TickArchive(spark, output)
        archive.create(inputs.ticks)
        archive.add(inputs.responses.where(batch_filter))
    assert_same_rows(archive.read(), run_reference_sql(inputs, "tick_archive_merge"))


def test_backfill_does_not_overwrite_existing_prices(spark, inputs, output):
    price_store = maintenance.PriceStore(spark, output)
    price_store.create(inputs.stored_prices)
    for ticks_df in (inputs.ticks, inputs.ticks.limit(0)):
        price_store.backfill(
            inputs.ledger, ticks_df, inputs.asset_pairs, inputs.candles
        )
    assert_same_rows(
        price_store.read(), run_reference_sql(inputs, "price_store_backfill")
    )


def test_refresh_deletes_stale_gains_and_preserves_other_accounts(spark, output):
    def make_sales_df(asset):
        legs = [
            leg
            for account in (1, 2)
            for leg in make_trade("X", day(1), (asset, 1), ("ZEUR", 5), account)
        ]
        return make_df(spark, schemas.LEDGER, legs)

    prices_df = make_df(
        spark,
        schemas.STORED_PRICES,
        [price(day(1), "ZEUR", 1, account) for account in (1, 2)],
    )
    gains_store = maintenance.GainsStore(spark, output)
    gains_store.create(make_sales_df("AAA"), prices_df)
    for _ in range(2):
        gains_store.refresh(
            make_sales_df("ZEUR"),
            prices_df,
            make_df(spark, schemas.REVISIONS, [{"account_id": 1}]),
        )
        assert_same_rows(
            gains_store.read().select("account_id", "gain", "refreshed"),
            [(2, 5, False)],
        )


def test_read_near_applies_partition_and_range_filters_before_patches(
    spark, output, capsys
):
    table = VersionedTable(
        spark, output, ["id"], layout=PartitionLayout("id div 100", "id")
    )
    table.replace(spark.range(300).selectExpr("id", "0 AS value"))
    table.merge(
        spark.range(150, 151).selectExpr("id", "1 AS value"),
        clear=spark.range(151, 152),
    )
    pruned_df = table.read(near=spark.range(149, 153, 3))
    assert_same_rows(pruned_df, [(149, 0), (150, 1), (152, 0)])
    pruned_df.explain("formatted")
    assert (
        "GreaterThanOrEqual(id,149), LessThanOrEqual(id,152)" in capsys.readouterr().out
    )
    assert VersionedTable(spark, output, ["id"]).read().columns == ["id", "value"]


def test_archiving_ticks_does_not_read_other_markets(spark, output):
    archive = maintenance.TickArchive(spark, output)
    archive.create(
        make_df(
            spark,
            schemas.TICKS,
            [make_tick(pair, day(1), 1, 1) for pair in ("aaaeur", "bbbeur")],
        )
    )
    corrupt_parquet_files(output, pair="bbbeur")
    body = '{"result":{"M":[["9","1",60,"b","l","",1],["9","1",60,"b","l","",2]],"last":"1"}}'
    archive.add(
        make_df(
            spark,
            schemas.TICK_RESPONSES,
            [{"response_id": 1, "pair": "aaaeur", "body": body}],
        )
    )
    assert_same_rows(
        spark.read.parquet(VersionStore(spark, output).live()[-1].path).select("id"),
        [(2,)],
    )


def test_export_is_sorted_and_replaces_previous_export(spark, output):
    def make_report_df(num_rows):
        columns = (
            "id % 3 AS account_id",
            "md5(string(id)) AS refid",
            "'L' AS refid_foundings",
        )
        return spark.range(num_rows).selectExpr(*columns)

    reports.export_report_csv(make_report_df(50), output)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        assert reports.export_report_csv(make_report_df(30), output).count() == 30
    part_files = sorted(
        Path(Export(spark, output).folder, "cost_report.csv").glob("*.csv")
    )
    rows = [
        row
        for part_file in part_files
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]
    assert len(part_files) > 1
    assert [(int(row["account_id"]), int(row["row_no"])) for row in rows] == [
        (account, row_no) for account in range(3) for row_no in range(1, 11)
    ]
    recursive_reader = spark.read.options(recursiveFileLookup=True, header=True)
    assert [
        recursive_reader.csv(folder).count()
        for folder in (output, *Export(spark, output).earlier())
    ] == [30, 50]


def test_export_keeps_previous_output_on_failure_and_rejects_unmanaged_folder(
    spark, tmp_path, output
):
    export = Export(spark, output)
    with export.replace() as folder:
        spark.range(2).write.csv(folder)
    with pytest.raises(InterruptedError), export.replace() as folder:
        spark.range(5).write.csv(folder)
        raise InterruptedError
    assert spark.read.csv(output, recursiveFileLookup=True).count() == 2
    (tmp_path / "current").mkdir()
    with pytest.raises(InputError, match="not an earlier export"), Export(
        spark, str(tmp_path)
    ).replace():
        pass
