"""Tests for reading directories with many small files. All test files are synthetic."""

import gzip

import pytest
from pyspark.sql import DataFrameReader

from lotledger.sources import filesystem
from lotledger.sources.exports import CsvReadOptions, read_csv
from lotledger.sources.lines import LEDGER_FILE
from lotledger.sources.text_files import build_small_files_session
from tests.builders import settings
from tests.compare import assert_same_rows
from tests.test_intake import write_files
from tests.test_layouts import count_spark_jobs
from tests.test_sources import HEADER, make_csv_line

OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"
ONE_TASK_PER_FILE = {OPEN_COST_SETTING: "4m", "spark.sql.files.maxPartitionBytes": "4m"}


@pytest.fixture
def owners(spark) -> range:
    return range(40 * spark.sparkContext.defaultParallelism)


@pytest.fixture
def folder(tmp_path, owners) -> str:
    files = {
        f"{account}/a.csv": "\n".join(
            [HEADER, make_csv_line(f"A{account}"), make_csv_line(f"B{account}")]
        ).encode()
        for account in owners
    }
    return write_files(tmp_path / "owners", files)


def get_max_stage_tasks(spark, job_group: str, action) -> int:
    count_spark_jobs(spark, job_group, action)
    tracker = spark.sparkContext.statusTracker()
    stage_ids = (
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    return max(
        stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
    )


def test_small_files_share_tasks_and_preserve_account_ids_and_line_numbers(
    spark, folder, owners
):
    read_options = CsvReadOptions("split_part(path, '/', -2)")
    results = []
    with settings(spark, ONE_TASK_PER_FILE):
        max_tasks = get_max_stage_tasks(
            spark,
            "small files",
            lambda: results.append(read_csv(spark, folder, LEDGER_FILE, read_options)),
        )
    assert max_tasks <= len(owners) / 4
    assert_same_rows(
        results[0]
        .lines.where("line_no > 1 AND reason IS NULL")
        .select("account_id", "line_no", "line"),
        [
            (account, line_no, make_csv_line(f"{prefix}{account}"))
            for account in owners
            for line_no, prefix in enumerate("AB", 2)
        ],
    )


def test_small_files_are_read_in_single_binary_file_scan(
    spark, folder, owners, monkeypatch
):
    original_load = DataFrameReader.load
    load_calls = []

    def load_spy(reader, location, file_format, **options):
        load_calls.append((location, file_format))
        return original_load(reader, location, file_format, **options)

    monkeypatch.setattr(DataFrameReader, "load", load_spy)
    assert read_csv(
        spark, folder, LEDGER_FILE, CsvReadOptions(1)
    ).rows.count() == 2 * len(owners)
    assert load_calls == [(folder, "binaryFile")]


@pytest.mark.parametrize("task_bytes", [100, "4m"])
def test_small_large_and_compressed_files_produce_same_lines(
    spark, tmp_path, task_bytes
):
    # Synthetic corruption: a byte-order mark inside the file, stray carriage returns and a truncated UTF-8 character.
    bom_line = make_csv_line("\ufeffA")
    cr_line = make_csv_line("B\rC") + "\r"
    truncated_line = make_csv_line("D").encode() + b"\xf0"
    content = (
        f"\ufeff{HEADER}\r\n{bom_line}\n\r\n\n{cr_line}\r\n".encode()
        + truncated_line
        + f"\n{make_csv_line('5€')}\r".encode()
    )
    files = {
        "a 1+1%.csv": content,
        "b.TXT": content,
        "c": content,
        "d.csv.gz": gzip.compress(content),
    }
    folder = write_files(
        tmp_path, files | {"header.csv": HEADER.encode(), "mark.csv": "\ufeff".encode()}
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": task_bytes}):
        lines_df = read_csv(spark, folder, LEDGER_FILE, CsvReadOptions(1)).lines
    expected_rows = [
        (1, None, HEADER, None),
        (2, None, bom_line, None),
        (5, None, cr_line, None),
        (6, "bad_encoding", truncated_line.decode(errors="replace"), truncated_line),
        (7, None, make_csv_line("5€"), None),
    ]
    assert_same_rows(
        lines_df.selectExpr(
            filesystem.relative_path_sql(spark, folder, "path"),
            "line_no",
            "reason",
            "line",
            "raw",
        ),
        [
            *((name, *row) for name in files for row in expected_rows),
            ("header.csv", 1, None, HEADER, None),
            ("mark.csv", 1, "bad_header", "", None),
        ],
    )


def test_small_files_session_inherits_caller_config_without_modifying_it(spark):
    with settings(
        spark, {**ONE_TASK_PER_FILE, "spark.sql.session.timeZone": "Asia/Tokyo"}
    ):
        assert (
            build_small_files_session(spark).conf.get("spark.sql.session.timeZone")
            == "Asia/Tokyo"
        )
        assert spark.conf.get(OPEN_COST_SETTING) == "4m"


def test_small_files_session_tolerates_cluster_config_in_reused_session(spark):
    reused_session = spark.newSession()
    reused_session._jsparkSession.sessionState().conf().setConfString(
        "spark.driver.memory", "3g"
    )
    reused_session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    assert (
        build_small_files_session(reused_session).conf.get("spark.sql.session.timeZone")
        == "Asia/Tokyo"
    )


@pytest.mark.parametrize("paths_per_listing", [2, 1000])
def test_hidden_paths_are_found_at_any_depth(
    spark, tmp_path, monkeypatch, paths_per_listing
):
    monkeypatch.setattr(filesystem, "_PATHS_PER_LISTING", paths_per_listing)
    hidden_files = ["1/.b.csv", "3/x/y/z/_c.csv", "_a.csv"]
    other_files = [
        "a.csv",
        "1/a.csv",
        "1/.a.csv.crc",
        "2/_old/a.csv",
        "4/_year=1/a.csv",
    ]
    folder = write_files(
        tmp_path, dict.fromkeys(hidden_files + other_files, b"x") | {"2/_SUCCESS": b""}
    )
    for location in (folder, f"{folder}/*"):
        assert filesystem.hidden(spark, location) == sorted(
            f"file:{folder}/{name}" for name in [*hidden_files, "2/_old"]
        )
    assert filesystem.hidden(spark, f"{folder}/*/*.csv") == [f"file:{folder}/1/.b.csv"]
    assert (
        filesystem.hidden(spark, f"{folder}/a.csv")
        == filesystem.hidden(spark, f"{folder}/absent")
        == []
    )
