"""Materialize intermediate tables to shared storage so that they survive executor loss."""

import functools
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from lotledger.errors import InputError
from lotledger.sources.filesystem import TemporaryFolder
from lotledger.sources.sizes import save_with_size_stats

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scoped_folder", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It may be left unset only in local mode, where all tasks can access the system temp directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise InputError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"


@functools.lru_cache(maxsize=16)
def _get_application_folder(spark: SparkSession, parent: str) -> TemporaryFolder:
    folder = TemporaryFolder(spark, parent)
    folder.remove_on_exit()
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete intermediate tables created in this context on exit. Others are kept until the application ends."""
    folder = TemporaryFolder(spark, get_checkpoint_dir(spark))
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def new_scratch_location(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared scratch directory."""
    folder = _scoped_folder.get() or _get_application_folder(
        spark, get_checkpoint_dir(spark)
    )
    return f"{folder.location}/{name}-{uuid.uuid4().hex}"


def materialize(
    frame: DataFrame,
    spark: SparkSession | None = None,
    partition_by: str | None = None,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Write `frame` to Parquet and read it back, using `spark` if given or else its own session.

    This truncates the lineage, survives executor loss, and enables column pruning downstream. With `group_by`, the
    write also collects group size statistics, saving a scan in later steps that group by those keys or a superset.
    """
    spark = spark or frame.sparkSession
    location = new_scratch_location(spark, "step")

    def write_and_reload(df: DataFrame) -> DataFrame:
        df.write.parquet(location, partitionBy=partition_by)
        return spark.read.schema(df.schema).parquet(location)

    return (
        save_with_size_stats(write_and_reload, frame, group_by)
        if group_by
        else write_and_reload(frame)
    )
