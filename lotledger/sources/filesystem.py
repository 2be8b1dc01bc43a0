"""Minimal Hadoop FileSystem helpers that work on any storage Spark can access."""

import re
import uuid
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_PATHS_PER_LISTING = 1000
_LISTING_THREADS = 8


def _resolve(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified, encoded URI of `location`, for use outside Spark."""
    fs, path = _resolve(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path of `location`, in the form Spark expects."""
    fs, path = _resolve(spark, location)
    return fs.makeQualified(path).toString()


def relative_path_sql(spark: SparkSession, folder: str, file_uri: str) -> str:
    """Return SQL that converts the URI in column `file_uri` to a decoded path relative to `folder`."""
    fs, path = _resolve(spark, folder)
    prefix_pattern = f"^[^/]*(//[^/]*)?(/[^/]+){{{fs.makeQualified(path).depth()}}}/"
    return f"url_decode(replace(regexp_replace({file_uri}, '{prefix_pattern}', ''), '+', '%2B'))"


def _split_into_batches(paths, size: int) -> list:
    return [paths[start : start + size] for start in range(0, len(paths), size)]


def hidden(spark: SparkSession, location: str) -> list[str]:
    """Return the URIs of the directories and non-empty files under a path or glob that Spark skips as hidden.

    Uses a single breadth-first traversal, listing the directories at each level in parallel batches.
    """
    fs, root = _resolve(spark, location)
    hadoop = spark._jvm.org.apache.hadoop.fs
    deep_equals = spark._jvm.java.util.Objects.deepEquals
    make_path = hadoop.Path
    stat_to_paths = hadoop.FileUtil.stat2Paths
    hidden_filter = hadoop.GlobFilter("[_.]*")

    def list_batch(paths) -> tuple[list, list]:
        """Return the hidden direct children of `paths` and the next batches to list. Listing a file returns itself."""
        try:
            children = stat_to_paths(fs.listStatus(paths))
            if deep_equals(children, paths):
                return [], []
            return list(fs.listStatus(paths, hidden_filter)), _split_into_batches(
                children, _PATHS_PER_LISTING
            )
        except Py4JJavaError as error:
            if (
                error.java_exception.getClass().getName()
                != "java.io.FileNotFoundException"
            ):
                raise
            # A path was removed after it was listed. Retry each path individually so the others are not lost.
            return [], _split_into_batches(paths, 1) if len(paths) > 1 else []

    hidden_statuses, matches = [], fs.globStatus(root)
    if root.getName().startswith("*"):
        hidden_statuses += fs.globStatus(
            make_path(root.getParent(), f"[_.]{root.getName()}")
        )
    pending_batches = (
        _split_into_batches(stat_to_paths(matches), _PATHS_PER_LISTING)
        if matches
        else []
    )
    with ThreadPoolExecutor(_LISTING_THREADS) as pool:
        while pending_batches:
            results = list(pool.map(list_batch, pending_batches))
            hidden_statuses += (
                status for statuses, _ in results for status in statuses
            )
            pending_batches = [batch for _, batches in results for batch in batches]
    # Re-parse each path so that its URI matches the one Spark reports for the file.
    paths = (
        make_path(status.getPath().toString())
        for status in hidden_statuses
        if status.isDirectory() or status.getLen()
    )
    return sorted(
        {
            path.toUri().toString()
            for path in paths
            if not re.match("_.*=", path.getName())
        }
    )


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at `location`."""
    fs, path = _resolve(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether `location` is a single file."""
    fs, path = _resolve(spark, location)
    return fs.isFile(path)


def size(spark: SparkSession, location: str) -> int:
    """Return the total size of a file or directory in bytes."""
    fs, path = _resolve(spark, location)
    return fs.getContentSummary(path).getLength()


def list_children(spark: SparkSession, location: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, path = _resolve(spark, location)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file, failing if it exists."""
    fs, path = _resolve(spark, location)
    fs.create(path, False).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory within the same file system, failing if `target` exists."""
    (fs, source_path), (_, target_path) = _resolve(spark, source), _resolve(
        spark, target
    )
    if fs.exists(target_path) or not (
        fs.mkdirs(target_path.getParent()) and fs.rename(source_path, target_path)
    ):
        raise OSError(f"cannot move {source} to {target}")


class TemporaryFolder:
    """A uniquely named temporary directory under `parent`. The library never deletes anything else."""

    def __init__(self, spark: SparkSession, parent: str):
        self.location = f"{parent.rstrip('/')}/lotledger-{uuid.uuid4().hex}"
        self._system, self._path = _resolve(spark, self.location)
        self._system.mkdirs(self._path)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._system.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Delete the directory and its contents when the application exits."""
        self._system.deleteOnExit(self._path)
