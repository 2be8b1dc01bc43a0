"""Versioned storage with atomic commits, so readers never see a partial write.

Each write goes to a new numbered directory and is committed by a marker file. An interrupted write therefore leaves
the previous version readable, and nothing is overwritten or deleted. Each location supports one writer at a time.
"""

import math
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from lotledger.distributed.joins import lookup_join
from lotledger.errors import InputError
from lotledger.functions.columns import derive, literal, named, union_by_name
from lotledger.sources import filesystem

MAX_PATCHES = 16
# An older version is compacted with newer patches only if it is at most this many times their combined size.
MAX_REWRITE_FACTOR = 4

_PUBLISHED_MARKER = "_PUBLISHED"
_PARTITION_COLUMN = "_part"
_VERSION_FOLDER_PATTERN = re.compile(r"(\d{10})-(?:full|since(\d+))-\w+")


class Version(NamedTuple):
    """A directory covering all writes from version `since` through `number`. A full snapshot has `since` 0."""

    number: int
    since: int
    path: str


@dataclass(frozen=True)
class VersionStore:
    """The version history stored at one location."""

    spark: SparkSession
    location: str

    def _written(self) -> list[Version]:
        matches = filter(
            None,
            map(
                _VERSION_FOLDER_PATTERN.fullmatch,
                filesystem.list_children(self.spark, self.location),
            ),
        )
        return [
            Version(int(match[1]), int(match[2] or 0), f"{self.location}/{match[0]}")
            for match in matches
        ]

    @contextmanager
    def publish(self, since: int = 0) -> Iterator[str]:
        """Yield a new version directory to write to, and commit it only if the block exits without an error."""
        number = max((version.number for version in self._written()), default=0) + 1
        version_type = f"since{since}" if since else "full"
        path = f"{self.location}/{number:010d}-{version_type}-{uuid.uuid4().hex[:8]}"
        yield path
        filesystem.touch(self.spark, f"{path}/{_PUBLISHED_MARKER}")

    def live(self) -> list[Version]:
        """Return the published versions that are not superseded: a full snapshot followed by any patches."""
        live_versions, covered_from = [], math.inf
        for version in reversed(self._written()):
            if version.number < covered_from and filesystem.exists(
                self.spark, f"{version.path}/{_PUBLISHED_MARKER}"
            ):
                live_versions.insert(0, version)
                covered_from = version.since
        return live_versions

    def superseded(self) -> list[str]:
        """Return the directories that new readers no longer use, for external retention cleanup."""
        live_versions = self.live()
        return [
            version.path
            for version in self._written()
            if live_versions
            and version < live_versions[-1]
            and version not in live_versions
        ]

    def current(self) -> str:
        """Return the directory of the latest full snapshot."""
        live_versions = self.live()
        if not live_versions:
            raise InputError(f"nothing has been published at {self.location}")
        return live_versions[0].path


@dataclass(frozen=True)
class Export:
    """Files for external tools, published to a fixed `folder` so that a recursive read finds only one export.

    Previous exports are archived intact under `_earlier`. Spark, Hive and Arrow skip names with a leading underscore.
    """

    spark: SparkSession
    location: str

    @property
    def folder(self) -> str:
        """The directory of the current export."""
        return f"{self.location}/current"

    @contextmanager
    def replace(self) -> Iterator[str]:
        """Yield a staging directory that replaces the current export if the block exits without an error.

        The swap takes two renames. A crash between them leaves no current export until the next one is written, but
        never a mix of old and new files.
        """
        current_exists = filesystem.exists(self.spark, self.folder)
        if current_exists and not filesystem.exists(
            self.spark, f"{self.folder}/{_PUBLISHED_MARKER}"
        ):
            raise InputError(
                f"{self.folder} is not an earlier export: choose another location"
            )
        staging_dir = f"{self.location}/_unfinished-{uuid.uuid4().hex[:8]}"
        yield staging_dir
        filesystem.touch(self.spark, f"{staging_dir}/{_PUBLISHED_MARKER}")
        if current_exists:
            archive_numbers = (
                int(archive_dir.rpartition("/")[2]) for archive_dir in self.earlier()
            )
            filesystem.move(
                self.spark,
                self.folder,
                f"{self.location}/_earlier/{max(archive_numbers, default=0) + 1:010d}",
            )
        filesystem.move(self.spark, staging_dir, self.folder)

    def earlier(self) -> list[str]:
        """Return the directories of archived exports, oldest first."""
        names = filesystem.list_children(self.spark, f"{self.location}/_earlier")
        return [f"{self.location}/_earlier/{name}" for name in names if name.isdigit()]


class PartitionLayout(NamedTuple):
    """An integer SQL expression to `partition` by and a `column` to sort by. Both may reference only key columns."""

    partition: str
    column: str


class VersionedTable:
    """A merge-on-read Parquet table that supports full replacement and upserts by `keys`.

    A merge writes only the changed rows, as a patch applied at read time. At `MAX_PATCHES`, the latest versions of
    similar size are compacted, so merge cost scales with the changes rather than the table size. With a `schema`, a
    table that was never written reads as empty. With a `layout`, pruning lets reads scale with the changes too.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        keys: Sequence[str] = (),
        schema: StructType | None = None,
        layout: PartitionLayout | None = None,
    ):
        self._spark = spark
        self._versions = VersionStore(spark, location)
        self._keys = list(keys)
        self._schema = schema
        self._layout = layout

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return bool(self._versions.live())

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame.

        With `near`, prune the read to the partitions those rows map to, and to their sort column range within each.
        """
        self._schema = (
            self._schema
            or self._spark.read.parquet(self._versions.current())
            .drop(_PARTITION_COLUMN)
            .schema
        )
        live_versions = self._versions.live()
        if live_versions:
            predicate = "true" if near is None else self._surroundings(near)
            return (
                self._combine(live_versions, predicate)
                .where("_removed IS NULL")
                .drop("_removed")
            )
        columns = (
            lit(None).cast(field.dataType).alias(field.name)
            for field in self._schema.toNullable()
        )
        return self._spark.range(1).select(*columns).limit(0)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Replace the table contents with `rows` and return the new snapshot."""
        with self._versions.publish() as path:
            self._write(rows, path)
        self._schema = rows.schema
        return self.read()

    def merge(self, rows: DataFrame, clear: DataFrame | None = None) -> None:
        """Upsert `rows`, replacing all stored rows for each key, and delete the keys that appear only in `clear`.

        This operation is idempotent.
        """
        live_versions = self._versions.live()
        if not live_versions:
            self.replace(rows)
            return
        self._schema = self._schema or rows.schema
        patch_df = (
            rows
            if clear is None
            else union_by_name(rows, derive(clear.select(*self._keys), _removed="true"))
        )
        with self._versions.publish(since=live_versions[-1].number + 1) as path:
            self._write(patch_df, path)
        if len(live_versions) >= MAX_PATCHES:
            self._compact()

    def _write(self, rows: DataFrame, path: str) -> None:
        if self._layout is None:
            rows.write.parquet(path)
            return
        partitioned_df = derive(
            rows, **{_PARTITION_COLUMN: self._layout.partition}
        ).hint("rebalance", _PARTITION_COLUMN)
        partitioned_df.sortWithinPartitions(
            _PARTITION_COLUMN, self._layout.column
        ).write.parquet(path, partitionBy=_PARTITION_COLUMN)
        if not any(
            name.startswith(_PARTITION_COLUMN)
            for name in filesystem.list_children(self._spark, path)
        ):
            rows.limit(0).write.parquet(f"{path}/{_PARTITION_COLUMN}=0")

    def _surroundings(self, rows: DataFrame) -> str:
        """Build a pruning predicate covering the partitions of `rows` and their sort column range within each."""
        partition_expr, sort_column = self._layout
        data_type = self._schema[sort_column].dataType.simpleString()
        bounds = named(
            low=f"string(min({sort_column}))", high=f"string(max({sort_column}))"
        )
        range_predicates = [
            f"{_PARTITION_COLUMN} = {partition_value} AND {sort_column} >= cast({literal(low)} AS {data_type})"
            f" AND {sort_column} <= cast({literal(high)} AS {data_type})"
            for partition_value, low, high in rows.groupBy(
                *named(number=partition_expr)
            )
            .agg(*bounds)
            .collect()
        ]
        return " OR ".join(range_predicates) or "false"

    def _combine(
        self, versions: Sequence[Version], predicate: str = "true"
    ) -> DataFrame:
        """Return each key's rows from the latest version containing it. `_removed` rows are tombstones."""
        reader = self._spark.read.schema(
            StructType(list(self._schema)).add("_removed", "boolean")
        )
        version_dfs = [
            reader.parquet(version.path).where(predicate).drop(_PARTITION_COLUMN)
            for version in versions
        ]
        if len(versions) == 1:
            return version_dfs[0]
        if not self._keys:
            raise InputError(
                f"the table at {self._versions.location} was updated by key, so name its keys"
            )
        history_df = union_by_name(
            *(
                derive(df, _since=str(version.since))
                for df, version in zip(version_dfs, versions)
            )
        )
        latest_patch_df = (
            history_df.where("_since > 0")
            .groupBy(*self._keys)
            .agg(*named(_newest="max(_since)"))
        )
        return (
            lookup_join(history_df, latest_patch_df, self._keys)
            .where("_since = coalesce(_newest, 0)")
            .drop("_since", "_newest")
        )

    def _compact(self) -> None:
        live_versions = self._versions.live()
        sizes = [
            filesystem.size(self._spark, version.path) for version in live_versions
        ]
        start_index = len(live_versions) - 2
        while start_index > 0 and sizes[start_index - 1] <= MAX_REWRITE_FACTOR * sum(
            sizes[start_index:]
        ):
            start_index -= 1
        if start_index == 0:
            self.replace(self.read())
            return
        with self._versions.publish(since=live_versions[start_index].since) as path:
            self._write(self._combine(live_versions[start_index:]), path)
