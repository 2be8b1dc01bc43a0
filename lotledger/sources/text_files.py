"""Read CSV files in a single pass as raw byte lines, tracking each line's source file and line number."""

from collections.abc import Mapping
from contextlib import suppress
from dataclasses import dataclass
from fnmatch import fnmatchcase

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from lotledger.distributed.joins import lookup_join
from lotledger.distributed.ordered import Rows, Sum
from lotledger.distributed.threads import run_concurrently
from lotledger.functions.columns import derive, literal, named, union_by_name
from lotledger.functions.parsing import Dialect
from lotledger.schemas import Schema, require_columns
from lotledger.sources import filesystem
from lotledger.sources.charsets import Charset, CharsetDecoder
from lotledger.sources.lines import FileKind, validate_lines, read_headers
from lotledger.sources.scratch import materialize
from lotledger.sources.tables import read_if_exists

# Spark's default open cost is 4 MB per file, which packs only a few small files into each task.
_OPEN_COST_BYTES = 16 * 1024
# By default, Spark runs one listing task per directory, up to 10,000 tasks.
_LISTING_TASKS_PER_CORE = 2
# Maximum size of a file that may be loaded into memory as a single value.
_MAX_WHOLE_FILE_BYTES = 4 * 1024 * 1024
# Files with any other extension may be compressed, and only Spark's text reader decompresses them.
_UNCOMPRESSED_FILE_PATTERN = r"(?i)\.(csv|tsv|txt)\z"

_PATH_SQL = "_metadata.file_path AS path"
_RAW_LINE_SQL = "substr(value, 1, length(value) - int(endswith(value, X'0D'))) AS raw"


def build_file_reader(
    spark: SparkSession, listing_options: Mapping[str, str]
) -> DataFrameReader:
    """Build a reader with recursive file lookup and the given Spark file listing options."""
    return spark.read.option("recursiveFileLookup", "true").options(**listing_options)


def build_small_files_session(spark: SparkSession) -> SparkSession:
    """Clone the session so each task lists many directories and reads many files. The original is not modified."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # A builder that reuses a session can leave cluster configs in it. They have no effect and cannot be set.
        with suppress(AnalysisException):
            session.conf.set(name, value)
    listing_tasks = _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    session.conf.set(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism", listing_tasks
    )
    session.conf.set("spark.sql.files.openCostInBytes", _OPEN_COST_BYTES)
    return session


def _split_binary_files(files: DataFrame) -> DataFrame:
    """Split the `content` of binary files into lines, stripping any byte-order mark. Line ids start at 0 per file.

    Each file is one split. Split ids are unique, which makes sorting cheap, and negative, unlike file offsets.
    """
    # Latin-1 maps every byte to a character, so the round trip is lossless.
    text_expr = "decode(substr(content, if(startswith(content, X'EFBBBF'), 4, 1)), 'ISO-8859-1') AS text"
    texts = files.selectExpr(
        _PATH_SQL, "~monotonically_increasing_id() AS split", text_expr
    )
    lines = texts.selectExpr(
        "path", "split", r"posexplode(split(text, '\n')) AS (id, line)"
    )
    return derive(lines, value="encode(line, 'ISO-8859-1')").selectExpr(
        "path", "split", "bigint(id) AS id", _RAW_LINE_SQL
    )


def _add_line_positions(text_df: DataFrame) -> DataFrame:
    """Add the file path, split and id to each line of a text scan. Ids are consecutive within a split."""
    position_exprs = (
        _PATH_SQL,
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS id",
    )
    return text_df.selectExpr(*position_exprs, "binary(value) AS value").selectExpr(
        "path", "split", "id", _RAW_LINE_SQL
    )


def _compute_split_offsets(files: DataFrame, lines: DataFrame) -> DataFrame:
    split_stats = lines.groupBy("path", "split").agg(
        *named(first_id="min(id)", lines="count(*)", head="min_by(raw, id)")
    )
    return derive(
        files.join(split_stats, "path", "left"),
        earlier=Sum("lines").over(Rows.BEFORE.window(["path"], ["split"])),
        first_raw=f"coalesce(first(head) {Rows.SO_FAR.window(['path'], ['split'])}, X'')",
    ).drop("lines", "head")


@dataclass(frozen=True)
class TextFiles:
    """The `lines` of a set of files and their input `splits`, each of which is read by a single task.

    A split records its `path`, its `first_id`, the number of `earlier` lines and the file's `first_raw` line. Every
    non-empty file has a split, including `hidden` files, which Spark's readers skip because of their names.
    """

    lines: DataFrame
    splits: DataFrame

    @classmethod
    def at(
        cls, spark: SparkSession, location: str, listing_options: Mapping[str, str]
    ) -> "TextFiles":
        """Read a file, directory or glob. Large files are split across tasks, and small files are packed together."""
        visible_files, hidden_paths = run_concurrently(
            spark,
            lambda: cls._visible(spark, location, listing_options),
            lambda: filesystem.hidden(spark, location),
        )
        splits = derive(visible_files.splits, hidden="false")
        path_glob = f"*/{listing_options.get('pathGlobFilter', '*')}"
        if skipped_paths := [
            path for path in hidden_paths if fnmatchcase(path, path_glob)
        ]:
            skipped_files = spark.createDataFrame(pa.table({"path": skipped_paths}))
            splits = union_by_name(
                splits,
                derive(skipped_files, hidden="true", earlier="0L", first_raw="X''"),
            )
        return cls(visible_files.lines, splits)

    @classmethod
    def _visible(
        cls, spark: SparkSession, location: str, listing_options: Mapping[str, str]
    ) -> "TextFiles":
        """Read the files that are visible to Spark's file listing.

        Initializing Spark's text reader costs several times as much as reading a small file, so those are read whole.
        Only large or compressed files use the text reader, and the location is listed again only if there are any.
        """
        session = build_small_files_session(spark)
        max_bytes = min(_MAX_WHOLE_FILE_BYTES, session._jconf.filesMaxPartitionBytes())
        is_small = f"(_metadata.file_size <= {max_bytes} AND _metadata.file_name RLIKE {literal(_UNCOMPRESSED_FILE_PATTERN)})"

        def scan(file_format: str) -> DataFrame:
            df = read_if_exists(
                lambda: build_file_reader(session, listing_options).load(
                    location, file_format, lineSep="\n"
                )
            )
            return require_columns(df, [], location)

        def read_small_and_list_remaining(files: DataFrame) -> list[DataFrame]:
            return run_concurrently(
                spark,
                lambda: materialize(_split_binary_files(files.where(is_small)), spark),
                lambda: materialize(
                    files.where(f"NOT {is_small}").selectExpr(_PATH_SQL), spark
                ),
            )

        # Each scan holds the full file listing on the driver, so run the two scans sequentially.
        lines, remaining_files = read_small_and_list_remaining(scan("binaryFile"))
        splits = lines.where("id = 0").select(
            "path", "split", *named(first_id="id", earlier="0L", first_raw="raw")
        )
        if remaining_files.isEmpty():
            return cls(lines, splits)
        remaining_lines = materialize(
            _add_line_positions(scan("text").where(f"NOT {is_small}")), spark
        )
        return cls(
            union_by_name(lines, remaining_lines),
            union_by_name(
                splits, _compute_split_offsets(remaining_files, remaining_lines)
            ),
        )

    def judge(
        self,
        kind: FileKind,
        dialect: Dialect,
        charset: Charset | CharsetDecoder,
        columns: Schema,
    ) -> DataFrame:
        """Decode, parse and validate the non-empty lines, joined with the columns of their splits.

        Line 1 carries the file-level status and is the only row returned for an invalid file. An invalid byte in a
        header affects only the column name that contains it. `raw` holds the bytes of lines that cannot be decoded.
        """
        headers = derive(self.splits, first_line=charset.text("first_raw")).drop(
            "first_raw"
        )
        headers = read_headers(headers, "first_line", kind, dialect, columns)
        hidden_overrides = {
            "status": "if(hidden, 'hidden_name', status)",
            "missing_columns": "if(hidden, NULL, missing_columns)",
        }
        splits = materialize(derive(headers, **hidden_overrides))
        numbered = derive(
            lookup_join(self.lines, splits, ["path", "split"]),
            line_no="earlier + id - first_id + 1",
        )
        data_lines = numbered.where(
            "line_no > 1 AND length(raw) > 0 AND status IS NULL"
        )
        header_lines = derive(
            splits.where("earlier = 0"), line_no="1L", line="first_line"
        )
        validated = validate_lines(
            union_by_name(derive(data_lines, line=charset.text("raw")), header_lines),
            kind,
            dialect,
            columns,
        )
        encoding_checked = derive(
            validated, raw=f"if({charset.is_valid('raw', 'line')}, NULL, raw)"
        )
        return derive(
            encoding_checked, reason="if(raw IS NULL, reason, 'bad_encoding')"
        )
