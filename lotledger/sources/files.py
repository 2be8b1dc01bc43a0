"""Flat-file I/O for downloaded candles and the library's own CSV exports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lotledger.distributed.joins import lookup_join
from lotledger.schemas import CANDLE_SOURCES, require_columns, to_struct_type
from lotledger.sources.tables import read_if_exists

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CSV_EXPORT_OPTIONS = {
    **_CSV_OPTIONS,
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# Quoted fields may contain newlines, so the files are not splittable on read and their size must be capped.
_MAX_LINES_PER_FILE = 1_000_000
# Spark also reads a quoted empty string as null unless `nullValue` is set to something else.
_NULL_SENTINEL = "\0null\0"


def write_csv(df: DataFrame, location: str) -> None:
    """Write CSV files with headers, preserving row order. Nulls become empty fields and empty strings are quoted."""
    df.write.options(**_CSV_EXPORT_OPTIONS, maxRecordsPerFile=_MAX_LINES_PER_FILE).csv(
        location
    )


def read_written_csv(
    spark: SparkSession, location: str, schema: StructType | str
) -> DataFrame:
    """Read the output of `write_csv`, round-tripping all values exactly."""
    reader = spark.read.options(
        **_CSV_EXPORT_OPTIONS,
        nullValue=_NULL_SENTINEL,
        multiLine="true",
        mode="FAILFAST",
    )
    return reader.schema(schema).csv(location)


def read_candle_files(
    spark: SparkSession, paths_by_asset: Mapping[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Return the raw candle lines and the asset-to-path source table. Each file is read once, in a single scan."""
    paths = sorted(set(paths_by_asset.values()))

    def list_input_files(path: str) -> list[str]:
        return require_columns(
            read_if_exists(lambda: spark.read.text(path)), [], path
        ).inputFiles()

    path_lookup_df = spark.createDataFrame(
        [(path, uri) for path in paths for uri in list_input_files(path)],
        "path string, uri string",
    )
    lines_df = spark.read.text(paths).selectExpr(
        "input_file_name() AS uri", "value AS line"
    )
    sources_df = spark.createDataFrame(
        list(paths_by_asset.items()), to_struct_type(CANDLE_SOURCES)
    )
    return (
        lookup_join(lines_df, path_lookup_df, ["uri"]).select("path", "line"),
        sources_df,
    )
