"""Batch and streaming readers for input tables."""

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lotledger.errors import InputError
from lotledger.schemas import Schema, conform_to_schema, to_struct_type
from lotledger.sources import filesystem

_MISSING_INPUT_ERRORS = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_if_exists(read_fn: Callable[[], DataFrame]) -> DataFrame | None:
    """Return the result of `read_fn`, or None if it finds no files."""
    try:
        return read_fn()
    except AnalysisException as error:
        if error.getCondition() in _MISSING_INPUT_ERRORS:
            return None
        raise


def read_table(spark: SparkSession, location: str, schema: Schema) -> DataFrame:
    """Read a Parquet file or directory, raising an error that names any missing table or column."""
    return conform_to_schema(
        read_if_exists(lambda: spark.read.parquet(location)), schema, location
    )


def stream_table(
    spark: SparkSession,
    location: str,
    schema: Schema,
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """Stream a Parquet file, or a directory that receives new Parquet files. The directory may start out empty."""
    if not filesystem.exists(spark, location):
        raise InputError(f"missing input: {location}")
    existing_df = read_if_exists(lambda: spark.read.parquet(location))
    reader = spark.readStream.schema(
        to_struct_type(schema) if existing_df is None else existing_df.schema
    )
    # The streaming file source accepts directories and globs but not a plain file path.
    pattern = (
        f"{location[:-1]}[{location[-1]}]"
        if filesystem.is_file(spark, location)
        else location
    )
    return conform_to_schema(
        reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(pattern),
        schema,
        location,
    )
