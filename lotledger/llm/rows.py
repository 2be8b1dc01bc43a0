"""Helpers for passing input columns through an operator, joining results back to them, and sampling rows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from lotledger.functions.columns import named
from lotledger.schemas import require_columns
from lotledger.sources.scratch import materialize

# Result tables with up to this many entries are broadcast. Larger ones use a shuffle join.
BROADCAST_ENTRIES_SETTING = "spark.lotledger.llm.broadcastEntries"
DEFAULT_BROADCAST_ENTRIES = 500_000

_RANDOM_BITS = 52
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def wrap_rows(
    docs: DataFrame, required: Sequence[str], /, **expressions: str
) -> DataFrame:
    """Nest the input columns in a `row` struct so that working columns can be added without name collisions."""
    return require_columns(docs, required, "documents").select(
        struct("*").alias("row"), *named(**expressions)
    )


def unwrap_rows(
    wrapped: DataFrame, /, *result_columns: str, **expressions: str
) -> DataFrame:
    """Flatten the `row` struct, adding or replacing columns from `result_columns` and `expressions`."""
    output_exprs = {name: name for name in result_columns} | expressions
    columns = []
    for name in wrapped.schema["row"].dataType.names:
        replacement = output_exprs.pop(name.lower(), None)
        columns.append(
            expr(replacement).alias(name.lower())
            if replacement
            else col("row")[name].alias(name)
        )
    return wrapped.select(*columns, *named(**output_exprs))


def with_text(wrapped: DataFrame, text_expr: str) -> DataFrame:
    """Flatten the `row` struct and replace its text. If `n_chars` exists, recompute it where the text changed."""
    updates = {"text": text_expr}
    if "n_chars" in wrapped.schema["row"].dataType.names:
        updates["n_chars"] = (
            f"if({text_expr} <=> row.text, row.n_chars, length({text_expr}))"
        )
    return unwrap_rows(wrapped, **updates)


def settle(df: DataFrame) -> DataFrame:
    """Materialize the small result of a large shuffle and have Spark clean up the shuffle files immediately."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def fits_broadcast(df: DataFrame, n_entries: int) -> bool:
    """Return whether `n_entries` is within the session's broadcast threshold."""
    return n_entries <= int(
        df.sparkSession.conf.get(
            BROADCAST_ENTRIES_SETTING, str(DEFAULT_BROADCAST_ENTRIES)
        )
    )


def hint_build_side(df: DataFrame) -> DataFrame:
    """Count a materialized table and hint it as the build side of a hash join, to avoid sorting document text."""
    return df.hint("broadcast" if fits_broadcast(df, df.count()) else "shuffle_hash")


def coalesce_if_small(df: DataFrame) -> DataFrame:
    """Count a materialized table and, if it is small, coalesce it to one partition so grouping needs no shuffle."""
    return df.coalesce(1) if fits_broadcast(df, df.count()) else df


def hash_uniform(*keys: str) -> str:
    """Build a SQL expression that deterministically hashes `keys` to a uniform value in the open interval (0, 1)."""
    return f"((shiftrightunsigned(xxhash64({', '.join(keys)}), {64 - _RANDOM_BITS}) + 0.5D) / {2**_RANDOM_BITS}D)"


def bounded_sample(df: DataFrame, key: str, max_rows: int, seed: int) -> DataFrame:
    """Return a uniform sample of at most `max_rows` rows, independent of row order and partitioning.

    Rows with the same key are sampled together. If only some fit within the limit, the other columns break ties.
    """
    random_value = expr(hash_uniform(str(seed), key))
    # Prefilter so that the input to the final sort stays close to the sample size.
    fraction = (max_rows + 6 * math.sqrt(max_rows) + 6) / max(df.count(), 1)
    return (
        df.where(random_value < fraction)
        .orderBy(random_value, key, *df.drop(key).columns)
        .limit(max_rows)
    )
