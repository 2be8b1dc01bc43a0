"""Builders for small document tables. All text is synthetic."""

import random
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lotledger.llm.rows import BROADCAST_ENTRIES_SETTING

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# The operators' output and intermediate column names, plus one that needs quoting and one that differs only in case.
CONFLICTING_COLUMNS = """
    row key host lines line place places kept size count target copies draw fingerprint seed ids spans found parts
    features label score digest a.b N_Words
""".split()


def prose(seed: int, words: int = 40) -> str:
    """Generate a line of random words."""
    rng = random.Random(seed)
    syllables = (
        "th",
        "er",
        "an",
        "ou",
        "ing",
        "ble",
        "ré",
        "sch",
        "ón",
        "ka",
        "mi",
        "lo",
    )
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def table(
    texts: Sequence, sources: Sequence | None = None, ids: Sequence | None = None
) -> pa.Table:
    """Build a document table from `texts`. By default, ids start at 0 and all documents share one source."""
    columns = {
        "doc_id": range(len(texts)) if ids is None else ids,
        "text": texts,
        "lang": [text and "en" for text in texts],
        "source": ["site"] * len(texts) if sources is None else sources,
        "n_chars": [None if text is None else len(text) for text in texts],
    }
    return pa.table(columns, SCHEMA)


def make_edge_case_table() -> pa.Table:
    """Build a table with nulls, empty and very long texts, duplicate ids and rows, and conflicting column names."""
    rows = [
        (0, None, None),
        (1, "", "a"),
        (2, " \t\r\n\x0b\x0c", "a"),
        (3, "\n".join(prose(seed, 100) for seed in range(100, 2100)), "b"),
        (4, prose(4), None),
        (4, prose(4), None),
        (4, prose(5), "b"),
        (None, prose(6), "a"),
        (
            7,
            "İ ǅ e\u0301 \u00a0x\u2003y \U0001f600 \x00 \u2581 日本語 <|endoftext|> "
            + "z" * 3000,
            "é",
        ),
    ]
    ids, texts, sources = zip(*rows)
    docs = table(texts, sources, ids)
    for name in CONFLICTING_COLUMNS:
        docs = docs.append_column(name, pa.array([f"own {name}"] * len(rows)))
    return docs


def make_docs_df(
    spark: SparkSession, texts: Sequence, sources: Sequence | None = None
) -> DataFrame:
    """Build a document DataFrame with the same defaults as `table`."""
    return spark.createDataFrame(table(texts, sources))


def saved(directory: Path, **tables: pa.Table) -> str:
    """Write each table to `<directory>/<name>.parquet` and return the directory."""
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, directory / f"{name}.parquet")
    return str(directory)


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, sorted by `doc_id` with nulls last."""
    return df.toArrow().sort_by("doc_id").to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def without_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable broadcast joins, as if every result table exceeded the broadcast threshold."""
    config_keys = (BROADCAST_ENTRIES_SETTING, "spark.sql.autoBroadcastJoinThreshold")
    for key in config_keys:
        spark.conf.set(key, "-1")
    try:
        yield
    finally:
        for key in config_keys:
            spark.conf.unset(key)
