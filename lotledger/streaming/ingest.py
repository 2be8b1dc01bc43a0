"""Streaming ingestion of ledger uploads."""

from pyspark.sql import DataFrame

from lotledger.distributed.threads import run_concurrently
from lotledger.functions.columns import derive, struct
from lotledger.operators.ledger import OPERATION
from lotledger.schemas import ENTRY_COLUMNS
from lotledger.sources.lines import LEDGER_FILE
from lotledger.sources.scratch import materialize
from lotledger.sources.store import VersionedTable
from lotledger.sources.uploads import QUARANTINE_COLUMNS, LINE_KEY, parse_uploads
from lotledger.streaming.runner import StreamingTable, start


def _flatten_struct(df: DataFrame, column: str) -> DataFrame:
    return df.where(f"{column} IS NOT NULL").select(f"{column}.*")


def start_uploads_stream(
    uploads: DataFrame, output: str, every: str | None = None
) -> StreamingTable:
    """Start a stream that upserts deduplicated entries into `ledger` and invalid files and lines into `quarantine`."""
    spark = uploads.sparkSession
    lines = derive(parse_uploads(uploads, LEDGER_FILE), operation=OPERATION).selectExpr(
        f"if(reason IS NULL AND line_no > 1, {struct(ENTRY_COLUMNS)}, NULL) AS entry",
        f"if(reason IS NULL, NULL, {struct(QUARANTINE_COLUMNS)}) AS fault",
    )
    ledger = VersionedTable(
        spark, f"{output}/ledger", ENTRY_COLUMNS, _flatten_struct(lines, "entry").schema
    )
    quarantine = VersionedTable(spark, f"{output}/quarantine", LINE_KEY)

    def process_batch(batch: DataFrame) -> None:
        changes = materialize(batch, spark)
        run_concurrently(
            spark,
            lambda: ledger.merge(_flatten_struct(changes, "entry")),
            lambda: quarantine.merge(_flatten_struct(changes, "fault")),
        )

    # The count deduplicates map-side, before the shuffle. Upserting a later duplicate is idempotent.
    return StreamingTable(
        start(lines.groupBy("entry", "fault").count(), process_batch, output, every),
        ledger,
    )
