"""Corrections and late-arriving entries from subsequent exports."""

from pyspark.sql import DataFrame

from lotledger.distributed.joins import anti_join, lookup_join
from lotledger.functions.columns import named, struct
from lotledger.schemas import LEDGER, REVISIONS, TIME, require_columns

# Settled entries are keyed by txid. Announcements have no txid and are keyed by all of their columns.
ENTRY_IDENTITY_KEY = ("account_id", "txid", "announcement")

_ANNOUNCEMENT = f"if(txid IS NULL, {struct(LEDGER)}, NULL) AS announcement"


def with_null_version(ledger: DataFrame) -> DataFrame:
    """Return ledger rows with their `ENTRY_IDENTITY_KEY` and a null `version`, which any revision supersedes."""
    version_expr = (
        f"cast(NULL AS struct<received_at: {TIME}, revision_id: bigint>) AS version"
    )
    return require_columns(ledger, LEDGER, "ledger").selectExpr(
        *LEDGER, _ANNOUNCEMENT, version_expr
    )


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision received for each entry, with the same schema as `with_null_version`."""
    versions = require_columns(revisions, REVISIONS, "revisions").selectExpr(
        *LEDGER, _ANNOUNCEMENT, "struct(received_at, revision_id) AS version"
    )
    latest = versions.groupBy(*ENTRY_IDENTITY_KEY).agg(
        *named(entry=f"max_by({struct(versions.columns)}, version)")
    )
    return latest.select("entry.*")


def filter_newer_revisions(revisions: DataFrame, saved_entries: DataFrame) -> DataFrame:
    """Return the latest revisions that are newer than `saved_entries`, so batches can arrive in any order."""
    applied_versions = saved_entries.where("version IS NOT NULL").selectExpr(
        *ENTRY_IDENTITY_KEY, "version AS applied"
    )
    joined = lookup_join(
        get_latest_revisions(revisions), applied_versions, ENTRY_IDENTITY_KEY
    )
    return joined.where("applied IS NULL OR version > applied").drop("applied")


def apply_revisions(ledger: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the raw ledger with the latest revision of each entry upserted."""
    latest = get_latest_revisions(revisions)
    return (
        anti_join(with_null_version(ledger), latest, ENTRY_IDENTITY_KEY)
        .unionByName(latest)
        .select(*LEDGER)
    )
