"""Incremental year-end closing, with restatement for accounts whose history has changed.

In addition to its open lots, each account has one checksum record per closed year: a `digest` of that year's
transactions, and `history`, a cumulative digest of all its transactions to date. An account's year is (re)closed if and
only if its stored record differs from the one computed from the current transactions. This one check skips completed
work, resumes interrupted runs and propagates corrections to all later years, without relying on row counts.
"""

from collections.abc import Collection
from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from lotledger.distributed.joins import semi_join, lookup_join
from lotledger.distributed.ordered import Rows
from lotledger.errors import InputError
from lotledger.functions.columns import derive, named, union_by_name
from lotledger.operators import lots
from lotledger.schemas import (
    QUANTITY,
    TIME,
    TRADE_KEY,
    conform_to_schema,
    require_columns,
    to_struct_type,
)
from lotledger.sources.filesystem import list_children
from lotledger.sources.scratch import materialize, scratch_scope
from lotledger.sources.store import PartitionLayout, VersionedTable

_ACCOUNT = ["account_id"]
_ACCOUNT_SCHEMA = {"account_id": "bigint"}
_LOT_SCHEMA = {
    **_ACCOUNT_SCHEMA,
    "refid": "string",
    "asset": "string",
    "time": TIME,
    "remaining": QUANTITY,
}
# A digest is a sum of 64-bit hashes, so it is order-independent and additive across years. It is 0 for empty input.
_DIGEST_TYPE = "decimal(38,0)"
_SNAPSHOT_SCHEMA = {**_LOT_SCHEMA, "digest": _DIGEST_TYPE, "history": _DIGEST_TYPE}
_CONTENT_COLUMNS = (
    *TRADE_KEY,
    "time",
    "asset_buy",
    "amount_buy",
    "asset_sell",
    "amount_sell",
)
_LAYOUT = PartitionLayout("pmod(xxhash64(account_id), 16)", "account_id")


@dataclass(frozen=True)
class Scope:
    """The accounts and years for which the caller supplies every transaction. None means all accounts or all years.

    `accounts` is any DataFrame with an `account_id` column. Within the scope, a missing transaction counts as deleted.
    """

    accounts: DataFrame | None = None
    years: Collection[int] | None = None


_EMPTY_SCOPE = Scope(years=())


def close_year(opening_lots: DataFrame | None, transactions: DataFrame) -> DataFrame:
    """Compute the closing lots from the opening lots and one year's transactions. No other history is needed."""
    movements = lots.movements(transactions)
    if opening_lots is not None:
        movements = union_by_name(
            movements,
            opening_lots.selectExpr(
                *TRADE_KEY, "asset", "time", "'lot' AS side", "remaining AS quantity"
            ),
        )
    closing_lots = lots.open_lots(materialize(movements, group_by=_ACCOUNT))
    return closing_lots.withColumnRenamed("quantity", "remaining").select(*_LOT_SCHEMA)


class ClosedYears:
    """Year-end snapshots of open lots, stored under `<location>/<year>`.

    A snapshot also covers any immediately following years with no activity.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location

    def years(self) -> list[int]:
        """List the years that have their own snapshot table."""
        names = list_children(self._spark, self._location)
        return sorted(
            int(name)
            for name in names
            if name.isdigit() and self._table(int(name)).exists()
        )

    def close(self, transactions: DataFrame, whole: Scope = _EMPTY_SCOPE) -> None:
        """Close every year up to that of the last transaction. Closed years and other accounts may be omitted.

        Omitted accounts and years keep their lots. Previously closed transactions are discarded only within `whole`,
        the scope declared to be complete. If any others would be lost, or are missing but needed because an earlier
        year has changed, an `InputError` naming the account and year is raised before anything is written.
        """
        self._update(
            derive(
                require_columns(transactions, _CONTENT_COLUMNS, "transactions"),
                tax_year="year(time)",
            ),
            whole,
        )

    def restate(self, transactions: DataFrame, accounts: DataFrame) -> None:
        """Recompute the closed years for `accounts` from their full transaction history, which may be empty.

        Other accounts are unaffected. No year is added: transactions before the first closed year are assigned to it,
        and those after the last are left for a later closing.
        """
        if years := self.years():
            account_txns = semi_join(
                require_columns(transactions, _CONTENT_COLUMNS, "transactions"),
                accounts,
                _ACCOUNT,
            )
            with_tax_year = derive(
                account_txns, tax_year=f"greatest(year(time), {years[0]})"
            ).where(f"tax_year <= {years[-1]}")
            self._update(with_tax_year, Scope(accounts))

    def read(self) -> DataFrame:
        """Return the closing lots for every `tax_year`. Later closings do not affect the returned DataFrame."""
        years = self.years()
        spans = [
            f"explode(sequence({year}, {next_year - 1}))"
            for year, next_year in pairwise(years)
        ] + years[-1:]
        yearly_dfs = (
            derive(self._lots(year), tax_year=str(span))
            for year, span in zip(years, spans)
        )
        empty_df = derive(
            self._spark.createDataFrame([], to_struct_type(_LOT_SCHEMA)).limit(0),
            tax_year="0",
        )
        return union_by_name(empty_df, *yearly_dfs).select("tax_year", *_LOT_SCHEMA)

    def _table(self, year: int) -> VersionedTable:
        return VersionedTable(
            self._spark,
            f"{self._location}/{year}",
            _ACCOUNT,
            to_struct_type(_SNAPSHOT_SCHEMA),
            _LAYOUT,
        )

    def _lots(self, year: int, near: DataFrame | None = None) -> DataFrame:
        return self._table(year).read(near).where("digest IS NULL").select(*_LOT_SCHEMA)

    def _records(self, year: int, near: DataFrame | None) -> DataFrame:
        records = self._table(year).read(near).where("digest IS NOT NULL")
        return records.selectExpr(
            "account_id",
            f"{year} AS tax_year",
            "digest AS old_digest",
            "history AS old_history",
        )

    def _due(
        self, input_digests: DataFrame, years: list[int], whole: Scope
    ) -> DataFrame:
        """Return the new checksum record for each account and year to close. `lacking` flags missing transactions."""
        closed_years, affected_accounts = self.years(), None
        # Other accounts are needed only if they must be carried forward into a new year.
        if years == closed_years and (
            whole.accounts is not None or whole == _EMPTY_SCOPE
        ):
            affected_accounts = union_by_name(
                *(
                    df.select("account_id")
                    for df in (input_digests, whole.accounts)
                    if df is not None
                )
            )
        digest_cols = ("supplied", "old_digest", "old_history")
        records = [self._records(year, affected_accounts) for year in closed_years]
        digests = union_by_name(
            derive(input_digests, old_digest="NULL", old_history="NULL"), *records
        )
        year_spine = (
            digests.select("account_id")
            .distinct()
            .selectExpr("*", f"explode({_int_array_literal(years)}) AS tax_year")
        )
        agg_exprs = {
            column: f"max(cast({column} AS {_DIGEST_TYPE}))" for column in digest_cols
        }
        account_years = (
            union_by_name(digests, year_spine)
            .groupBy("account_id", "tax_year")
            .agg(*named(**agg_exprs))
        )
        if whole.accounts is None:
            account_years = derive(account_years, is_named="true")
        else:
            account_years = lookup_join(
                account_years,
                whole.accounts.selectExpr("account_id", "true AS is_named"),
                _ACCOUNT,
            )
        year_in_scope = (
            "true"
            if whole.years is None
            else f"array_contains({_int_array_literal(whole.years)}, tax_year)"
        )
        account_years = derive(
            account_years,
            is_whole=f"is_named IS NOT NULL AND {year_in_scope}",
            digest="coalesce(supplied, if(is_whole, NULL, old_digest), 0)",
        )
        running_window, full_window = (
            frame.window(_ACCOUNT, ["tax_year"]) for frame in (Rows.SO_FAR, Rows.ALL)
        )
        # Accounts outside this run are only carried into new years, even if an interrupted run left them partly closed.
        history = f"""if(bool_or(is_whole OR supplied IS NOT NULL) {full_window},
            sum(digest) {running_window}, coalesce(last(old_history, true) {running_window}, 0))"""
        pending = derive(account_years, history=history).where(
            "history != nvl(old_history, 0) OR digest != nvl(old_digest, 0)"
        )
        is_incomplete = "NOT is_whole AND nvl(old_digest, 0) != 0 AND NOT supplied <=> old_digest AS lacking"
        return pending.selectExpr(
            "account_id", "tax_year", "digest", "history", is_incomplete
        )

    def _update(self, transactions: DataFrame, whole: Scope) -> None:
        with scratch_scope(self._spark):
            if whole.accounts is not None:
                whole = replace(
                    whole,
                    accounts=materialize(
                        conform_to_schema(
                            whole.accounts, _ACCOUNT_SCHEMA, "accounts"
                        ).distinct()
                    ),
                )
            transactions = materialize(
                transactions.select(*_CONTENT_COLUMNS, "tax_year"),
                partition_by="tax_year",
            )
            digest = (
                f"sum(cast(xxhash64({', '.join(_CONTENT_COLUMNS)}) AS {_DIGEST_TYPE}))"
            )
            input_digests = materialize(
                transactions.groupBy("account_id", "tax_year").agg(
                    *named(supplied=digest)
                )
            )
            years = sorted(
                {
                    *self.years(),
                    *(
                        year
                        for (year,) in input_digests.select("tax_year")
                        .distinct()
                        .collect()
                    ),
                }
            )
            pending = materialize(self._due(input_digests, years, whole))
            pending_years = dict(
                pending.groupBy("tax_year")
                .agg(*named(example="min(if(lacking, account_id, NULL))"))
                .collect()
            )
            for year, incomplete_account in sorted(pending_years.items()):
                if incomplete_account is not None:
                    raise InputError(
                        f"{year} must be closed again for account {incomplete_account}: "
                        "supply all its transactions of that year and state that they are whole"
                    )
            for previous_year, year in pairwise([None, *years]):
                if year in pending_years:
                    self._close_accounts(
                        year,
                        previous_year,
                        pending.where(f"tax_year = {year}"),
                        transactions,
                    )

    def _close_accounts(
        self,
        year: int,
        previous_year: int | None,
        pending: DataFrame,
        transactions: DataFrame,
    ) -> None:
        """Replace the pending accounts' lots and checksum records in a single write to keep them consistent."""
        opening_lots = (
            None
            if previous_year is None
            else semi_join(self._lots(previous_year, near=pending), pending, _ACCOUNT)
        )
        closing_lots = close_year(
            opening_lots,
            semi_join(transactions.where(f"tax_year = {year}"), pending, _ACCOUNT),
        )
        self._table(year).merge(
            union_by_name(closing_lots, pending).select(*_SNAPSHOT_SCHEMA)
        )


def _int_array_literal(years: Collection[int]) -> str:
    return f"cast(array({', '.join(map(str, years))}) AS array<int>)"
