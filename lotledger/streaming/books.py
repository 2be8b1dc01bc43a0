"""Incrementally maintain transactions and lot allocations from a stream of ledger entries."""

from pyspark.sql import DataFrame

from lotledger.distributed.joins import semi_join, anti_join
from lotledger.distributed.threads import run_concurrently
from lotledger.functions.columns import named
from lotledger.operators import lots
from lotledger.operators.transactions import pairs_to_transactions, pair_legs
from lotledger.schemas import ALLOCATIONS, BOOK_KEY, TRADE_KEY, to_struct_type
from lotledger.sources.scratch import materialize
from lotledger.sources.sizes import propagate_size_stats
from lotledger.sources.store import PartitionLayout, VersionedTable
from lotledger.streaming.runner import StreamingTable, start

# Open lots can be arbitrarily old, so a micro-batch needs the full history of its own accounts and no others.
_ACCOUNT_LAYOUT = PartitionLayout("pmod(xxhash64(account_id), 32)", "account_id")


def start_transactions_stream(
    entries: DataFrame, output: str, every: str | None = None
) -> StreamingTable:
    """Start a stream that maintains `transactions` and `rejected_refids`. Legs may arrive separately, in any order."""
    spark = entries.sparkSession
    paired = pair_legs(entries)
    transactions = VersionedTable(
        spark, f"{output}/transactions", TRADE_KEY, pairs_to_transactions(paired).schema
    )
    rejected_refids = VersionedTable(spark, f"{output}/rejected_refids", TRADE_KEY)

    def process_batch(batch: DataFrame) -> None:
        changes = materialize(batch, spark)
        invalid = changes.where("reason IS NOT NULL").select(*TRADE_KEY, "reason")
        run_concurrently(
            spark,
            lambda: transactions.merge(pairs_to_transactions(changes), clear=invalid),
            lambda: rejected_refids.merge(invalid),
        )

    return StreamingTable(start(paired, process_batch, output, every), transactions)


def _recompute_allocations(
    allocations: VersionedTable, existing_transactions: DataFrame, changes: DataFrame
) -> None:
    """Recompute allocations in each book affected by the changed refids, starting from its earliest change."""
    old_movements = lots.movements(existing_transactions)
    new_movements = lots.movements(pairs_to_transactions(changes))
    affected_movements = materialize(
        semi_join(old_movements, changes, TRADE_KEY).unionByName(new_movements)
    )
    books = materialize(
        affected_movements.groupBy(*BOOK_KEY).agg(*named(since="min(time)"))
    )
    unchanged = anti_join(
        lots.resume_books(old_movements, allocations.read(near=books), books),
        changes,
        TRADE_KEY,
    )
    movements = materialize(unchanged.unionByName(new_movements), group_by=BOOK_KEY)
    recomputed = lots.matches_to_allocations(lots.match_oldest_first(movements))
    allocations.merge(
        recomputed,
        clear=movements.unionByName(affected_movements).where(lots.IS_DISPOSAL),
    )


def start_allocations_stream(
    entries: DataFrame, output: str, every: str | None = None
) -> StreamingTable:
    """Start a stream that maintains FIFO `allocations`, recomputing the affected books when entries arrive late."""
    spark = entries.sparkSession
    paired = pair_legs(entries)
    transactions = VersionedTable(
        spark,
        f"{output}/transactions",
        TRADE_KEY,
        pairs_to_transactions(paired).schema,
        _ACCOUNT_LAYOUT,
    )
    allocations = VersionedTable(
        spark,
        f"{output}/allocations",
        TRADE_KEY,
        to_struct_type(ALLOCATIONS),
        _ACCOUNT_LAYOUT,
    )

    def process_batch(batch: DataFrame) -> None:
        changes = materialize(batch, spark, group_by=["account_id"])
        if transactions.exists():
            _recompute_allocations(
                allocations, transactions.read(near=changes), changes
            )
        else:
            allocations.replace(
                lots.fifo_allocations(
                    propagate_size_stats(changes, pairs_to_transactions(changes))
                )
            )
        # Write transactions last, so a replayed micro-batch can still see the ones it deletes.
        transactions.merge(
            pairs_to_transactions(changes), clear=changes.where("reason IS NOT NULL")
        )

    return StreamingTable(start(paired, process_batch, output, every), allocations)
