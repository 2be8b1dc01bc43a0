"""Match coin transfers between accounts and carry over their cost basis."""

from pyspark.sql import DataFrame

from lotledger.distributed.components import connected_components
from lotledger.distributed.intervals import join_overlapping_intervals
from lotledger.distributed.joins import lookup_join
from lotledger.distributed.ordered import Nearest, OrderedGroups, Rows
from lotledger.functions.assets import is_base_currency, is_euro
from lotledger.functions.columns import derive, named, union_by_name
from lotledger.functions.money import total, worth
from lotledger.functions.times import EPOCH
from lotledger.operators.lots import match_oldest_first, movements_with_outflows
from lotledger.operators.pricing import with_prices
from lotledger.operators.statements import LONG_TERM
from lotledger.operators.transactions import pairs_to_transactions, select_outflows
from lotledger.schemas import QUANTITY, TRADE_KEY
from lotledger.sources.scratch import materialize
from lotledger.sources.sizes import propagate_size_stats

_LEG_COLUMNS = ("account_id", "txid", "time", "asset", "amount")


def match_transfers(ledger: DataFrame, window_hours: int = 2) -> DataFrame:
    """Match coin withdrawals to deposits of the same amount into another account within `window_hours`.

    Each entry selects the candidate nearest in time, breaking ties by lowest account and txid, and only mutual
    matches are kept. To avoid enumerating candidate pairs, entries with the same asset and amount are sorted twice:
    by ascending time to match withdrawals, and by descending time to match deposits. An entry selects the next
    candidate in sort order, skipping any consecutive candidates from its own account.
    """
    transfer_filter = (
        "(type = 'withdrawal' AND amount < 0 OR type = 'deposit' AND amount > 0)"
    )
    entries = (
        ledger.where(f"{transfer_filter} AND NOT {is_euro('asset')}")
        .select(*_LEG_COLUMNS)
        .dropna()
        .distinct()
    )
    entries = materialize(
        derive(entries, units="abs(amount)"), group_by=["asset", "units"]
    )
    bidirectional = derive(
        entries.selectExpr("*", "explode(array(true, false)) AS forward"),
        clock=f"if(forward, time - {EPOCH}, {EPOCH} - time)",
        is_offer="forward = (amount > 0)",
        entry="struct(account_id, txid, time)",
    )
    sort_keys = ["clock", "is_offer", "account_id", "txid"]
    groups = OrderedGroups.of(
        propagate_size_stats(entries, bidirectional, times=2),
        ["asset", "units", "forward"],
        sort_keys,
    )
    groups = groups.scan(offer=Nearest("if(is_offer, entry, NULL)", Rows.AFTER))
    groups = groups.scan(
        after_run=Nearest(
            "if(is_offer AND offer.account_id != account_id, offer, NULL)", Rows.AFTER
        )
    )
    best_matches = derive(
        groups.rows.where("NOT is_offer"),
        choice="if(offer.account_id = account_id, after_run, offer)",
        sent="if(forward, entry, choice)",
        arrived="if(forward, choice, entry)",
    ).where(f"arrived.time <= sent.time + INTERVAL {window_hours} HOURS")
    transfer_columns = named(
        from_account="sent.account_id",
        from_txid="sent.txid",
        sent_at="sent.time",
        to_account="arrived.account_id",
        to_txid="arrived.txid",
        arrived_at="arrived.time",
        asset="asset",
        amount="units",
    )
    return (
        best_matches.groupBy(*transfer_columns).count().where("count = 2").drop("count")
    )


def group_linked_accounts(ledger: DataFrame, transfers: DataFrame) -> DataFrame:
    """Group accounts into connected components of the transfer graph, each identified by its lowest account ID."""
    edges_expr = "stack(2, from_account, to_account, to_account, from_account) AS (account_id, partner)"
    edges = materialize(transfers.selectExpr(edges_expr).distinct())
    members = materialize(
        connected_components(edges, "account_id", "partner").toDF(
            "account_id", "component"
        )
    )
    groups = members.groupBy("component").agg(
        *named(group_id="min(account_id)", group_size="count(*)")
    )
    partner_counts = edges.groupBy("account_id").agg(*named(partners="count(*)"))
    linked_accounts = lookup_join(members, groups, ["component"]).join(
        partner_counts, "account_id"
    )
    accounts = (
        ledger.select("account_id")
        .distinct()
        .join(linked_accounts, "account_id", "left")
    )
    return accounts.select(
        "account_id",
        *named(
            group_id="coalesce(group_id, account_id)",
            group_size="coalesce(group_size, 1)",
            partners="coalesce(partners, 0)",
        ),
    )


def _resolve_transfer_refids(paired: DataFrame, transfers: DataFrame) -> DataFrame:
    """Resolve each transfer's deposit to a lot key (`lot_account`, `lot_refid`) and its withdrawal to a trade key."""
    deposits = pairs_to_transactions(
        paired, txid="buy.txid", asset="buy.asset", amount="buy.amount"
    ).where("asset_sell IS NULL")
    sides = (
        (
            derive(select_outflows(paired), amount="-amount"),
            ("from_account", "from_txid", "sent_at"),
            "refid",
        ),
        (deposits, ("to_account", "to_txid", "arrived_at"), "lot_refid"),
    )
    for legs, side_columns, refid_column in sides:
        join_keys = [*side_columns, "asset", "amount"]
        transfers = transfers.join(
            legs.groupBy(*_LEG_COLUMNS)
            .agg(*named(refid="min(refid)"))
            .toDF(*join_keys, refid_column),
            join_keys,
        )
    return transfers.selectExpr(
        "from_account AS account_id", "refid", "to_account AS lot_account", "lot_refid"
    )


def _trace_source_lots(allocations: DataFrame, links: DataFrame) -> DataFrame:
    """Replace allocations from transferred deposits with the source lots consumed by the sender's withdrawal.

    `place` is an allocation's offset within its disposal, and `lot_place` is its offset within its lot. Withdrawal
    allocations are traced in the same pass (pointer jumping), so each iteration doubles the number of hops resolved.
    """
    lot_key = ["lot_account", "lot_refid"]
    withdrawal_totals = (
        allocations.where("sale IS NULL")
        .groupBy(*TRADE_KEY)
        .agg(*named(funded="sum(quantity)"))
    )
    traceable_lots = materialize(
        links.join(withdrawal_totals, list(TRADE_KEY)).select(*lot_key, "funded")
    )
    while True:
        joined = lookup_join(allocations, traceable_lots, lot_key)
        unresolved = materialize(joined.where("lot_place < funded"))
        if unresolved.isEmpty():
            return allocations
        withdrawals = allocations.where("sale IS NULL").selectExpr(
            *TRADE_KEY, "place", "quantity", "struct(*) AS source"
        )
        sources = withdrawals.join(links, list(TRADE_KEY)).selectExpr(
            *lot_key, "place AS start", "quantity", "source"
        )
        targets = unresolved.selectExpr(
            *lot_key, "lot_place AS start", "quantity", "struct(*) AS claim"
        )
        intervals = OrderedGroups.saved(
            derive(union_by_name(sources, targets), stop="start + quantity"),
            lot_key,
            ["start"],
        )
        overlaps = join_overlapping_intervals(intervals, "claim", "source").rows.where(
            "overlap IS NOT NULL"
        )
        traced = overlaps.selectExpr(
            *(f"claim.{column}" for column in (*TRADE_KEY, "sale", "arrival_price")),
            *(f"source.{column}" for column in (*lot_key, "acquired_at", "price")),
            "claim.place + start - claim.lot_place AS place",
            "source.lot_place + start - source.place AS lot_place",
            "overlap AS quantity",
            "claim.transfers + source.transfers + 1 AS transfers",
        )
        # Any quantity not covered by the sender's lots keeps the date and price of the deposit.
        uncovered = derive(
            unresolved.where("lot_place + quantity > funded"),
            place="place + funded - lot_place",
            quantity="lot_place + quantity - funded",
            lot_place="funded",
        )
        resolved = (
            joined.where("(lot_place < funded) IS NOT TRUE")
            .unionByName(uncovered)
            .drop("funded")
        )
        casts = {
            column: f"cast({column} AS {QUANTITY})"
            for column in ("place", "lot_place", "quantity")
        }
        allocations = materialize(derive(resolved.unionByName(traced), **casts))


def carry_over_transfer_basis(
    paired: DataFrame, price_book: DataFrame, transfers: DataFrame
) -> DataFrame:
    """Restate every taxable sale so that transferred coins keep the sender's acquisition date and cost basis.

    Lots are matched FIFO, and withdrawals also consume them. A transferred deposit enters the receiver's FIFO queue
    on arrival and consists of the withdrawn lots in their original order. `gain_change` is the difference from
    valuing deposits at the market price on arrival. Unpriced amounts are valued at 0 and fees are ignored.
    """
    transactions = with_prices(
        pairs_to_transactions(paired), price_book, price="asset_buy"
    )
    movements = movements_with_outflows(
        transactions, select_outflows(paired), ["price", "amount_buy"]
    )
    matches = match_oldest_first(
        materialize(
            movements.where(f"NOT {is_base_currency('asset')}"), group_by=["account_id"]
        )
    )
    proceeds_expr = f"coalesce({worth('sale.amount_buy', 'sale.price')}, 0) AS proceeds"
    sale_struct = f"struct(sale.time, asset AS asset_sell, sale.quantity AS quantity_sold, {proceeds_expr})"
    allocations = matches.where("sale.kind = 'sale' OR quantity IS NOT NULL").select(
        "account_id",
        "quantity",
        *named(
            refid="sale.refid",
            place=f"cast(start - sale_start AS {QUANTITY})",
            lot_account="account_id",
            lot_refid="lot.refid",
            lot_place=f"cast(start - lot_start AS {QUANTITY})",
            acquired_at="lot.time",
            price="lot.price",
            arrival_price="lot.price",
            transfers="0L",
            sale=f"if(sale.kind = 'sale', {sale_struct}, NULL)",
        ),
    )
    traced = _trace_source_lots(
        materialize(allocations),
        materialize(_resolve_transfer_refids(paired, transfers)),
    )
    sale_allocations = traced.where("sale IS NOT NULL").select("*", "sale.*")
    sales = sale_allocations.groupBy(
        *TRADE_KEY, "time", "asset_sell", "quantity_sold", "proceeds"
    ).agg(
        *named(
            acquired_at="min(acquired_at)",
            transfers="max(transfers)",
            transferred=total("if(transfers > 0, quantity, NULL)"),
            long_term=total(f"if(time > acquired_at + {LONG_TERM}, quantity, NULL)"),
            arrival_basis=total(worth("quantity", "arrival_price")),
            basis=total(worth("quantity", "price")),
        )
    )
    return derive(sales, gain="proceeds - basis", gain_change="arrival_basis - basis")
