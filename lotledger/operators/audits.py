"""Data quality checks for allocations, prices and ledger history. Each check returns the failing rows."""

from pyspark.sql import DataFrame

from lotledger.distributed.joins import semi_join, lookup_join
from lotledger.distributed.ordered import Nearest, OrderedGroups, Rows
from lotledger.errors import AuditError
from lotledger.functions.columns import derive, literal, named, union_by_name
from lotledger.functions.money import total
from lotledger.functions.times import from_epoch, minute_epoch
from lotledger.operators.ledger import BALANCE_CHANGE, deduplicate_entries, with_market
from lotledger.operators.lots import IS_LOT, movements, compute_running_balances
from lotledger.operators.pricing import ENTRY_KEY, unpriced_reason
from lotledger.operators.transactions import pairs_to_transactions
from lotledger.schemas import (
    BOOK_KEY,
    PRICE_KEY,
    TOTAL_QUANTITY,
    TRADE_KEY,
    require_columns,
)
from lotledger.sources.scratch import materialize
from lotledger.sources.sizes import propagate_size_stats

_LOT_KEY = ("account_id", "refid_foundings")


def find_overallocated_lots(
    allocations: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return allocated lots that are used beyond their acquired quantity or have no acquiring transaction."""
    claims = require_columns(allocations, [*_LOT_KEY, "quantity"], "allocations").where(
        "refid_foundings IS NOT NULL"
    )
    lots = transactions.selectExpr(
        "account_id", "refid AS refid_foundings", "amount_buy"
    )
    combined = union_by_name(
        claims.selectExpr(*_LOT_KEY, "quantity", "true AS claim"), lots
    )
    usage = combined.groupBy(*_LOT_KEY).agg(
        *named(
            claims="count(claim)", used=total("quantity"), amount_buy="max(amount_buy)"
        )
    )
    violations = usage.where("claims > 0 AND (amount_buy IS NULL OR used > amount_buy)")
    return derive(
        violations, reason="if(amount_buy IS NULL, 'unknown_lot', 'overdrawn')"
    )


def find_mistimed_allocations(allocations: DataFrame) -> DataFrame:
    """Return allocations whose lot was acquired at or after the time of the sale."""
    claim_key = (*TRADE_KEY, "refid_foundings", "time", "time_founding")
    violations = (
        require_columns(allocations, claim_key, "allocations")
        .where("time <= time_founding")
        .groupBy(*claim_key)
    )
    return violations.agg(
        *named(
            claims="count(*)",
            reason="if(time = time_founding, 'same_instant', 'future_lot')",
        )
    )


def find_allocation_violations(
    allocations: DataFrame, movements_df: DataFrame
) -> DataFrame:
    """Return overallocated or unknown lots and sales, and lots that do not predate their sale."""
    unpivot_expr = """inline(array(
        struct(refid_foundings AS refid, quantity AS given, NULL AS taken, sign(time_founding - time) AS lateness),
        struct(refid, NULL AS given, quantity AS taken, NULL AS lateness)))"""
    allocation_sides = allocations.where("refid_foundings IS NOT NULL").selectExpr(
        "account_id", unpivot_expr
    )
    quantities = named(
        bought=f"if({IS_LOT}, quantity, NULL)", sold=f"if({IS_LOT}, NULL, quantity)"
    )
    # A transaction's lot and sale aggregate into the same row, so each task shuffles one row per transaction it reads.
    trades = union_by_name(
        allocation_sides, movements_df.select(*TRADE_KEY, *quantities)
    ).groupBy(*TRADE_KEY)
    totals = trades.agg(
        *named(
            given="sum(given)",
            taken="sum(taken)",
            bought="max(bought)",
            sold="max(sold)",
            lateness="max(lateness)",
        )
    )
    reasons = """array(
        if(given > coalesce(bought, 0), if(bought IS NULL, 'unknown_lot', 'overdrawn'), NULL),
        if(taken > coalesce(sold, 0), if(sold IS NULL, 'unknown_disposal', 'overfilled'), NULL),
        CASE lateness WHEN 0 THEN 'same_instant' WHEN 1 THEN 'future_lot' END)"""
    return totals.selectExpr(*TRADE_KEY, f"explode({reasons}) AS reason").where(
        "reason IS NOT NULL"
    )


def fail_on_violations(violations: DataFrame) -> None:
    """Raise `AuditError` with a count and an example row if there are any violations."""
    count, example = violations.selectExpr("count(*)", "min(struct(*))").first()
    if count:
        raise AuditError(f"{count} violations, such as {example.asDict()}")


def diff_filed_allocations(filed: DataFrame, expected: DataFrame) -> DataFrame:
    """Return sale-lot pairs whose filed and expected quantities differ, limited to the sales in `filed`."""
    allocation_key = (*TRADE_KEY, "refid_foundings")
    filed_quantities = filed.dropna(subset=list(allocation_key)).selectExpr(
        *allocation_key, "quantity AS claimed"
    )
    expected_quantities = semi_join(expected, filed, TRADE_KEY).selectExpr(
        *allocation_key, "quantity AS due"
    )
    grouped = union_by_name(filed_quantities, expected_quantities).groupBy(
        *allocation_key
    )
    mismatches = grouped.agg(
        *named(filed=total("claimed"), expected="coalesce(max(due), 0)")
    ).where("filed != expected")
    return derive(mismatches, difference=f"cast(filed - expected AS {TOTAL_QUANTITY})")


def compute_conflict_impact(conflicts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add to each price conflict the number of transactions whose proceeds or fee depend on that price."""
    required_prices = transactions.selectExpr(
        "account_id",
        "explode(array_distinct(array(asset_buy, fee_on))) AS asset",
        "time",
    )
    counts = (
        semi_join(required_prices, conflicts, PRICE_KEY)
        .groupBy(*PRICE_KEY)
        .agg(*named(transactions="count(*)"))
    )
    return lookup_join(conflicts, counts, PRICE_KEY).fillna(0, ["transactions"])


def find_unpriceable_entries(
    ledger: DataFrame, ticks: DataFrame, asset_pairs: DataFrame
) -> DataFrame:
    """Return entries that ticks cannot price, and why. Only each pair's last tick is needed, avoiding an as-of join."""
    last_trades = ticks.groupBy("pair").agg(*named(last_trade="max(time)"))
    entries = lookup_join(
        with_market(ledger.select(*ENTRY_KEY), asset_pairs), last_trades, ["pair"]
    )
    is_priceable = (
        f"pricing = 'fiat' OR last_trade >= {from_epoch(minute_epoch('time'))}"
    )
    return (
        entries.select(*ENTRY_KEY, *named(reason=unpriced_reason(is_priceable)))
        .where("reason IS NOT NULL")
        .distinct()
    )


def find_dst_conflicts(ledger: DataFrame, timezone: str) -> DataFrame:
    """Return entries whose minute, read as local time in `timezone`, is skipped or repeated by a DST transition."""

    def to_local(utc_expr: str) -> str:
        return f"convert_timezone('UTC', {literal(timezone)}, {utc_expr})"

    span = f"{to_local('time + INTERVAL 24 HOURS')} - {to_local('time - INTERVAL 24 HOURS')}"
    near_transition = ledger.select(*TRADE_KEY, "time").where(
        f"{span} != INTERVAL 48 HOURS"
    )
    # An ambiguous minute resolves to its first occurrence. The second uses the UTC offset in effect a day later.
    converted = derive(
        near_transition,
        wall=from_epoch(minute_epoch("time")),
        instant=f"convert_timezone({literal(timezone)}, 'UTC', wall)",
        day_later="instant + INTERVAL 24 HOURS",
        second_instant=f"wall - ({to_local('day_later')} - day_later)",
        problem=f"""
            CASE WHEN {to_local("instant")} != wall THEN 'skipped'
                 WHEN second_instant != instant AND {to_local("second_instant")} = wall THEN 'ambiguous'
            END""",
    )
    findings = converted.groupBy(*TRADE_KEY, "time").agg(
        *named(
            problem="max(problem)",
            minute_epoch=f"max(if(problem = 'ambiguous', {minute_epoch('instant')}, NULL))",
        )
    )
    return findings.where("problem IS NOT NULL")


def find_balance_discrepancies(ledger: DataFrame) -> DataFrame:
    """Return entries whose opening balance matches no adjacent closing balance, indicating missing or altered history.

    The order of entries with the same timestamp is unknown, so an opening balance may match any other entry at that
    timestamp or at the book's previous timestamp. Each book's initial balance is 0.
    """
    deduplicated = deduplicate_entries(
        ledger.dropna(subset=["txid", "time", "asset", "balance"])
    )
    opening = f"cast(balance - {BALANCE_CHANGE} AS {TOTAL_QUANTITY}) AS opening"
    entries = materialize(
        deduplicated.selectExpr(*BOOK_KEY, "txid", "time", "balance", opening),
        group_by=BOOK_KEY,
    )
    books = OrderedGroups.of(entries, BOOK_KEY, ["time", "txid", "balance"])
    books = books.scan(above=Nearest("struct(time, balance)", Rows.BEFORE))
    books = books.scan(previous_time=Nearest("if(above.time < time, above.time, NULL)"))
    # Most opening balances match the preceding row, so filtering first leaves few rows to join.
    candidates = books.rows.where(
        "NOT (opening <=> above.balance OR (previous_time IS NULL AND opening = 0))"
    )
    closing_counts = entries.groupBy(*BOOK_KEY, "time", "balance").count()
    for time_col, count_col in (
        ("time", "stated_now"),
        ("previous_time", "stated_before"),
    ):
        candidates = lookup_join(
            candidates,
            closing_counts.toDF(*BOOK_KEY, time_col, "opening", count_col),
            [*BOOK_KEY, time_col, "opening"],
        )
    discrepancies = candidates.where(
        "stated_before IS NULL AND coalesce(stated_now, 0) = int(opening = balance)"
    )
    return discrepancies.select(*entries.columns, "previous_time")


def reconcile_holdings(ledger: DataFrame, paired_legs: DataFrame) -> DataFrame:
    """Reconcile each book's open lots, derived from `paired_legs`, with the total of its settled entries.

    In every row, holding = open_quantity - shortfall - withdrawn - fees + rejected_amount.
    """
    settled = deduplicate_entries(
        ledger.where("txid IS NOT NULL AND asset IS NOT NULL")
    )
    excluded = paired_legs.where("buy IS NULL OR reason IS NOT NULL").selectExpr(
        *TRADE_KEY, "reason IS NOT NULL AS rejected"
    )
    entries = lookup_join(
        settled.select(*TRADE_KEY, "asset", "amount", "fee"), excluded, TRADE_KEY
    )
    trades = propagate_size_stats(paired_legs, pairs_to_transactions(paired_legs))
    matched = compute_running_balances(movements(trades)).rows.select(
        *BOOK_KEY, "side", "quantity", "funded"
    )
    components = {
        "holding": BALANCE_CHANGE,
        "open_quantity": f"if({IS_LOT}, quantity, -funded)",
        "shortfall": "quantity - funded",
        "withdrawn": "if(NOT rejected, -amount, NULL)",
        "fees": "fee",
        "rejected_amount": "if(rejected, amount, NULL)",
    }
    sums = {
        name: f"cast({total(expr)} AS {TOTAL_QUANTITY})"
        for name, expr in components.items()
    }
    return union_by_name(entries, matched).groupBy(*BOOK_KEY).agg(*named(**sums))
