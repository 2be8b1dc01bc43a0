"""Brute-force reference implementations of the operators, in plain Python."""

from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import timedelta
from fractions import Fraction

# Selects a lot for a disposal from the open lots, which are sorted oldest first.
LotSelector = Callable[[list[dict], dict], dict]


def group_by_book(movements: Iterable[dict]) -> list[list[dict]]:
    """Group movements by book, sorted in lot matching order."""
    grouped = defaultdict(list)
    for movement in sorted(
        movements,
        key=lambda row: (row["time"], row["side"] == "lot", row["refid"].encode()),
    ):
        grouped[movement["account_id"], movement["asset"]].append(movement)
    return list(grouped.values())


def match_lots(
    movements: Iterable[dict], select_lot: LotSelector
) -> list[tuple[dict, dict, object]]:
    """Match each disposal to open lots using `select_lot` and return (disposal, lot, quantity) tuples."""
    matches = []
    for book in group_by_book(movements):
        open_lots = []
        for movement in book:
            remaining_qty = (
                movement["quantity"] if movement["side"] == "disposal" else 0
            )
            while remaining_qty and open_lots:
                lot = select_lot(open_lots, movement)
                matched_qty = min(remaining_qty, lot["left"])
                remaining_qty, lot["left"] = (
                    remaining_qty - matched_qty,
                    lot["left"] - matched_qty,
                )
                open_lots = [open_lot for open_lot in open_lots if open_lot["left"]]
                matches.append((movement, lot, matched_qty))
            if movement["side"] == "lot":
                open_lots.append({**movement, "left": movement["quantity"]})
    return matches


def compute_allocations(
    movements: Iterable[dict], select_lot: LotSelector
) -> list[tuple]:
    """Return lot matches as (account, disposal refid, lot refid, quantity) tuples."""
    return [
        (sale["account_id"], sale["refid"], lot["refid"], qty)
        for sale, lot, qty in match_lots(movements, select_lot)
    ]


def oldest(lots: list[dict], sale: dict) -> dict:
    return lots[0]


def newest(lots: list[dict], sale: dict) -> dict:
    return lots[-1]


def dearest(lots: list[dict], sale: dict) -> dict:
    return max(lots, key=lambda lot: (lot["price"] is not None, lot["price"] or 0))


def long_held_dearest(lots: list[dict], sale: dict) -> dict:
    def priority_key(lot: dict) -> tuple:
        has_known_cost = lot.get("asset_sell") in ("ZEUR", "EUR.HOLD")
        cost = (
            -lot["amount_sell"]
            + (lot["fee_on"] == lot["asset_sell"]) * (lot["fee"] or 0)
            if has_known_cost
            else 0
        )
        return (
            sale["time"] - lot["time"] > timedelta(days=365),
            has_known_cost,
            Fraction(cost) / Fraction(lot["quantity"]),
        )

    return (
        lots[0]
        if sale["asset"] in ("ZEUR", "EUR.HOLD")
        else max(reversed(lots), key=priority_key)
    )


def compute_average_costs(movements: Iterable[dict]) -> list[tuple]:
    """Return (account, disposal refid, funded quantity, cost basis) tuples using the moving average cost."""
    result = []
    for book in group_by_book(movements):
        units, cost = 0, Fraction(0)
        for movement in book:
            if movement["side"] == "lot":
                units = units + movement["quantity"]
                cost = cost + Fraction(movement["quantity"]) * (movement["price"] or 0)
                continue
            funded_qty = min(units, movement["quantity"])
            basis = cost * Fraction(funded_qty) / Fraction(units) if units else 0
            units, cost = units - funded_qty, cost - basis
            result.append(
                (movement["account_id"], movement["refid"], funded_qty, float(basis))
            )
    return result
