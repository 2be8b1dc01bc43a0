"""Lot selection policies defined by a fixed sort order."""

from dataclasses import dataclass

from lotledger.distributed.ordered import Rows, Sum
from lotledger.schemas import BOOK_KEY


@dataclass(frozen=True)
class LotPreference:
    """Sort order in which a disposal consumes earlier lots. `order` holds SQL expressions over a lot's columns.

    Ties are broken by time and refid. `descending` reverses the whole order, including the tiebreakers.
    """

    order: tuple[str, ...] = ()
    descending: bool = False

    @property
    def sort_keys(self) -> dict[str, str]:
        """All sort expressions, including tiebreakers, keyed by column alias."""
        return {
            f"preference{index}": key
            for index, key in enumerate((*self.order, "time", "refid"))
        }

    @property
    def rank(self) -> Sum:
        """Running count of the rows ranked ahead of a lot, over rows sorted by `sort_keys`."""
        return Sum("1", Rows.AFTER if self.descending else Rows.BEFORE)

    @property
    def rank_in_book(self) -> str:
        """`rank` as a SQL window expression, for books that fit in a single task."""
        return self.rank.over(
            self.rank.rows.window(BOOK_KEY, list(self.sort_keys.values()))
        )


OLDEST_FIRST = LotPreference()
