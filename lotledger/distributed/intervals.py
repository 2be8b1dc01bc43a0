"""Interval overlap join that uses a single sweep-line pass instead of a range join."""

from lotledger.distributed.ordered import Nearest, OrderedGroups


def join_overlapping_intervals(
    intervals: OrderedGroups, left_col: str, right_col: str
) -> OrderedGroups:
    """Join left and right intervals that overlap.

    Each row is an interval from `start` to `stop`, and rows are ordered by `start`. A row belongs to one side: that
    side's column (`left_col` or `right_col`) holds its payload and the other is null. Intervals on the same side must
    not overlap.

    Two intervals overlap if and only if one starts inside the other, so each row produces at most one match. Matched
    rows get the other side's payload and the length in `overlap`; unmatched rows are unchanged, with a null `overlap`.
    For a match, `<side>_start` and `<side>_stop` are the bounds of the two intervals.
    """
    sides = (left_col, right_col)
    with_latest = intervals.scan(
        **{
            f"_{side}": Nearest(
                f"if({side} IS NOT NULL AND stop > start, struct(start, stop, {side} AS owner), NULL)"
            )
            for side in sides
        }
    )
    with_overlap = with_latest.derive(
        _length=f"least(stop, coalesce(_{left_col}.stop, start), coalesce(_{right_col}.stop, start)) - start",
        overlap="if(_length > 0, _length, NULL)",
    )
    bounds = {
        f"{side}_{bound}": f"_{side}.{bound}"
        for side in sides
        for bound in ("start", "stop")
    }
    joined = with_overlap.derive(
        **{side: f"if(overlap IS NULL, {side}, _{side}.owner)" for side in sides},
        **bounds,
    )
    return joined.keep("start", "stop", "overlap", *sides, *bounds)
