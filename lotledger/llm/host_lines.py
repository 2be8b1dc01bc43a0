"""Count how many pages of a host contain each line and remove the frequent lines, entirely in the JVM.

Counting shuffles only hashes. Lines are identified within a host by a 64-bit hash, so a given line collides with one
of a million frequent lines with a probability of about 1 in 10^13.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from lotledger.distributed.joins import semi_join, lookup_join
from lotledger.functions.columns import derive, named
from lotledger.llm.rows import fits_broadcast, hint_build_side, wrap_rows
from lotledger.sources.scratch import materialize

# Maps a line's SQL expression to one for its normalized form. Lines that normalize to empty are never frequent.
Normalize = Callable[[str], str]

# Each lookup is a linear scan of the host's list, so longer lists fall back to a join.
_MAX_LIST_LENGTH = 1024

_LINES = r"split(row.text, '\n')"
_ROW_KEY = "struct(row.doc_id AS doc_id, host, xxhash64(row.text) AS page)"


def _line_hash(normalize: Normalize) -> str:
    return f"xxhash64({normalize('line')})"


def _find_frequent_lines(pages_df: DataFrame, is_frequent: str) -> DataFrame:
    """Return the (`host`, `line`) pairs that satisfy `is_frequent`, a SQL predicate on `n_pages` and `host_pages`."""
    deduped_df = pages_df.selectExpr(
        "key.host", "key.page", "array_distinct(lines) AS lines"
    ).distinct()
    host_totals_df = deduped_df.groupBy("host").agg(*named(host_pages="count(*)"))
    occurrences_df = deduped_df.selectExpr("host", "explode(lines) AS line").where(
        "line != xxhash64('')"
    )
    shared_lines_df = (
        occurrences_df.groupBy("host", "line")
        .agg(*named(n_pages="count(*)"))
        .where("n_pages > 1")
    )
    return (
        lookup_join(shared_lines_df, host_totals_df, ["host"])
        .where(is_frequent)
        .select("host", "line", "host_pages")
    )


def _filter_frequent_after_near_dedup(
    frequent_df: DataFrame, pages_df: DataFrame, is_frequent: str, min_percent: int
) -> DataFrame:
    """Keep the lines that are still frequent when near-duplicate pages count as one page.

    A page is a near-duplicate if at least `min_percent` percent of its bytes are in frequent lines.
    """
    total_bytes_expr = "aggregate(sizes, 0L, (total, size) -> total + size) AS whole"
    page_sizes_df = pages_df.selectExpr(
        "key.host", "key.page", total_bytes_expr, "lines", "sizes"
    )
    lines_df = page_sizes_df.selectExpr(
        "host",
        "page",
        "whole",
        "inline(arrays_zip(lines, sizes, sequence(1, size(lines))))",
    )
    matched_df = lines_df.toDF("host", "page", "whole", "line", "size", "place").join(
        hint_build_side(frequent_df), ["host", "line"]
    )
    matches_by_page = matched_df.distinct().groupBy(
        "host", "host_pages", "page", "whole"
    )
    flagged_df = matches_by_page.agg(
        *named(
            lines="collect_set(line)",
            is_copy=f"100 * sum(size) >= {min_percent} * whole",
        )
    )
    pages_by_line = derive(flagged_df, line="explode(lines)").groupBy(
        *frequent_df.columns
    )
    page_counts_df = pages_by_line.agg(
        *named(n_pages="count_if(NOT is_copy) + max(int(is_copy))")
    )
    return page_counts_df.where(f"n_pages > 1 AND ({is_frequent})").select(
        *frequent_df.columns
    )


def _mark_lines_by_broadcast(
    wrapped_df: DataFrame, frequent_df: DataFrame, normalize: Normalize
) -> DataFrame:
    """Find the positions of frequent lines using a broadcast list per host, which avoids shuffling the text."""
    host_lines_df = frequent_df.groupBy("host").agg(*named(listed="collect_list(line)"))
    match_expr = f"if(array_contains(listed, {_line_hash(normalize)}), place, NULL)"
    positions_expr = f"if(listed IS NULL, NULL, array_compact(transform({_LINES}, (line, place) -> {match_expr})))"
    return wrapped_df.join(broadcast(host_lines_df), "host", "left").select(
        "row", *named(places=positions_expr)
    )


def _mark_lines_by_join(
    wrapped_df: DataFrame, frequent_df: DataFrame, pages_df: DataFrame
) -> DataFrame:
    """Find the positions of frequent lines using joins. Text is shuffled once, by row key, to avoid host skew."""
    matched_df = semi_join(
        pages_df.selectExpr("key", "key.host", "posexplode(lines) AS (place, line)"),
        frequent_df,
        ["host", "line"],
    )
    positions_df = matched_df.groupBy("key").agg(*named(places="collect_set(place)"))
    return (
        derive(wrapped_df, key=_ROW_KEY)
        .join(positions_df.hint("shuffle_hash"), "key", "left")
        .select("row", "places")
    )


def remove_frequent_lines(
    docs: DataFrame,
    host_expr: str,
    normalize: Normalize,
    is_frequent: str,
    near_duplicate_percent: int | None,
) -> DataFrame:
    """Remove frequent lines, returning each wrapped document with its `kept_text` and an array of its `cut_lines`.

    `host_expr` is a SQL expression; null is treated as a regular host. `is_frequent` is a SQL predicate on `n_pages`,
    the number of the host's pages containing a line, and `host_pages`, the number with non-null text. Pages of a host
    with identical text count once, since duplicates of an article do not make its lines boilerplate. A line that occurs
    on only one page is never removed.

    If `near_duplicate_percent` is set, pages with at least that percentage of their bytes in frequent lines also count
    as one. Near-duplicates of an article therefore keep its lines, and lose only those that also occur on pages with
    original content.
    """
    wrapped_df = wrap_rows(docs, ["doc_id", "text"], host=f"xxhash64({host_expr})")
    page_columns = named(
        key=_ROW_KEY, lines=f"transform({_LINES}, line -> {_line_hash(normalize)})"
    )
    if near_duplicate_percent:
        page_columns += named(sizes=f"transform({_LINES}, line -> octet_length(line))")
    pages_df = materialize(
        wrapped_df.where("row.text IS NOT NULL").select(*page_columns)
    )
    frequent_df = materialize(_find_frequent_lines(pages_df, is_frequent))
    if near_duplicate_percent:
        frequent_df = materialize(
            _filter_frequent_after_near_dedup(
                frequent_df, pages_df, is_frequent, near_duplicate_percent
            )
        )
    n_frequent, max_per_host = (
        frequent_df.groupBy("host")
        .count()
        .selectExpr("sum(count)", "max(count)")
        .first()
    )
    if (
        fits_broadcast(frequent_df, n_frequent or 0)
        and (max_per_host or 0) <= _MAX_LIST_LENGTH
    ):
        marked_df = _mark_lines_by_broadcast(wrapped_df, frequent_df, normalize)
    else:
        marked_df = _mark_lines_by_join(wrapped_df, frequent_df, pages_df)
    split_df = derive(marked_df, lines=f"if(size(places) > 0, {_LINES}, NULL)")
    kept_lines_expr = "transform(array_except(sequence(0, size(lines) - 1), places), place -> lines[place])"
    return split_df.selectExpr(
        "row",
        rf"if(lines IS NULL, row.text, array_join({kept_lines_expr}, '\n')) AS kept_text",
        "if(lines IS NULL, array(), transform(places, place -> lines[place])) AS cut_lines",
    )
