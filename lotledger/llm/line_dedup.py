"""Remove boilerplate lines that appear on a large fraction of a host's pages.

The threshold is a per-host ratio, so it applies equally to sites with fifty pages or fifty million, and preserves lines
that are common elsewhere but rare on that host. Implemented entirely in Spark SQL.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from lotledger.llm.host_lines import remove_frequent_lines
from lotledger.llm.rows import unwrap_rows, with_text
from lotledger.llm.texts import SPACE

_WHITE_SPACE = r"' \t\r\u000B\u000C'"


@dataclass(frozen=True)
class BoilerplateRule:
    """Thresholds for classifying a line as boilerplate.

    A line is boilerplate if it appears on more than `ratio` of its host's pages and on at least `min_pages` of them.
    `host` is a SQL expression, such as `parse_url(url, 'HOST')`. If `near_copy_percent` is set, pages where frequent
    lines reach that percentage count as one page, so near-duplicate versions of an article reach deduplication intact.
    """

    ratio: float = 0.01
    min_pages: int = 3
    host: str = "source"
    near_copy_percent: int | None = None


def _trim_line(line: str) -> str:
    return f"btrim({line}, {_WHITE_SPACE})"


def _remove_boilerplate_lines(docs: DataFrame, rule: BoilerplateRule) -> DataFrame:
    is_frequent = (
        f"n_pages >= {rule.min_pages} AND n_pages / host_pages > {rule.ratio}D"
    )
    return remove_frequent_lines(
        docs, rule.host, _trim_line, is_frequent, rule.near_copy_percent
    )


def find_boilerplate(
    docs: DataFrame, rule: BoilerplateRule = BoilerplateRule()
) -> DataFrame:
    """Return the documents with `clean_text`, `n_lines` and `n_dropped_lines` columns added.

    Text is split on line feeds, and lines are compared after trimming whitespace. Every occurrence of a boilerplate
    line is removed. All other lines, including blank ones, are kept unchanged and in order. A line whose frequency
    equals the ratio exactly is kept.

    Pages with the same host and text count once, and duplicate rows get the same result. Null hosts are grouped as one
    host. Null text stays null, has zero lines and does not count as a page. Text that is entirely boilerplate becomes
    an empty string. There is no text length limit, ids may be null, and empty input returns no rows.
    """
    return unwrap_rows(
        _remove_boilerplate_lines(docs, rule),
        clean_text="kept_text",
        n_lines=r"cast(coalesce(array_size(split(row.text, '\n')), 0) AS bigint)",
        n_dropped_lines="cast(size(cut_lines) AS bigint)",
    )


def drop_boilerplate(
    docs: DataFrame, rule: BoilerplateRule = BoilerplateRule(), min_words: int = 0
) -> DataFrame:
    """Return the documents with their original columns and the text cleaned as in `find_boilerplate`.

    A row is dropped only if at least one line was removed and fewer than `min_words` words remain.
    """
    cleaned_df = _remove_boilerplate_lines(docs, rule)
    if min_words:
        keep_condition = rf"size(cut_lines) = 0 OR kept_text RLIKE r'\A(?:[{SPACE}]*+[^{SPACE}]++){{{min_words}}}'"
        # Use explode because Spark would push a filter below the line removal and evaluate the removal twice.
        cleaned_df = cleaned_df.selectExpr(
            "row",
            f"explode(if({keep_condition}, array(kept_text), array())) AS kept_text",
        )
    return with_text(cleaned_df, "kept_text")
