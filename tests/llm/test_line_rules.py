"""Tests for quality rules and boilerplate removal."""

import random
import re
import unicodedata
from collections import Counter

import pyarrow as pa
import pytest

from lotledger.llm import queries, statements
from lotledger.llm.line_dedup import BoilerplateRule, drop_boilerplate, find_boilerplate
from lotledger.llm.quality_rules import (
    METRIC_COLUMNS,
    QualityRules,
    evaluate_quality,
    filter_by_quality,
)
from tests.compare import assert_same_rows, open_tables
from tests.llm.corpus import (
    make_docs_df,
    make_edge_case_table,
    get_physical_plan,
    prose,
    collect_records,
    saved,
    table,
)

QUERY_SQL_PAIRS = [
    (queries.quality_verdicts, statements.QUALITY_VERDICTS),
    (queries.boilerplate_removal, statements.BOILERPLATE_REMOVAL),
]


@pytest.mark.parametrize(
    "query, statement", QUERY_SQL_PAIRS, ids=["quality", "boilerplate"]
)
def test_queries_match_reference_sql(
    spark, sample_tables, tmp_path, either_join, query, statement
):
    texts = [
        *make_edge_case_table()["text"].to_pylist(),
        *(f"Menu\r\n\n{prose(seed)}\n Menu\n" for seed in range(8)),
    ]
    edge_case_dir = saved(tmp_path, documents=table(texts, [None] * len(texts)))
    for data_dir in (sample_tables, edge_case_dir):
        assert_same_rows(
            query(spark, data_dir),
            open_tables(data_dir).sql(statement).to_arrow_table(),
        )


def split_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def reference_remove_boilerplate(
    docs, normalize, is_frequent, near_duplicate_percent=None
):
    """Yield (kept lines, removed lines) for each document using an in-memory reference implementation."""
    boilerplate_by_source = {}
    for source in {doc["source"] for doc in docs}:
        texts = {doc["text"] for doc in docs if doc["source"] == source} - {None}
        pages = [
            [(normalize(line), len(line.encode())) for line in text.split("\n")]
            for text in texts
        ]

        def find_frequent_lines(counted_pages):
            counts = Counter(
                key for page in counted_pages for key in {key for key, _ in page}
            )
            return {
                key
                for key, count in counts.items()
                if key and count > 1 and is_frequent(count, len(pages))
            }

        frequent = find_frequent_lines(pages)
        if near_duplicate_percent:
            margins = [
                sum(
                    size * (100 * (key in frequent) - near_duplicate_percent)
                    for key, size in page
                )
                for page in pages
            ]
            near_duplicate_lines = [
                line
                for page, margin in zip(pages, margins)
                if margin >= 0
                for line in page
            ]
            frequent = find_frequent_lines(
                [
                    near_duplicate_lines,
                    *(page for page, margin in zip(pages, margins) if margin < 0),
                ]
            )
        boilerplate_by_source[source] = frequent
    for doc in docs:
        lines = [
            (line, normalize(line) in boilerplate_by_source[doc["source"]])
            for line in (doc["text"] or "").split("\n")
        ]
        yield [line for line, is_boilerplate in lines if not is_boilerplate], [
            line for line, is_boilerplate in lines if is_boilerplate
        ]


def make_mixed_sites_table():
    rng = random.Random(0)
    edge_cases = make_edge_case_table().select(table([]).column_names)
    shared_lines = [
        "Menu",
        " Menu\r",
        "",
        "© 2020 Us!",
        "© 2021 us",
        prose(1, 25),
        prose(2, 6),
        prose(2, 6),
    ]
    pages = [
        [
            *rng.sample(shared_lines, rng.randint(0, 4)),
            prose(seed, rng.choice([2, 9, 40])),
        ]
        for seed in range(200)
    ]
    near_duplicates = [
        [prose(3), prose(4), "Menu", prose(seed, 2)] for seed in range(30)
    ]
    texts = ["\n".join(lines) for lines in pages + near_duplicates] * 2
    sources = rng.choices(["a", "a", "a", "b", None], k=len(texts))
    return pa.concat_tables(
        [edge_cases, table(texts, sources, range(10, 10 + len(texts)))]
    )


def test_quality_rules_match_brute_force(spark):
    def normalize_line(line):
        return "".join(
            c
            for c in line
            if unicodedata.category(c)[0] not in "ZPN" and c not in "\t\v\f\r"
        ).lower()

    docs = make_mixed_sites_table().to_pylist()
    expected = []
    for doc, (_, removed) in zip(
        docs,
        reference_remove_boilerplate(
            docs,
            normalize_line,
            lambda n, num_pages: n > 4 and 100 * n > 3 * num_pages,
            80,
        ),
    ):
        words = split_words(doc["text"])
        ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
        counts, num_remaining = Counter(ngrams), len(words) - len(
            split_words(" ".join(removed))
        )
        repeated = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
        is_kept = (
            num_remaining >= 10
            and 100 * num_remaining >= 30 * len(words)
            and 100 * len(repeated) <= 20 * len(words)
        )
        expected.append(
            (
                doc["doc_id"],
                len(words),
                len("".join(words)),
                len(repeated),
                len(removed),
                is_kept,
            )
        )
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_repeat_words",
        "n_removed_lines",
        "kept",
    )
    assert_same_rows(
        evaluate_quality(spark.createDataFrame(make_mixed_sites_table())).select(
            *columns
        ),
        expected,
    )


@pytest.mark.parametrize("near_copy_percent", [None, 80])
def test_boilerplate_removal_matches_brute_force(spark, near_copy_percent):
    docs = make_mixed_sites_table().to_pylist()
    line_splits = reference_remove_boilerplate(
        docs,
        str.strip,
        lambda n, num_pages: n >= 3 and n / num_pages > 0.01,
        near_copy_percent,
    )
    expected = [
        (doc["doc_id"], doc["text"] and "\n".join(kept), len(removed))
        for doc, (kept, removed) in zip(docs, line_splits)
    ]
    cleaned_df = find_boilerplate(
        spark.createDataFrame(make_mixed_sites_table()),
        BoilerplateRule(near_copy_percent=near_copy_percent),
    )
    assert_same_rows(
        cleaned_df.select("doc_id", "clean_text", "n_dropped_lines"), expected
    )


def test_metrics_match_hand_computed_values(spark):
    texts = [
        "a b c d e f\na b c d e\n \n \né# <x>\né# <x>",
        "x x x x x x",
        "x x x x x",
        "a b c",
        "d e a b c",
        "d e",
    ]
    metrics = [
        [row[name] for name in METRIC_COLUMNS]
        for row in collect_records(evaluate_quality(make_docs_df(spark, texts)))
    ]
    assert metrics[:3] == [[15, 21, 6, 1, 10], [6, 6, 0, 0, 6], [5, 5, 0, 0, 0]]
    assert [row[-1] for row in metrics[3:]] == [0, 0, 0]


def test_thresholds_are_inclusive(spark):
    repeated_phrase = f"{prose(1, 5)} / {prose(1, 5)}"
    texts = [
        prose(0, 9),
        prose(0, 10),
        f"{repeated_phrase} {prose(2, 39)}",
        f"{repeated_phrase} {prose(2, 38)}",
    ]
    assert [
        row["kept"]
        for row in collect_records(evaluate_quality(make_docs_df(spark, texts)))
    ] == [False, True, True, False]


def test_removes_boilerplate_per_host_and_drops_low_content_pages(spark, either_join):
    footers = [f"© {2020 + year}, {prose(99, 30)}!".swapcase() for year in range(6)]
    bodies = [
        prose(seed, num_words) for seed, num_words in enumerate([40, 40, 14, 13, 5, 5])
    ]
    docs_df = make_docs_df(
        spark,
        [f"{body}\n{footer}" for body, footer in zip(bodies, footers)],
        ["a"] * 5 + ["b"],
    )
    rows = collect_records(evaluate_quality(docs_df))
    assert [row["clean_text"] for row in rows] == [*bodies[:5], rows[5]["text"]]
    assert [row["depleted"] for row in rows] == [False, False, False, True, True, False]
    filtered_rows = [
        (row["doc_id"], row["text"], row["n_chars"])
        for row in collect_records(filter_by_quality(docs_df))
    ]
    assert filtered_rows == [
        (doc_id, rows[doc_id]["clean_text"], len(rows[doc_id]["clean_text"]))
        for doc_id in (0, 1, 2, 5)
    ]


def test_removes_lines_above_max_documents_regardless_of_host_size(spark):
    docs_df = make_docs_df(
        spark, [f"{prose(seed)}\n{'Three' if seed < 3 else 'Two'}" for seed in range(5)]
    )
    rows = collect_records(
        evaluate_quality(docs_df, QualityRules(max_documents=2, max_host_percent=100))
    )
    assert [row["n_removed_lines"] for row in rows] == [1, 1, 1, 0, 0]


def test_duplicate_pages_are_not_treated_as_boilerplate(spark):
    docs_df = make_docs_df(spark, [f"{prose(1)}\n{prose(2)}"] * 50 + [prose(3)])
    assert (
        collect_records(filter_by_quality(docs_df))
        == collect_records(drop_boilerplate(docs_df))
        == collect_records(docs_df)
    )


def test_boilerplate_threshold_is_relative_to_host_size(spark, either_join):
    small_site = [f"Home\n{prose(seed)}\n\n Home " for seed in range(3)]
    large_site = [*small_site, *map(prose, range(10, 19))]
    rows = collect_records(
        find_boilerplate(
            make_docs_df(
                spark, small_site + large_site, ["small"] * 3 + ["large"] * 12
            ),
            BoilerplateRule(0.25),
        )
    )
    assert [row["clean_text"] for row in rows] == [
        f"{prose(seed)}\n" for seed in range(3)
    ] + large_site
    assert (rows[0]["n_lines"], rows[0]["n_dropped_lines"]) == (4, 2)


def test_supports_host_expressions_and_many_boilerplate_lines(spark):
    shared_text = "\n".join(f"line {i}" for i in range(30_000))
    docs_df = make_docs_df(
        spark,
        [shared_text, f"{shared_text}\nb", f"c\n{shared_text}"],
        [f"https://a.example/{page}" for page in "abc"],
    )
    cleaned_df = drop_boilerplate(
        docs_df, BoilerplateRule(host="parse_url(source, 'HOST')")
    )
    assert [row["text"] for row in collect_records(cleaned_df)] == ["", "b", "c"]


def test_boilerplate_removal_uses_broadcast_join_and_no_python_udfs(
    spark, sample_tables
):
    plan = get_physical_plan(
        drop_boilerplate(spark.read.parquet(f"{sample_tables}/documents.parquet"))
    )
    assert "BroadcastHashJoin" in plan and not any(
        node in plan for node in ("Python", "Arrow", "SortMergeJoin")
    )


def test_edge_case_rows_preserve_input_columns(odd_docs, either_join):
    assert_same_rows(drop_boilerplate(odd_docs), make_edge_case_table())
    assert_same_rows(filter_by_quality(odd_docs), make_edge_case_table().slice(3))
    assert (
        filter_by_quality(odd_docs).columns
        == drop_boilerplate(odd_docs).columns
        == odd_docs.columns
    )


def test_output_columns_overwrite_conflicting_input_columns(odd_docs):
    null_row, empty_row, *_ = collect_records(evaluate_quality(odd_docs))
    assert (
        null_row["n_words"],
        null_row["kept"],
        null_row["clean_text"],
        empty_row["clean_text"],
    ) == (0, False, None, "")
    assert null_row["a.b"] == "own a.b" and "N_Words" not in null_row
    assert [
        row["n_lines"] for row in collect_records(find_boilerplate(odd_docs))[:4]
    ] == [0, 1, 2, 2000]


def test_empty_input_returns_no_rows(no_docs):
    assert (
        collect_records(evaluate_quality(no_docs))
        == collect_records(find_boilerplate(no_docs))
        == []
    )
