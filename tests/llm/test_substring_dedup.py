"""Test substring deduplication against a brute-force comparison of all windows."""

import random
import re

import numpy as np
import pytest

from lotledger.llm import queries, statements
from lotledger.llm.arrays import hash_columns
from lotledger.llm.recompression import Symbols, find_window_anchors, compress
from lotledger.llm.substring_dedup import (
    SubstringDedupConfig,
    remove_duplicate_substrings,
)
from lotledger.llm.texts import WORD
from tests.compare import assert_same_rows, open_tables
from tests.llm.corpus import (
    make_docs_df,
    make_edge_case_table,
    get_physical_plan,
    prose,
    collect_records,
    table,
    without_broadcasts,
)


def brute_force_substring_dedup(docs: list[dict], window: int) -> list[tuple]:
    tokenized_docs = [
        (doc["doc_id"], tuple(re.findall(WORD, doc["text"] or ""))) for doc in docs
    ]
    min_doc_ids, results = {}, []
    for doc_id, words in sorted(doc for doc in tokenized_docs if doc[0] is not None):
        for start in range(len(words) - window + 1):
            min_doc_ids.setdefault(words[start : start + window], doc_id)
    for doc_id, words in tokenized_docs:
        removed = set()
        for start in range(len(words) - window + 1):
            if (
                doc_id is not None
                and min_doc_ids[words[start : start + window]] < doc_id
            ):
                removed.update(range(start, start + window))
        kept_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        results.append((doc_id, len(words), len(removed), sorted(removed), kept_text))
    return results


def assert_equals_brute_force(
    spark, docs, config: SubstringDedupConfig = SubstringDedupConfig()
):
    actual = [
        (
            row["doc_id"],
            row["n_words"],
            row["n_removed"],
            [
                pos
                for span in row["removed"]
                for pos in range(span["start"], span["stop"])
            ],
            " ".join(re.findall(WORD, row["kept_text"])),
        )
        for row in collect_records(
            remove_duplicate_substrings(
                spark.createDataFrame(docs).repartition(5), config
            )
        )
    ]
    assert_same_rows(
        actual, brute_force_substring_dedup(docs.to_pylist(), config.window)
    )


def make_overlapping_sequences(seed: int, alphabet_size: int) -> list[list[int]]:
    """Generate sequences mixing random symbols, runs, periodic patterns and slices of each other."""
    rng, sequences = random.Random(seed), [[]]
    for _ in range(150):
        sequence = []
        for _ in range(rng.randint(0, 6)):
            new_symbols = rng.choices(range(alphabet_size), k=rng.randint(1, 30))
            source = rng.choice(sequences)
            source_slice = source[rng.randint(0, len(source)) :][
                : rng.choice([11, 12, 13, 14, 40, 400])
            ]
            sequence += rng.choice(
                [
                    new_symbols,
                    new_symbols[: rng.randint(1, 3)] * rng.randint(2, 20),
                    source_slice,
                    source,
                ]
            )
        sequences.append(sequence[:1500])
    return rng.sample(sequences, len(sequences))


def to_symbols(word_ids: list[int]) -> Symbols:
    boundaries = np.arange(len(word_ids) + 1)
    return Symbols(
        hash_columns(np.array(word_ids), 7),
        boundaries[:-1] == 0,
        boundaries,
        boundaries.astype(np.uint64),
    )


@pytest.mark.parametrize("alphabet", [2, 3, 8, 1000])
@pytest.mark.parametrize("window", [1, 2, 5, 13, 50])
def test_equal_windows_have_equal_anchors_regardless_of_context(alphabet, window):
    word_ids = [
        word_id
        for sequence in make_overlapping_sequences(window, alphabet)
        for word_id in sequence
    ]
    offsets = np.cumsum([0, *(1 + word_id % 5 for word_id in word_ids)])
    anchors = find_window_anchors(to_symbols(word_ids), offsets, window, range(12))[
        0
    ].tolist()
    seen = {}
    for start in range(len(word_ids) - window + 1):
        assert (
            seen.setdefault(tuple(word_ids[start : start + window]), anchors[start])
            == anchors[start]
            != 0
        )


def test_top_level_symbols_are_stable_across_contexts():
    passage = list(range(5000))
    first, second = (
        compress(to_symbols([*context, *passage, *context]), range(12))[-1].symbols
        for context in ([-1], [-2, -3])
    )
    assert len(first.names) < len(passage) / 20
    assert len(np.setxor1d(first.names, second.names)) <= 12


@pytest.mark.parametrize(
    ("alphabet", "repeats"),
    [
        (2, SubstringDedupConfig()),
        (5000, SubstringDedupConfig()),
        (30, SubstringDedupConfig(4, levels=7)),
    ],
)
def test_matches_brute_force(spark, alphabet, repeats):
    texts = [
        " ".join(f"w{word_id}" for word_id in sequence)
        for sequence in make_overlapping_sequences(0, alphabet)
    ]
    assert_equals_brute_force(spark, table(texts), repeats)


def test_removes_only_full_window_duplicates_and_preserves_whitespace(spark):
    full_window = prose(1, 13)
    partial_window = prose(2, 12)
    multiline_window = full_window.replace(" ", "\n", 3)
    texts = [
        f"{full_window} - {partial_window} {full_window}",
        f" Title\n\n{multiline_window}\t and\n{partial_window}\n",
        full_window.upper(),
    ]
    first, second, third = collect_records(
        remove_duplicate_substrings(make_docs_df(spark, texts))
    )
    assert (first["kept_text"], third["kept_text"]) == (texts[0], texts[2])
    assert (second["kept_text"], second["removed"]) == (
        f" Title\n\nand\n{partial_window}\n",
        [{"start": 1, "stop": 14}],
    )


def test_frequent_passage_is_kept_in_document_with_lowest_id(spark):
    texts = [
        f"{prose(seed, 5)} {prose(-1, 60)} {prose(seed + 1, 5)}"
        for seed in range(2, 3000)
    ]
    assert_equals_brute_force(spark, table(texts, ids=range(len(texts), 0, -1)))


def test_handles_duplicate_and_null_ids(spark):
    texts = [
        prose(1),
        prose(1),
        prose(2),
        prose(1),
        prose(3),
        prose(2),
        prose(3),
        prose(3),
    ]
    assert_equals_brute_force(spark, table(texts, ids=[None, 5, 5, 5, 5, -4, None, 6]))


def test_handles_edge_cases_and_empty_input(spark, no_docs):
    assert_equals_brute_force(spark, make_edge_case_table())
    assert remove_duplicate_substrings(no_docs).count() == 0


def test_texts_are_shuffled_once(spark, sample_tables):
    with without_broadcasts(spark):
        deduplicated_df = remove_duplicate_substrings(
            spark.read.parquet(f"{sample_tables}/documents.parquet")
        )
        deduplicated_df.collect()
    assert re.search(r"ReusedExchange \[[^]]*text", get_physical_plan(deduplicated_df))


def test_query_matches_reference_sql(spark, sample_tables):
    expected = (
        open_tables(sample_tables).sql(statements.REPEATED_PASSAGES).to_arrow_table()
    )
    actual = queries.repeated_passages(spark, sample_tables).toArrow()
    assert actual.schema.types == expected.schema.types and any(
        expected["n_removed"].to_pylist()
    )
    assert_same_rows(actual, expected)
