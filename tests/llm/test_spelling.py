"""Test spelling variant grouping against brute-force enumeration of single edits. All test data is synthetic."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lotledger.errors import InputError
from lotledger.llm.pivotal_grams import choose_pivots
from lotledger.llm.spelling import SpellingConfig, group_variants
from tests.builders import override_block_size
from tests.compare import assert_same_rows


def brute_force_corrections(
    occurrences: list[str], config: SpellingConfig
) -> list[tuple]:
    counts = Counter(word for word in occurrences if len(word) >= config.min_length)
    counts = {word: n for word, n in counts.items() if n >= config.min_count}
    letters = {"", *"".join(counts)}
    neighbours = {}
    corrections = {}
    for word, n in counts.items():
        splits = [
            (word[:pos], word[pos + gap :])
            for pos in range(len(word) + 1)
            for gap in (0, 1)
        ]
        neighbours[word] = {
            head + letter + tail for head, tail in splits for letter in letters
        }.intersection(counts) - {word}
        best = min(
            neighbours[word], key=lambda other: (-counts[other], other), default=None
        )
        corrections[word] = (
            best if best and counts[best] >= config.dominance * n else None
        )

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if corrections[word] else word

    return [
        (
            word,
            corrections[word],
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(corrections[word]),
        )
        for word, n in counts.items()
    ]


def make_words_df(spark, words, **other):
    return spark.createDataFrame(
        pa.table({"word": pa.array(words, pa.string()), **other})
    )


def make_random_words(
    alphabet: str, lengths: range, num_base_words: int, stem: str = ""
) -> list[str]:
    rng = random.Random(alphabet)
    words = [
        stem + "".join(rng.choices(alphabet, k=rng.choice(lengths)))
        for _ in range(num_base_words)
    ]
    for word in words[: num_base_words // 2]:
        pos = rng.randrange(len(word))
        words.append(
            word[:pos] + rng.choice(alphabet) + word[pos + rng.randint(0, 1) :]
        )
    return [word for word in words for _ in range(rng.choice([1, 2, 2, 3, 5, 20, 30]))]


@pytest.mark.parametrize(
    ("words", "rule"),
    [
        (make_random_words("ab", range(6, 12), 1500), SpellingConfig()),
        (
            make_random_words(
                "abcdefghijklmnopqrstuvwxyzéß\U0001f600", range(6, 20), 1500
            ),
            SpellingConfig(),
        ),
        (
            make_random_words("aé ￿\U00010000", range(1, 6), 800),
            SpellingConfig(min_length=1, min_count=1, dominance=2),
        ),
    ],
    ids=["two letters", "many letters", "short words"],
)
def test_matches_brute_force(spark, words, rule):
    assert_same_rows(
        group_variants(make_words_df(spark, words), rule),
        brute_force_corrections(words, rule),
    )


def test_oversized_buckets_preserve_all_pairs(spark):
    words = make_random_words("abc", range(5, 7), 500, stem="xy")
    with override_block_size(spark, 8):
        assert_same_rows(
            group_variants(make_words_df(spark, words)),
            brute_force_corrections(words, SpellingConfig()),
        )


def test_pivots_are_minimum_weight_disjoint_ngrams():
    rng = np.random.default_rng(0)
    positions = np.sort([rng.choice(6, 3, replace=False) for _ in range(200)])
    weights = rng.random(positions.shape)
    for row_positions, row_weights, pivots in zip(
        positions, weights, choose_pivots(positions, weights)
    ):
        weight_by_pos = dict(zip(row_positions, row_weights))
        disjoint_pairs = [
            pair for pair in combinations(row_positions, 2) if pair[1] - pair[0] >= 2
        ]
        assert tuple(pivots) == min(
            disjoint_pairs,
            key=lambda pair: weight_by_pos[pair[0]] + weight_by_pos[pair[1]],
        )


def test_corrections_resolve_to_root_and_ties_break_by_code_point(spark):
    counts = {
        "separate": 2000,
        "seperate": 200,
        "seperat": 20,
        "seperaz": 20,
        "seperax": 2,
        "separates": 201,
    }
    assert_same_rows(
        group_variants(make_words_df(spark, list(Counter(counts).elements()))),
        [
            ("separate", None, "separate", 2000, 2, None),
            ("separates", None, "separates", 201, 1, None),
            ("seperate", "separate", "separate", 200, 2, 2000),
            ("seperat", "seperate", "separate", 20, 3, 200),
            ("seperaz", None, "seperaz", 20, 2, None),
            ("seperax", "seperat", "separate", 2, 2, 20),
        ],
    )


def test_handles_nulls_long_words_and_column_name_collisions(spark):
    long_word = "z" * 200_000
    longer_word = "z" * 200_001
    words = [None, None, "", "", long_word, long_word, *[longer_word] * 20]
    colliding_columns = dict.fromkeys(
        ["n", "id", "form", "root", "bucket", "a.b"], ["own"] * len(words)
    )
    grouped_df = group_variants(make_words_df(spark, words, **colliding_columns))
    assert_same_rows(
        grouped_df,
        [
            (long_word, longer_word, longer_word, 2, 1, 20),
            (longer_word, None, longer_word, 20, 1, None),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert group_variants(make_words_df(spark, [])).count() == 0


def test_rejects_dominance_that_allows_correction_cycles():
    with pytest.raises(InputError, match="twice as common"):
        SpellingConfig(dominance=1)
