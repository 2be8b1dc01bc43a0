"""Tests for hard negative mining against a brute-force reference. All vectors are synthetic."""

import math
import random

import pyarrow as pa
import pytest

from lotledger.errors import InputError
from lotledger.llm.hard_negatives import MiningConfig, mine_hard_negatives
from tests.compare import assert_same_rows
from tests.llm.corpus import get_physical_plan

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "label": pa.int32(), "embedding": pa.list_(pa.float64())}
)


def make_embeddings_df(spark, rows, *conflicting_columns):
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return spark.createDataFrame(table).selectExpr(
        "*", *(f"'own' AS `{name}`" for name in conflicting_columns)
    )


def brute_force_hard_negatives(
    rows, anchor_step: int, config: MiningConfig
) -> list[tuple]:
    quantized = [
        (vec_id, label, [math.floor(config.scale * x) for x in vector])
        for vec_id, label, vector in rows
    ]
    results = []
    for anchor_id, anchor_label, anchor in (
        row for row in quantized if row[0] % anchor_step == 0
    ):
        scored = [
            (math.sumprod(anchor[: len(v)], v[: len(anchor)]), i, label)
            for i, label, v in quantized
            if i != anchor_id
        ]
        scored.sort(key=lambda row: (-row[0], row[1]))
        for positive_score, positive_id, _ in [
            row for row in scored if row[2] == anchor_label
        ][: config.positives]:
            lower_bound, upper_bound = (
                config.least_percent * positive_score,
                config.most_percent * positive_score,
            )
            candidates = [
                row for row in scored if lower_bound <= 100 * row[0] <= upper_bound
            ]
            negatives = [row for row in candidates if row[2] != anchor_label][
                : config.negatives
            ]
            results += [
                (anchor_id, positive_id, rank, row[1], positive_score, row[0])
                for rank, row in enumerate(negatives, 1)
            ]
    return results


def make_random_rows(count: int, values, lengths=(8,), labels=(0, 0, 0, 1, 2, 3)):
    rng = random.Random(count)
    return [
        (i - 20, rng.choice(labels), rng.choices(values, k=rng.choice(lengths)))
        for i in range(count)
    ]


FINE_GRAINED_VALUES = [i / 97 for i in range(-60, 61)]


@pytest.mark.parametrize(
    ("rows", "mining"),
    [
        (make_random_rows(900, FINE_GRAINED_VALUES), MiningConfig()),
        (
            make_random_rows(600, FINE_GRAINED_VALUES, labels=range(150)),
            MiningConfig(positives=8, negatives=7, block_numbers=300),
        ),
        (
            make_random_rows(500, [-0.25, 0, 0.25, 0.5], lengths=(3,)),
            MiningConfig(block_numbers=100),
        ),
        (
            make_random_rows(300, FINE_GRAINED_VALUES, lengths=(0, 2, 5, 9)),
            MiningConfig(least_percent=0, most_percent=100),
        ),
        (
            make_random_rows(200, [value * 1_000_003 for value in FINE_GRAINED_VALUES]),
            MiningConfig(),
        ),
    ],
    ids=[
        "plain",
        "rare labels in small blocks",
        "ties and copies",
        "mixed lengths",
        "scores beyond doubles",
    ],
)
def test_matches_brute_force(spark, rows, mining):
    expected = brute_force_hard_negatives(rows, 5, mining)
    assert expected
    assert_same_rows(
        mine_hard_negatives(make_embeddings_df(spark, rows), "vec_id % 5 = 0", mining),
        expected,
    )


def test_score_windows_are_inclusive_and_can_overlap(spark):
    scores = {
        1: (0, 200),
        2: (0, 100),
        3: (1, 191),
        4: (1, 190),
        5: (1, 100),
        6: (1, 95),
        7: (1, 50),
        8: (1, 49),
    }
    rows = [
        (0, 0, [1.0]),
        (9, 0, [120.0]),
        *((i, label, [float(score)]) for i, (label, score) in scores.items()),
    ]
    negatives_df = mine_hard_negatives(
        make_embeddings_df(spark, rows), "vec_id = 0", MiningConfig(scale=1)
    )
    expected = [(1, 1, 4), (1, 2, 5), (9, 1, 5), (9, 2, 6), (2, 1, 6), (2, 2, 7)]
    assert_same_rows(
        negatives_df.select("positive_id", "rank", "negative_id"), expected
    )
    assert "Cartesian" not in get_physical_plan(
        negatives_df
    ) and "NestedLoop" not in get_physical_plan(negatives_df)


def test_ignores_invalid_and_duplicate_rows(spark):
    rows = make_random_rows(100, FINE_GRAINED_VALUES, lengths=(2,))
    invalid_rows = [
        (None, 1, [1, 1]),
        (500, None, [1, 1]),
        (505, 1, None),
        (510, 1, [1, None]),
    ]
    invalid_rows += [(515, 0, [math.nan, 1]), (520, 0, [1, -math.inf]), (0, 99, [1, 1])]
    embeddings_df = make_embeddings_df(
        spark,
        [*rows, *invalid_rows, *rows[:50]],
        "vector",
        "score",
        "block",
        "is_anchor",
        "a.b",
    )
    assert_same_rows(
        mine_hard_negatives(embeddings_df, "vec_id % 5 = 0"),
        brute_force_hard_negatives(rows, 5, MiningConfig()),
    )


def test_empty_input_returns_no_rows(spark):
    assert mine_hard_negatives(make_embeddings_df(spark, [])).count() == 0


def test_rejects_scores_that_overflow_int64(spark):
    with pytest.raises(InputError, match="64 bits"):
        mine_hard_negatives(make_embeddings_df(spark, [(0, 0, [1e30])]))
