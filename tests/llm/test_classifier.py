"""Tests for the quality classifier, evaluated on held-out labels."""

import math
from collections import Counter
from itertools import permutations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh32_intdigest

from lotledger.llm import classifier, queries
from lotledger.llm.classifier import (
    VIEWS,
    CoTrainingConfig,
    co_train,
    extract_features,
    score_quality,
)
from lotledger.llm.features import Lexicon
from lotledger.llm.rows import bounded_sample, hash_uniform
from lotledger.sources.scratch import materialize
from tests.llm.corpus import make_docs_df, prose, collect_records


def make_labels_df(spark, ids: list, qualities: list):
    return spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(ids, "int64"), "quality": pa.array(qualities, "int32")}
        )
    )


def test_few_labels_give_accurate_and_calibrated_scores_on_held_out_documents(
    spark, sample_tables
):
    data_dir = Path(sample_tables).with_name("sf0.1")
    config = CoTrainingConfig(max_labelled=400)
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet").selectExpr(
        "*", "xxhash64(doc_id) > 0 AS hidden"
    )
    features_df = materialize(
        extract_features(queries.read_documents(spark, str(data_dir)), config)
    )
    model = co_train(features_df, labels_df.where("NOT hidden"), config)
    assert (
        all(300 + 1000 < num_examples for num_examples in model.examples)
        and sum(model.examples) <= 2 * 300 + 3000
    )
    held_out = (
        model.score(features_df).join(labels_df.where("hidden"), "doc_id").toArrow()
    )
    is_positive = held_out["quality"].to_numpy() == 1
    for name, min_accuracy in zip((*VIEWS, "score"), (0.97, 0.93, 0.98)):
        assert (
            np.mean((held_out[name].to_numpy() >= 0.5) == is_positive) >= min_accuracy
        )
    scores = held_out["score"].to_numpy()
    assert (
        np.mean(scores[is_positive] >= 0.5) >= 0.99
        and np.mean(scores[~is_positive] < 0.5) >= 0.9
    )
    assert scores.mean() == pytest.approx(is_positive.mean(), abs=0.02)


def test_query_scores_all_documents_independently_of_partitioning(spark, sample_tables):
    docs_df, labels_df = (
        spark.read.parquet(f"{sample_tables}/{name}.parquet")
        for name in ("documents", "labels")
    )
    rows = collect_records(queries.quality_scores(spark, sample_tables))
    assert len(rows) == docs_df.count()
    assert rows == collect_records(
        score_quality(docs_df.repartition(3), labels_df.repartition(2), flaws=["toxic"])
    )


def test_toxicity_has_high_recall_and_low_false_positive_rate_on_held_out_documents(
    spark, sample_tables
):
    data_dir = Path(sample_tables).with_name("sf0.1")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet").selectExpr(
        "*", "pmod(xxhash64(doc_id), 5) = 0 AS hidden"
    )
    scored_df = score_quality(
        queries.read_documents(spark, str(data_dir)),
        labels_df.where("NOT hidden"),
        flaws=["toxic"],
    )
    held_out_df = scored_df.join(
        labels_df.where("hidden").selectExpr("doc_id", "toxic = 1 AS truth"), "doc_id"
    )
    flag_rates = dict(
        held_out_df.selectExpr("truth", "int(toxic) AS flagged")
        .groupBy("truth")
        .avg("flagged")
        .collect()
    )
    assert flag_rates[True] >= 0.9 and flag_rates[False] <= 0.01


def test_single_discriminative_word_flags_long_document(spark):
    # The insult is made up for the test.
    texts = [
        f"{prose(seed, 300)} {'Snorkwit!' if seed % 5 == 0 else 'friend'}"
        for seed in range(200)
    ]
    docs_df = make_docs_df(
        spark,
        [*texts, f"«snorkwit» {prose(1000, 3000)}", f"friend, {prose(1001, 3000)}"],
    )
    labels_df = spark.range(200).selectExpr(
        "id AS doc_id", "1 AS quality", "int(id % 5 = 0) AS rude"
    )
    rows = collect_records(
        score_quality(docs_df, labels_df, CoTrainingConfig(rounds=0), flaws=["rude"])
    )
    assert [(row["rude"], row["kept"]) for row in rows[200:]] == [
        (True, True),
        (False, True),
    ]


def test_lexicon_matches_reference_g_test(spark):
    positive_words = " ".join(f"w{i}" for i in range(21_000))
    labels = np.arange(60) % 3 == 0
    texts = [
        f"{prose(seed % 6, 30)} {prose(seed, 80)} {positive_words if label else ''}"
        for seed, label in enumerate(labels)
    ]
    counts = Counter(
        (word, label)
        for text, label in zip(texts, labels)
        for word in set(text.split())
    )
    expected = {}
    for word in {word for word, _ in counts}:
        doc_freqs = [counts[word, False], counts[word, True]]
        contingency = (doc_freqs, [40 - doc_freqs[0], 20 - doc_freqs[1]])
        terms = (
            n * math.log(60 * n / sum(row) / total)
            for row in contingency
            for n, total in zip(row, (40, 20))
            if n
        )
        if 2 * sum(terms) > 10.83:
            expected[xxh32_intdigest(word.encode())] = int(
                doc_freqs[1] / 20 > doc_freqs[0] / 40
            )
    features = (
        extract_features(make_docs_df(spark, texts))
        .toArrow()
        .sort_by("doc_id")["features"]
        .combine_chunks()
    )
    lexicon = Lexicon(features, labels.astype(int))
    assert (
        len(expected) > 21_000
        and dict(zip(lexicon.words.tolist(), lexicon.classes.tolist())) == expected
    )


def test_newton_solver_matches_gradient_descent():
    rng = np.random.default_rng(0)
    inputs = rng.normal(size=(300, 4))
    targets = (inputs @ [2, -1, 0, 0.5] + rng.logistic(size=300) > 1).astype(float)
    design = np.column_stack([np.ones(300), inputs])
    weights = np.zeros(5)
    l2_penalty = np.array([0.1, 20, 20, 20, 20])
    for _ in range(2000):
        weights -= (
            design.T @ (1 / (1 + np.exp(-design @ weights)) - targets)
            + l2_penalty * weights
        ) / 300
    assert classifier._fit_logistic_regression(
        inputs, targets, penalty=20
    ) == pytest.approx(weights, abs=0.005)


def test_bounded_sample_breaks_ties_deterministically(spark):
    for students in ([0, 1], [1, 0]):
        pseudo_labels_df = spark.createDataFrame(
            pa.table({"key": [7, 7], "student": students})
        )
        assert bounded_sample(pseudo_labels_df, "key", 1, seed=0).first().student == 0


@pytest.mark.parametrize("confidence", [0.95, 0.9995, 1.0])
def test_round_pseudo_labels_match_exhaustive_scoring(spark, sample_tables, confidence):
    features_df = materialize(
        extract_features(queries.read_documents(spark, sample_tables))
    )
    model = co_train(
        features_df,
        spark.read.parquet(f"{sample_tables}/labels.parquet"),
        CoTrainingConfig(rounds=0),
    )
    candidates = []
    for row in (
        model.score(features_df)
        .selectExpr("*", f"{hash_uniform('1', 'key')} AS draw")
        .collect()
    ):
        for student, (student_score, teacher_score) in enumerate(
            permutations([row[view] for view in VIEWS])
        ):
            if (
                abs(teacher_score - round(teacher_score)) <= 1 - confidence
                and abs(student_score - round(teacher_score)) < confidence
            ):
                candidates.append((row.draw, row.key, student, round(teacher_score)))
    pool = classifier._UnlabelledPool(
        features_df,
        CoTrainingConfig(rounds=1, round_examples=20, confidence=confidence),
    )
    actual = pool.first_offers(model, 0).drop_columns("features").to_pylist()
    assert [tuple(row.values()) for row in actual] == sorted(
        candidate[1:] for candidate in sorted(candidates)[:20]
    )


def test_handles_edge_case_rows_and_labels(spark, odd_docs):
    labels_df = make_labels_df(
        spark, [0, 1, 1, 3, 3, 4, None, 99, 7], [0, 0, 1, 1, 1, 1, 0, 0, None]
    )
    rows = collect_records(
        score_quality(odd_docs, labels_df, CoTrainingConfig(rounds=1))
    )
    assert [row["doc_id"] for row in rows] == [0, 1, 2, 3, 4, 4, 4, 7, None]
    assert (
        all(0 <= row["score"] <= 1 for row in rows)
        and rows[0]["score"] < rows[3]["score"]
    )


def test_keeps_all_documents_when_labels_are_empty(spark):
    labels_df = make_labels_df(spark, [], []).selectExpr("*", "quality AS toxic")
    rows = collect_records(
        score_quality(
            make_docs_df(spark, [prose(1), None]),
            labels_df,
            CoTrainingConfig(rounds=1),
            flaws=["toxic"],
        )
    )
    assert [(row["score"], row["kept"], row["toxic"]) for row in rows] == [
        (0.5, True, False)
    ] * 2


def test_empty_input_returns_no_rows(spark, no_docs):
    assert (
        collect_records(
            score_quality(
                no_docs, make_labels_df(spark, [1], [1]), CoTrainingConfig(rounds=1)
            )
        )
        == []
    )
