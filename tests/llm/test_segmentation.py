"""Tests for segmentation sampling against exhaustive enumeration and the SentencePiece decoder."""

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from lotledger.llm import queries
from lotledger.llm.lattice import PieceVocabulary
from lotledger.llm.segmentation import (
    MODEL,
    SamplingConfig,
    decode,
    sample_segmentations,
)
from lotledger.llm.vocabularies import read_vocabulary
from tests.llm.corpus import make_docs_df, make_edge_case_table, prose, collect_records


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=read_vocabulary(MODEL))


def spellings(tokenizer, normalized: str) -> Iterator[tuple[int, ...]]:
    if not normalized:
        yield ()
    for end in range(1, len(normalized) + 1):
        if (piece_id := tokenizer.piece_to_id(normalized[:end])) != tokenizer.unk_id():
            yield from (
                (piece_id, *suffix_ids)
                for suffix_ids in spellings(tokenizer, normalized[end:])
            )


def compute_segmentation_distribution(
    tokenizer, text: str, alpha: float
) -> dict[tuple[int, ...], float]:
    log_probs = PieceVocabulary(read_vocabulary(MODEL)).log_probabilities
    weights = {
        ids: math.exp(alpha * log_probs[list(ids)].sum())
        for ids in spellings(tokenizer, tokenizer.normalize(text))
    }
    total = sum(weights.values())
    return {ids: weight / total for ids, weight in weights.items()}


def test_sentencepiece_decodes_every_sample_to_original_text(
    spark, sample_tables, library
):
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in pq.read_table(f"{sample_tables}/documents.parquet").to_pylist()
    }
    rows = collect_records(queries.sampled_segmentations(spark, sample_tables))
    assert all(
        library.decode(row["ids"]) == texts[row["doc_id"]] and row["decodes_to_text"]
        for row in rows
    )
    assert len({(row["doc_id"], *row["ids"]) for row in rows}) == 3 * len(texts)
    assert all(
        -math.inf < row[name] <= 0
        for row in rows
        for name in ("log_probability", "log_inclusion")
    )


@pytest.mark.parametrize("text", ["the cat", "a,  é", " "])
def test_large_sample_count_returns_all_segmentations_with_exact_probabilities(
    spark, library, text
):
    expected = compute_segmentation_distribution(library, text, 0.3)
    rows = collect_records(
        sample_segmentations(
            make_docs_df(spark, [text]),
            SamplingConfig(samples=len(expected) + 2, alpha=0.3),
        )
    )
    assert len(rows) == len(expected) and all(
        row["log_inclusion"] == pytest.approx(0) for row in rows
    )
    assert {
        tuple(row["ids"]): math.exp(row["log_probability"]) for row in rows
    } == pytest.approx(expected)


def test_samples_without_replacement_and_inclusion_weights_correct_bias(spark, library):
    probs = compute_segmentation_distribution(library, "to be", 0.1)
    num_trials = 20_000
    rows = collect_records(
        sample_segmentations(
            make_docs_df(spark, ["to be"] * num_trials),
            SamplingConfig(samples=4, alpha=0.1),
        )
    )
    counts = Counter((row["sample"], tuple(row["ids"])) for row in rows)
    estimates = Counter()
    for row in rows:
        estimates[tuple(row["ids"])] += (
            math.exp(row["log_probability"] - row["log_inclusion"]) / num_trials
        )
    for ids, prob in probs.items():
        second_draw_prob = sum(
            first_prob * prob / (1 - first_prob)
            for first_ids, first_prob in probs.items()
            if first_ids != ids
        )
        tolerance = 4.5 * math.sqrt(max(prob, second_draw_prob) / num_trials)
        assert counts[1, ids] / num_trials == pytest.approx(prob, abs=tolerance)
        assert counts[2, ids] / num_trials == pytest.approx(
            second_draw_prob, abs=tolerance
        )
        assert estimates[ids] == pytest.approx(prob, abs=tolerance)


def test_samples_depend_on_row_key_and_seed_but_not_on_other_rows(spark):
    docs_df = make_docs_df(spark, [prose(seed // 2, 200) for seed in range(20)])

    def collect_samples(df, seed=0):
        samples = collect_records(sample_segmentations(df, SamplingConfig(seed=seed)))
        return {
            (row["doc_id"], row["sample"]): (row["ids"], row["log_inclusion"])
            for row in samples
        }

    baseline = collect_samples(docs_df.coalesce(1))
    assert collect_samples(docs_df.where("doc_id > 4").repartition(3)) == {
        key: baseline[key] for key in baseline if key[0] > 4
    }
    assert (
        baseline[0, 1] != baseline[1, 1]
        and baseline[0, 1] != collect_samples(docs_df.coalesce(1), seed=1)[0, 1]
    )


def test_edge_case_rows_round_trip(odd_docs, library):
    rows = collect_records(
        sample_segmentations(odd_docs.coalesce(2)).withColumn("text", decode("ids"))
    )
    expected = Counter()
    for doc in make_edge_case_table().to_pylist():
        expected[doc["doc_id"], doc["text"] or ""] += (
            3 if (doc["text"] or "").strip() else 1 + bool(doc["text"])
        )
    assert Counter((row["doc_id"], row["text"]) for row in rows) == expected
    assert all(
        row["decodes_to_text"] and library.decode(row["ids"]) == row["text"]
        for row in rows
    )


def test_long_character_runs_round_trip_with_exact_probabilities(spark, library):
    texts = ["z" * 200_000, " " * 20_000, "=" * 3000, prose(1)]
    rows = collect_records(
        sample_segmentations(
            make_docs_df(spark, texts).coalesce(1), SamplingConfig(alpha=0)
        )
    )
    assert [library.decode(row["ids"]) for row in rows] == [
        text for text in texts for _ in range(3)
    ]
    assert len({tuple(row["ids"]) for row in rows}) == len(rows)
    normalized = library.normalize(texts[2])
    path_counts = [1]
    for end in range(1, len(normalized) + 1):
        starts = range(max(end - 20, 0), end)
        path_counts.append(
            sum(
                path_counts[start]
                for start in starts
                if library.piece_to_id(normalized[start:end]) != library.unk_id()
            )
        )
    assert [row["log_probability"] for row in rows[6:9]] == pytest.approx(
        [-math.log(path_counts[-1])] * 3, rel=1e-10
    )
    assert (
        collect_records(
            sample_segmentations(
                make_docs_df(spark, texts).where("doc_id = 2"), SamplingConfig(alpha=0)
            )
        )
        == rows[6:9]
    )


def test_decodes_sentencepiece_token_ids(spark, library):
    encoded = [
        ([1, *library.encode("Grüße  \n\U0001f600"), 2],),
        (None,),
        ([],),
        ([library.piece_to_id("<0xFF>")],),
    ]
    decoded_df = (
        spark.createDataFrame(encoded, "ids array<int>")
        .coalesce(1)
        .select(decode("ids"))
    )
    assert [text for (text,) in decoded_df.collect()] == [
        "Grüße  \n\U0001f600",
        None,
        "",
        "\ufffd",
    ]


def test_empty_input_returns_no_rows_and_empty_text_returns_one_row(spark, no_docs):
    assert collect_records(sample_segmentations(no_docs)) == []
    assert [
        row["ids"]
        for row in collect_records(
            sample_segmentations(make_docs_df(spark, [None, ""]))
        )
    ] == [[], []]
