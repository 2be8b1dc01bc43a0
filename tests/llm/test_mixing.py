"""Tests for source mixing with entropy balancing."""

import math
import re
from collections import defaultdict
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from lotledger.llm import queries
from lotledger.llm.mixing import (
    MixtureConfig,
    fixed_weights,
    resample_documents,
    mixture_manifest,
    plan_mixture,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    make_docs_df,
    make_edge_case_table,
    get_physical_plan,
    prose,
    collect_records,
    saved,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    capped: dict = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = Fraction(3, 2) * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if targets[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def group_by_source(rows: list[dict]) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[row["source"]].append(row)
    return groups


def test_query_meets_exact_targets_with_exponentially_tilted_rates(
    spark, sample_tables, tmp_path
):
    for data_dir in (sample_tables, saved(tmp_path, documents=make_edge_case_table())):
        docs = group_by_source(
            pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
        )
        sizes = {
            source: sum(
                len(WORD_PATTERN.findall(doc["text"] or "")) for doc in docs[source]
            )
            for source in docs
        }
        targets = reference_targets(sizes)
        plan_by_source = group_by_source(
            collect_records(queries.source_mixture(spark, data_dir))
        )
        assert plan_by_source.keys() == docs.keys()
        for source, rows in plan_by_source.items():
            target = float(targets[source])
            assert len(rows) == len(docs[source])
            assert all(
                row["source_size"] == sizes[source]
                and row["target"] == pytest.approx(target)
                for row in rows
            )
            assert sum(row["rate"] * row["size"] for row in rows) == pytest.approx(
                target, rel=1e-5, abs=0.02
            )
            assert (
                abs(sum(row["taken"] for row in rows) - target)
                <= max(row["size"] for row in rows) / 2
            )
            assert all(
                math.floor(row["rate"]) <= row["copies"] <= math.ceil(row["rate"]) <= 2
                for row in rows
            )
            tilts = [
                math.log(row["rate"]) / row["size"]
                for row in rows
                if row["size"] and row["rate"] < 2
            ]
            assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_plan_is_independent_of_partitioning(spark, sample_tables):
    docs_df = spark.read.parquet(f"{sample_tables}/documents.parquet")
    assert collect_records(plan_mixture(docs_df, queries.MIXTURE)) == collect_records(
        plan_mixture(docs_df.repartition(7), queries.MIXTURE)
    )


def test_fixed_weights_match_hand_computed_counts(spark):
    docs_df = make_docs_df(
        spark,
        [prose(seed, 10) for seed in range(400)],
        ["a"] * 20 + ["b"] * 180 + [None] * 100 + ["z"] * 100,
    )
    resampled_df = resample_documents(
        docs_df,
        MixtureConfig(fixed_weights({"a": 6, "b": 1, None: 3}), volume=1, max_copies=3),
    )
    assert dict(resampled_df.groupBy("source").count().collect()) == {
        "a": 60,
        "b": 85,
        None: 255,
    }
    assert not any(
        node in get_physical_plan(resampled_df)
        for node in ("Python", "Arrow", "Exchange hashpartitioning")
    )


def test_mean_copy_count_matches_sampling_rate(spark):
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "'' AS text", "'a' AS source", "1 + 4 * (id % 2) AS tokens"
    )
    plan_df = plan_mixture(
        docs_df, MixtureConfig(fixed_weights({"a": 1}), volume=0.4, size="tokens")
    )
    for _, rate, copies in plan_df.groupBy("size").avg("rate", "copies").collect():
        assert copies == pytest.approx(rate, abs=0.02)


def test_resampling_edge_case_rows_preserves_input_columns(odd_docs):
    copies = [1, 1, 1, 2, 2, 2, 2, 2, 2]
    expected = make_edge_case_table().take(
        [i for i, count in enumerate(copies) for _ in range(count)]
    )
    assert_same_rows(
        resample_documents(
            odd_docs, MixtureConfig(fixed_weights({}, others=1), volume=5)
        ),
        expected,
    )


def test_empty_input_returns_no_rows(no_docs):
    assert collect_records(plan_mixture(no_docs, queries.MIXTURE)) == []


def test_manifest_matches_plan_without_rescanning_input(spark, tmp_path):
    docs_df = spark.read.parquet(
        f"{saved(tmp_path, documents=make_edge_case_table())}/documents.parquet"
    )
    manifest_df = mixture_manifest(docs_df, queries.MIXTURE)
    assert not set(manifest_df.inputFiles()) & set(docs_df.inputFiles())
    assert_same_rows(
        manifest_df, plan_mixture(docs_df, queries.MIXTURE).select(manifest_df.columns)
    )
