"""End-to-end tests for the corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from lotledger.jobs.outputs import Outputs
from lotledger.llm.segmentation import decode
from tests.llm.corpus import make_edge_case_table, prose, collect_records, saved, table


def test_encoded_corpus_reflects_every_stage(spark, tmp_path, output):
    articles = [prose(seed, 50) for seed in range(40)]
    texts = [
        *(f"Sign in\n{article}" for article in articles[:10]),
        *(f"{article}\nShare this" for article in articles[10:13]),
        *articles[13:],
        *(
            "too short",
            "spam " * 50,
            articles[0],
            articles[10].replace("th", "TH"),
            None,
        ),
    ]
    data_dir = saved(tmp_path, documents=table(texts, ["a"] * 20 + ["b"] * 25))
    decoded_df = (
        corpus_pipeline.run(spark, data_dir, output)
        .where("sample = 1")
        .select(decode("ids"))
    )
    assert Counter(text for (text,) in decoded_df.collect()) == Counter(
        articles[:20] * 2 + articles[20:]
    )
    stage_counts = [
        Outputs.current(spark, output)[name].count()
        for name, _ in corpus_pipeline.STAGES
    ]
    assert stage_counts == [42, 42, 40, 60, 180]


@pytest.mark.parametrize("versions", [3, 20])
def test_deduplicates_to_one_intact_article_and_drops_stubs(spark, tmp_path, versions):
    article = "\n".join(prose(seed, 60) for seed in range(30))
    unique_texts = [prose(seed) for seed in range(100, 300)]
    near_duplicates = [
        f"{article}\nEdition {prose(seed, 1)}" for seed in range(versions)
    ]
    pages = [
        f"{text}\nAll rights reserved" for text in (*near_duplicates, *unique_texts)
    ]
    stubs = [f"{prose(seed, 9)}\n{prose(-1, 12)}" for seed in range(400, 403)]
    encoded_df = corpus_pipeline.run(
        spark, saved(tmp_path, documents=table([*pages, *stubs]))
    )
    decoded_df = encoded_df.where("copy = 1 AND sample = 1").select(decode("ids"))
    assert sorted(text for (text,) in decoded_df.collect()) == sorted(
        [near_duplicates[0], *unique_texts]
    )
    assert (
        encoded_df.select("doc_id", "ids").distinct().count()
        == encoded_df.count()
        > 3 * decoded_df.count()
    )


def test_edge_case_rows_preserve_input_columns_across_stages(spark, tmp_path, output):
    rows = collect_records(
        corpus_pipeline.run(
            spark, saved(tmp_path, documents=make_edge_case_table()), output
        )
    )
    assert {row["doc_id"] for row in rows} == {3, 4, 7, None} and all(
        row["decodes_to_text"] for row in rows
    )
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert (
            Outputs.current(spark, output)[name].columns
            == make_edge_case_table().column_names
        )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        collect_records(
            corpus_pipeline.run(spark, saved(tmp_path, documents=table([])))
        )
        == []
    )
