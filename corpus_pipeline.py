"""Prepare raw documents for training: filter, clean, deduplicate, resample and tokenize.

Each stage consumes the full output of the previous one. All stages but the last preserve their input columns,
regardless of name, and update `n_chars` when the text changes. Empty input produces empty output, ids may be null, and
a null source is treated as a separate source. Duplicate rows are handled identically until deduplication keeps one of
them. Values exactly at a threshold pass. Texts are never truncated, so tokenization needs about 60 times the size of
the longest text in memory.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from lotledger.jobs.outputs import Outputs, new_run
from lotledger.llm import line_dedup, mixing, quality_rules, segmentation, simhash
from lotledger.llm.queries import MIXTURE, read_documents
from lotledger.session import build_session
from lotledger.sources.scratch import new_scratch_location, scratch_scope

QUALITY = quality_rules.QualityRules()
BOILERPLATE = line_dedup.BoilerplateRule(near_copy_percent=QUALITY.near_copy_percent)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove template lines and drop rows whose text is null, too short, repetitive or loses too much in cleaning."""
    return quality_rules.filter_by_quality(docs, QUALITY)


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines shared by many pages of a source, then drop rows left with too few words.

    Near duplicates count as one page, so an article keeps its lines until deduplication. Rows with null text pass
    through unchanged.
    """
    return line_dedup.drop_boilerplate(docs, BOILERPLATE, min_words=QUALITY.min_words)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of near duplicates. Null and empty texts form one group."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop or duplicate rows so each source reaches its target share of words. Rows without words are kept once."""
    return mixing.resample_documents(docs, MIXTURE)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample distinct encodings of each row, separately for each copy. Null text produces an empty encoding."""
    return segmentation.sample_segmentations_per_copy(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", drop_boilerplate_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, writing each result to Parquet as input for the next stage.

    The results are published atomically as a new version under `output`, so a run is safe to interrupt and retry.
    Without `output`, they are written to scratch storage that lasts for the lifetime of the application.
    """
    docs = read_documents(spark, sf_dir)
    with new_run(spark, output or new_scratch_location(spark, "corpus")) as outputs:
        for name, stage in STAGES:
            with scratch_scope(spark):
                outputs.save(**{name: stage(spark, docs, sf_dir)})
            docs = outputs[name]
    return docs


def main() -> None:
    """Run the pipeline on the directories given on the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(
        description="Filter, clean, deduplicate, mix and encode documents."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="where to save the result of each stage")
    options = parser.parse_args()
    spark = build_session()
    run(spark, options.tables, options.output)
    outputs = Outputs.current(spark, options.output)
    for name, _ in STAGES:
        print(f"{outputs.folder}/{name}: {outputs[name].count()} rows")


if __name__ == "__main__":
    main()
