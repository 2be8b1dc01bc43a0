"""Named queries that run the corpus operators with production settings on a folder of tables."""

from pyspark.sql import DataFrame, SparkSession

from lotledger.functions.columns import named
from lotledger.llm import (
    classifier,
    line_dedup,
    mixing,
    neighbours,
    pii,
    quality_rules,
    segmentation,
    simhash,
    substring_dedup,
    token_counts,
    token_store,
    vector_index,
)
from lotledger.llm.texts import SPACE
from lotledger.schemas import require_columns
from lotledger.sources import filesystem
from lotledger.sources.scratch import new_scratch_location
from lotledger.sources.tables import read_if_exists

MIXTURE = mixing.MixtureConfig(
    mixing.cyclic_weights([5, 2, 1]), volume=1.5, max_copies=2
)
TOKEN_FORMAT = token_store.TokenFormat("word_bpe_49k.json", end_id=2, by_word=True)
SEARCH_QUERY_FILTER = "vec_id % 100 = 0"

_SMALL_BYTES_PER_CORE = 4 << 20


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    location = f"{folder}/{name}.parquet"
    return require_columns(
        read_if_exists(lambda: spark.read.parquet(location)), [], location
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `documents` table, repartitioning it if it is too small for Spark to split across all cores."""
    docs = _table(spark, folder, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    is_small = (
        filesystem.size(spark, f"{folder}/documents.parquet")
        < parallelism * _SMALL_BYTES_PER_CORE
    )
    return docs.repartition(parallelism) if is_small else docs


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest id in its near-duplicate cluster."""
    clusters = simhash.cluster_near_duplicates(read_documents(spark, folder))
    return clusters.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to a mixture 1.5 times the size of the corpus."""
    return mixing.mixture_manifest(read_documents(spark, folder), MIXTURE)


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Sample distinct SentencePiece encodings of each document, with their scores and round-trip results."""
    return segmentation.sample_segmentations(read_documents(spark, folder))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbours of the same dimension for each embedding whose id is divisible by 100."""
    embeddings = _table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours_by_dimension(
        vector_index.build_indexes(embeddings), embeddings.where(SEARCH_QUERY_FILTER)
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    result_columns = (
        "base_failed",
        "kept",
        "depleted",
        "n_removed_lines",
        "n_removed_words",
    )
    evaluated = quality_rules.evaluate_quality(read_documents(spark, folder))
    return evaluated.select("doc_id", *quality_rules.METRIC_COLUMNS, *result_columns)


def tokens_per_line(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count with a per-line breakdown."""
    counts = token_counts.count_tokens(read_documents(spark, folder))
    return counts.select("doc_id", "n_tokens", "n_crossing", "sections")


def stored_token_ids(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the corpus as token ids, then read back each document's offset, length and checksum."""
    location = output or new_scratch_location(spark, "tokens")
    token_store.write_tokens(read_documents(spark, folder), location, TOKEN_FORMAT)
    return token_store.read_tokens(spark, location).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's quality and toxicity probabilities, training on `labels` and the other documents."""
    return classifier.score_quality(
        read_documents(spark, folder), _table(spark, folder, "labels"), flaws=["toxic"]
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the context-independent ones."""

    def serialize_spans(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    kinds = [recognizer.kind for recognizer in pii.RECOGNIZERS if recognizer.always]
    base_spans = "filter(spans, span -> span.always)"
    counts = {
        f"n_{kind}": f"bigint(size(filter({base_spans}, span -> span.kind = '{kind}')))"
        for kind in kinds
    }
    digest = f"sha2({serialize_spans(base_spans)}, 256)"
    detections = pii.find_personal_data(read_documents(spark, folder))
    return detections.select(
        "doc_id", *named(**counts, base_sha256=digest, spans=serialize_spans("spans"))
    )


def boilerplate_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with its source's boilerplate lines removed."""
    cleaned = line_dedup.find_boilerplate(read_documents(spark, folder))
    return cleaned.selectExpr(
        "doc_id", "clean_text AS text", "n_lines", "n_dropped_lines"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in passages duplicated from earlier documents, and hash the remaining words."""
    cleaned = substring_dedup.remove_duplicate_substrings(read_documents(spark, folder))
    normalized_text = (
        rf"trim(regexp_replace(kept_text, r'[{SPACE}]++(?<![^{SPACE}] )', ' '))"
    )
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", f"sha2({normalized_text}, 256) AS kept_sha256"
    )
