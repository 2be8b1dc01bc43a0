"""One page in the wrong encoding does not stop a job. Its corrupted text and its address are made up for the test."""

import pyarrow as pa
import pytest

import corpus_pipeline
from lotledger.llm import queries
from lotledger.llm.segmentation import decode
from lotledger.llm.token_counts import count_tokens
from tests.llm.corpus import prose, collect_records, saved, table

INVALID_UTF8 = b"caf\xe9 " + prose(1).encode() + b" \x80\nwrite to a@b.example"
REPAIRED_TEXT = INVALID_UTF8.decode(errors="replace")


def make_raw_text_table(text: bytes) -> pa.Table:
    return table([""]).set_column(1, "text", pa.array([text]).view(pa.string()))


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicates,
        queries.personal_data,
        queries.quality_scores,
        queries.quality_verdicts,
        queries.stored_token_ids,
        queries.tokens_per_line,
    ],
    ids=lambda query: query.__name__,
)
def test_bytes_that_are_not_utf_8_count_as_the_replacement_character(
    spark, tmp_path_factory, query
):
    def result(text: bytes) -> list[dict]:
        labels = pa.table({"doc_id": [0], "quality": [1], "toxic": [0]})
        return collect_records(
            query(
                spark,
                saved(
                    tmp_path_factory.mktemp("tables"),
                    documents=make_raw_text_table(text),
                    labels=labels,
                ),
            )
        )

    assert result(INVALID_UTF8) == result(REPAIRED_TEXT.encode()) != []


def test_a_broken_field_is_counted_like_a_broken_line(spark, tmp_path_factory):
    def counts(text: bytes) -> list[dict]:
        docs = queries.read_documents(
            spark,
            saved(
                tmp_path_factory.mktemp("tables"), documents=make_raw_text_table(text)
            ),
        )
        return collect_records(
            count_tokens(docs, "array(source, text)").select(
                "doc_id", "n_tokens", "sections"
            )
        )

    assert counts(INVALID_UTF8) == counts(REPAIRED_TEXT.encode()) != []


def test_a_broken_page_passes_through_every_stage(spark, tmp_path):
    encoded = corpus_pipeline.run(
        spark, saved(tmp_path, documents=make_raw_text_table(INVALID_UTF8))
    )
    assert {text for (text,) in encoded.select(decode("ids")).collect()} == {
        REPAIRED_TEXT
    }
