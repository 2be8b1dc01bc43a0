"""Test token counts and token files against full-text encodings from the `tokenizers` library."""

import zlib
from dataclasses import replace
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from tokenizers import Tokenizer

from lotledger.errors import InputError
from lotledger.llm import queries, token_store
from lotledger.llm.plane_files import PlaneReader, PlaneWriter
from lotledger.llm.token_counts import BoundaryPolicy, count_tokens
from lotledger.llm.token_store import TokenFormat, read_tokens, write_tokens
from lotledger.llm.vocabularies import read_vocabulary
from lotledger.sources.scratch import materialize
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    make_docs_df,
    make_edge_case_table,
    get_physical_plan,
    collect_records,
    saved,
    table,
)


def tokenizer(vocab_file: str) -> Tokenizer:
    return Tokenizer.from_buffer(read_vocabulary(vocab_file))


def count_tokens_per_line(text: str | None, spans: list[tuple[int, int]]) -> list[int]:
    lines = [] if text is None else text.split("\n")
    char_to_line = [
        line_index
        for line_index, line in enumerate(lines)
        for _ in range(len(line) + 1)
    ]
    counts = [0] * len(lines)
    for start, end in spans:
        counts[max(char_to_line[start:end], key=char_to_line[start:end].count)] += 1
    return counts


def test_per_line_counts_match_reference_tokenizer_offsets(
    spark, sample_tables, tmp_path
):
    reference_tokenizer = tokenizer("byte_bpe_50k.json")
    reference_tokenizer.encode_special_tokens = True
    texts = [
        *make_edge_case_table()["text"].to_pylist(),
        "a\n\n\n\n b  \n\n",
        "\U0001f9d1\n\U0001f9d1",
    ]
    for data_dir in (sample_tables, saved(tmp_path, documents=table(texts))):
        texts = (
            pq.read_table(f"{data_dir}/documents.parquet")
            .sort_by("doc_id")["text"]
            .to_pylist()
        )
        encodings = reference_tokenizer.encode_batch([text or "" for text in texts])
        for row, text, encoding in zip(
            collect_records(queries.tokens_per_line(spark, data_dir)),
            texts,
            encodings,
            strict=True,
        ):
            assert row["n_tokens"] == len(encoding)
            assert [
                section["n_tokens"] for section in row["sections"]
            ] == count_tokens_per_line(text, encoding.offsets)


@pytest.mark.parametrize(
    "rule, tokens",
    [
        (BoundaryPolicy.FIRST, [2, 0, 0, 0, 0]),
        (BoundaryPolicy.LARGEST, [1, 0, 1, 0, 0]),
        (BoundaryPolicy.LAST, [1, 0, 0, 0, 1]),
    ],
)
def test_token_spanning_fields_is_assigned_by_boundary_policy(spark, rule, tokens):
    fields = "array(text, NULL, 'form', 'atio', 'n')"
    (row,) = collect_records(
        count_tokens(make_docs_df(spark, ["More in"]), fields, separator="", rule=rule)
    )
    assert (row["n_tokens"], row["n_crossing"]) == (2, 1)
    assert [section["n_tokens"] for section in row["sections"]] == tokens
    assert [section["end"] for section in row["sections"]] == [7, 7, 11, 15, 16]


def test_count_tokens_handles_edge_cases(spark, odd_docs, no_docs):
    rows = collect_records(count_tokens(odd_docs))
    assert [row["n_tokens"] for row in rows[:2]] == [0, 0] and [
        row["parts"] for row in rows
    ] == ["own parts"] * 9
    assert (
        collect_records(count_tokens(make_docs_df(spark, [" " * 1_500_000 + "a"])))[0][
            "n_tokens"
        ]
        == 1_500_000
    )
    assert collect_records(count_tokens(no_docs)) == []


def test_stored_token_ids_match_full_text_encoding(spark, sample_tables, output):
    docs = pq.read_table(f"{sample_tables}/documents.parquet").sort_by("doc_id")
    encodings = tokenizer("word_bpe_49k.json").encode_batch(
        docs["text"].to_pylist(), add_special_tokens=False
    )
    ids = [np.array([*encoding.ids, 2], "<u4") for encoding in encodings]
    starts = accumulate(map(len, ids), initial=0)
    expected = zip(
        docs["doc_id"].to_pylist(), starts, map(len, ids), map(zlib.crc32, ids)
    )
    assert_same_rows(queries.stored_token_ids(spark, sample_tables, output), expected)
    assert sum(file.stat().st_size for file in Path(output).glob("*.bin")) < 1.8 * sum(
        map(len, ids)
    )


@pytest.mark.parametrize(
    "layout", [queries.TOKEN_FORMAT, TokenFormat("byte_bpe_50k.json", end_id=70_000)]
)
def test_edge_case_rows_are_stored_in_order_and_orphan_files_are_ignored(
    spark, odd_docs, output, layout
):
    write_tokens(
        odd_docs, f"{output}/a store", replace(layout, chunk_ids=100, file_bytes=40)
    )
    assert len(list(Path(output, "a store").glob("*.bin"))) >= 3
    # Simulate a partial file left by a task whose executor was lost.
    Path(output, "a store", "tokens-000001-unfinished.bin").write_bytes(b"half a file")
    rows = (
        read_tokens(spark, f"{output}/a store").toArrow().sort_by("start").to_pylist()
    )
    assert [row["doc_id"] for row in rows] == [None, 0, 1, 2, 3, 4, 4, 4, 7]
    assert [row["start"] for row in rows] == [
        *accumulate((row["n_tokens"] for row in rows[:-1]), initial=0)
    ]
    encode = tokenizer(layout.tokenizer).encode
    expected = [
        (doc["doc_id"], [*encode(doc["text"] or "").ids, layout.end_id])
        for doc in make_edge_case_table().to_pylist()
    ]
    assert_same_rows(
        [(row["doc_id"], np.frombuffer(row["ids"], "<u4").tolist()) for row in rows],
        expected,
    )


def test_files_are_balanced_by_bytes_when_long_documents_have_adjacent_ids(
    spark, output, monkeypatch
):
    captured_dfs = []
    monkeypatch.setattr(
        token_store,
        "materialize",
        lambda df, **kwargs: captured_dfs.append(df) or materialize(df, **kwargs),
    )
    docs_df = spark.range(4000).selectExpr(
        "id AS doc_id", "repeat('word ', if(id < 100, 4000, 5)) AS text"
    )
    write_tokens(docs_df, output, replace(queries.TOKEN_FORMAT, file_bytes=100_000))
    tokens_per_file = (
        spark.read.parquet(f"{output}/manifest").toArrow()["n_ids"].to_pylist()
    )
    assert max(tokens_per_file) < sum(
        tokens_per_file
    ) / 12 and "NestedLoop" not in get_physical_plan(captured_dfs[-1])
    assert read_tokens(spark, output).toArrow().sort_by("start")[
        "doc_id"
    ].to_pylist() == list(range(4000))


def test_empty_store_round_trips_and_invalid_writes_are_rejected(
    spark, no_docs, output
):
    write_tokens(no_docs, output, queries.TOKEN_FORMAT)
    assert collect_records(read_tokens(spark, output)) == []
    with pytest.raises(InputError, match="already holds"):
        write_tokens(no_docs, output, queries.TOKEN_FORMAT)
    with pytest.raises(Exception, match="keeps white space"):
        write_tokens(
            make_docs_df(spark, ["a"]),
            f"{output}-2",
            TokenFormat("byte_bpe_50k.json", 0, by_word=True),
        )


def test_range_reads_decode_only_overlapping_chunks():
    ids = np.random.default_rng(0).integers(0, 2**32, 1000, np.uint32)
    stream = pa.BufferOutputStream()
    writer = PlaneWriter(stream, width=4, chunk_ids=64, level=3)
    writer.append(pa.array([5]), ids, np.array([1000]))
    writer.finish()
    content = bytearray(stream.getvalue())
    # Simulate corruption by flipping a bit in the first chunk.
    content[30] ^= 1
    reader = PlaneReader(pa.BufferReader(bytes(content)))
    for start, stop in ((64, 128), (127, 129), (500, 500), (900, 1000)):
        assert reader.read(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(zstandard.ZstdError):
        reader.read(63, 65)
    with pytest.raises(InputError):
        PlaneReader(pa.BufferReader(bytes(content[:-1])))
