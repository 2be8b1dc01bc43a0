"""Write a corpus as token ids for training, and read it back.

A store is a directory of `plane_files`, each holding a contiguous range of documents, plus a Parquet `manifest` that
lists them in order. Each task attempt writes its own file, and the manifest is written last and references only files
from successful attempts. Losing an executor therefore leaves at most an orphaned file. Tasks access the directory
through Arrow filesystems: a shared mount, HDFS, S3 or GCS.
"""

import os
import uuid
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from lotledger.distributed.batches import to_list
from lotledger.distributed.blocks import BLOCK, Cuts
from lotledger.distributed.ordered import OrderedGroups, Rows, Sum
from lotledger.errors import InputError
from lotledger.functions.columns import derive
from lotledger.llm.plane_files import DOCUMENT_DTYPE, PlaneReader, PlaneWriter
from lotledger.llm.rows import hash_uniform
from lotledger.llm.texts import (
    byte_view,
    from_byte_view,
    dictionary_encode_words,
    lengths_to_offsets,
    chunk_ranges,
    iter_text_slices,
)
from lotledger.llm.vocabularies import read_vocabulary
from lotledger.schemas import require_columns
from lotledger.sources import filesystem
from lotledger.sources.scratch import materialize
from lotledger.sources.sizes import get_row_count_upper_bound

# Each task caches token ids by word until the cache reaches this size. The cache is scanned once per text slice.
_CACHE_BYTES = 64 << 20
_SLICE_BYTES = 6 << 20
_TEXTS_PER_CALL = 512
_IDS_PER_BATCH = 1 << 20
_SAMPLES_PER_FILE = 32
_SORT_KEY = ("doc_id", "digest")


@dataclass(frozen=True)
class TokenFormat:
    """Token store settings: the `tokenizers` file, the end-of-document token id, and the output file layout.

    Set `by_word` if the tokenizer discards whitespace and tokenizes each word independently. Each task then encodes
    every distinct word once, which produces the same ids several times faster. Each file covers up to about
    `file_bytes` of input text.
    """

    tokenizer: str
    end_id: int
    by_word: bool = False
    chunk_ids: int = 65_536
    file_bytes: int = 128 << 20
    level: int = 3


class _Encoder:
    """Per-task tokenizer with an optional word-level cache."""

    def __init__(self, definition: bytes, layout: TokenFormat):
        # Default to single-threaded tokenization, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_buffer(definition)
        self.layout = layout
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.type = np.dtype(
            "H"
            if max(layout.end_id, *self.tokenizer.get_vocab().values()) < 1 << 16
            else "I"
        )
        self.memo = pa.table(
            {"word": pa.array([], pa.string()), "ids": pa.array([], pa.binary())}
        )
        sample_text = " One  two,\tthree\r\n4 "
        if layout.by_word and b"".join(self.packed([sample_text])) != b"".join(
            self.packed(sample_text.split())
        ):
            raise InputError(
                f"{layout.tokenizer} keeps white space, so it cannot encode by word"
            )

    def packed(self, texts: list[str]) -> Iterator[bytes]:
        for batch in batched(texts, _TEXTS_PER_CALL):
            for encoding in self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield array(self.type.char, encoding.ids).tobytes()

    def remembered(self, words: pa.Array) -> pa.Array:
        positions = pc.index_in(self.memo["word"], words)
        cache_hits = positions.drop_null().to_numpy()
        cache_misses = np.delete(np.arange(len(words)), cache_hits)
        new_ids = pa.array(self.packed(to_list(words.take(cache_misses))), pa.binary())
        ids = pa.concat_arrays(
            [*self.memo["ids"].filter(positions.is_valid()).chunks, new_ids]
        )
        if self.memo.nbytes < _CACHE_BYTES:
            self.memo = pa.concat_tables(
                [
                    self.memo,
                    pa.table({"word": words.take(cache_misses), "ids": new_ids}),
                ]
            )
        return ids.take(np.argsort(np.concatenate([cache_hits, cache_misses])))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` appended to each text, and the token count per text."""
        if self.layout.by_word:
            vocabulary, word_indices, word_offsets = dictionary_encode_words(texts)
            data, offsets = byte_view(
                self.remembered(vocabulary.cast(pa.string())).take(word_indices)
            )
            offsets = offsets[word_offsets]
        else:
            data, offsets = byte_view(
                pa.array(self.packed(to_list(texts)), pa.large_binary())
            )
        offsets //= self.type.itemsize
        return (
            np.insert(data.view(self.type), offsets[1:], self.layout.end_id),
            np.diff(offsets) + 1,
        )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _encode_batches(
    definition: bytes, layout: TokenFormat, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in batches:
        encoder = encoder or _Encoder(definition, layout)
        for row_slice, texts in iter_text_slices(batch["text"], _SLICE_BYTES):
            ids, lengths = encoder(texts)
            packed_ids = from_byte_view(
                ids.view(np.uint8), ids.itemsize * lengths_to_offsets(lengths)
            ).cast(pa.binary())
            key_columns = {key: batch[key][row_slice] for key in ("store", *_SORT_KEY)}
            yield pa.record_batch(
                {**key_columns, "n_tokens": lengths, "ids": packed_ids}
            )


def _sample_sort_keys(rows: DataFrame, layout: TokenFormat) -> DataFrame:
    """Sample sort keys weighted by document size in bytes, capping each document's weight at one file."""
    size_expr = f"least(coalesce(octet_length(text), 0) + {DOCUMENT_DTYPE.itemsize}L, {layout.file_bytes}L)"
    sample_count_expr = f"int({size_expr} * {_SAMPLES_PER_FILE / layout.file_bytes}D + {hash_uniform(*_SORT_KEY)})"
    return materialize(
        rows.selectExpr(
            *_SORT_KEY, f"explode(array_repeat(0, {sample_count_expr})) AS store"
        ),
        group_by=["store"],
    )


def _partition_by_file(encoded_df: DataFrame, marks: DataFrame) -> DataFrame:
    """Range-partition into one sorted partition per file, each with a similar number of sampled keys from `marks`."""
    if boundaries := Cuts.find(marks, ["store"], _SORT_KEY, size=_SAMPLES_PER_FILE):
        partitioned_df = boundaries.place(encoded_df).repartitionById(
            boundaries.blocks, col(BLOCK).cast("int")
        )
    else:
        partitioned_df = encoded_df.repartition(1)
    return partitioned_df.sortWithinPartitions(*_SORT_KEY).select(
        "doc_id", "n_tokens", "ids"
    )


def _write_file(
    layout: TokenFormat, uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    id_width, (fs, directory) = len(first_batch["ids"][0].as_buffer()) // first_batch[
        "n_tokens"
    ][0].as_py(), _resolve_filesystem(uri)
    partition_id = TaskContext.get().partitionId()
    filename = f"tokens-{partition_id:06}-{uuid.uuid4().hex}.bin"
    fs.create_dir(directory)
    with fs.open_output_stream(f"{directory}/{filename}") as stream:
        writer = PlaneWriter(stream, id_width, layout.chunk_ids, layout.level)
        for batch in chain([first_batch], batches):
            writer.append(
                batch["doc_id"],
                byte_view(batch["ids"])[0].view(f"<u{id_width}"),
                batch["n_tokens"].to_numpy(),
            )
        lengths = writer.finish()["length"]
        file_size = stream.tell()
    manifest_entry = {
        "part": partition_id,
        "file": filename,
        "n_documents": len(lengths),
        "n_ids": lengths.sum(),
        "bytes": file_size,
    }
    yield pa.RecordBatch.from_pylist([manifest_entry])


def write_tokens(docs_df: DataFrame, location: str, layout: TokenFormat) -> None:
    """Tokenize documents without truncation and write the ids, sorted by `doc_id`, to a new store at `location`.

    A null or empty text is stored as just `end_id`. Null `doc_id` values sort first, and rows with the same `doc_id`
    are all stored, ordered by text hash. Long texts can span multiple chunks, and invalid UTF-8 is replaced by U+FFFD.
    Other columns are ignored, and empty input produces an empty store. Texts are tokenized before the shuffle, so only
    the token ids are shuffled, into range partitions of roughly equal byte size.
    """
    spark = docs_df.sparkSession
    if filesystem.exists(spark, f"{location}/manifest"):
        raise InputError(f"{location} already holds token ids")
    texts_df = require_columns(docs_df, ["doc_id", "text"], "documents").selectExpr(
        "bigint(doc_id) AS doc_id", "text"
    )
    texts_df = derive(texts_df, digest="xxhash64(text)")
    encode = partial(_encode_batches, read_vocabulary(layout.tokenizer), layout)
    sampled_keys_df = _sample_sort_keys(texts_df, layout)
    # Coalesce small input splits, since every task has to load the tokenizer and warm its own word cache.
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        get_row_count_upper_bound(sampled_keys_df) // (2 * _SAMPLES_PER_FILE),
    )
    clean_df = derive(texts_df, store="0", text="make_valid_utf8(text)").coalesce(
        num_partitions
    )
    partitioned_df = _partition_by_file(
        clean_df.mapInArrow(
            encode, "store int, doc_id long, digest long, n_tokens long, ids binary"
        ),
        sampled_keys_df,
    )
    write_partition = partial(_write_file, layout, filesystem.uri(spark, location))
    file_stats_df = materialize(
        partitioned_df.mapInArrow(
            write_partition,
            "part long, file string, n_documents long, n_ids long, bytes long",
        )
    )
    manifest = OrderedGroups.of(
        derive(file_stats_df, store="0"), ["store"], ["part"]
    ).scan(start=Sum("n_ids", Rows.BEFORE))
    manifest.rows.drop("store").write.parquet(f"{location}/manifest")


def _read_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, directory = _resolve_filesystem(uri)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(f"{directory}/{entry['file']}") as file:
            reader = PlaneReader(file)
            offsets = lengths_to_offsets(reader.documents["length"])
            for start, stop in chunk_ranges(reader.documents["length"], _IDS_PER_BATCH):
                documents, ids = reader.documents[start:stop], reader.read(
                    offsets[start], offsets[stop]
                )
                byte_offsets = ids.itemsize * (
                    offsets[start : stop + 1] - offsets[start]
                )
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            documents["doc_id"].copy(), mask=documents["unnamed"].copy()
                        ),
                        "start": entry["start"] + offsets[start:stop],
                        "n_tokens": documents["length"].copy(),
                        "ids": from_byte_view(ids.view(np.uint8), byte_offsets).cast(
                            pa.binary()
                        ),
                    }
                )


def read_tokens(spark: SparkSession, location: str) -> DataFrame:
    """Read a store's documents as `doc_id`, `start` (corpus offset), `n_tokens` and `ids` (little-endian uint32)."""
    manifest_df = spark.read.parquet(f"{location}/manifest").select("file", "start")
    read_partition = partial(_read_files, filesystem.uri(spark, location))
    partitioned_df = manifest_df.repartition(max(manifest_df.count(), 1))
    return partitioned_df.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
