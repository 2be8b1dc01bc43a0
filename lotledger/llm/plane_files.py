"""A compressed file format for token ids that supports random access.

Ids are split into fixed-size chunks. Each chunk is transposed into byte planes, least significant byte first, and each
plane is stored as one zstandard frame. The high bytes have low entropy, so this compresses much better than the
interleaved layout. All numbers are little-endian:

    frames       the byte planes of every chunk
    chunk index  int64: the start offset of each frame, then the end offset of the last one
    documents    int64 id, uint8 null flag for the id, int64 token count
    trailer      magic bytes TOKPLAN1, then int64: bytes per id, ids per chunk, frame count, document count
"""

import struct

import numpy as np
import pyarrow as pa
import zstandard

from lotledger.errors import InputError

MAGIC_BYTES = b"TOKPLAN1"
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("unnamed", "?"), ("length", "<i8")])
_TRAILER_FORMAT = "<8s4q"


class PlaneWriter:
    """Appends documents to a stream, buffering one chunk of ids and the file index in memory."""

    def __init__(self, stream: pa.NativeFile, width: int, chunk_ids: int, level: int):
        self._stream = stream
        self._width = width
        self._chunk_ids = chunk_ids
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._pending = np.zeros(0, f"<u{width}")
        self._frames = [0]
        self._documents = [np.zeros(0, DOCUMENT_DTYPE)]

    def append(
        self, doc_ids: pa.Array, token_ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Append documents, given their concatenated token ids and per-document token counts."""
        null_mask = doc_ids.is_null().to_numpy(zero_copy_only=False)
        self._documents.append(
            np.rec.fromarrays(
                [doc_ids.fill_null(0).to_numpy(), null_mask, lengths], DOCUMENT_DTYPE
            )
        )
        self._pending = np.concatenate(
            [self._pending, token_ids], dtype=self._pending.dtype
        )
        while len(self._pending) >= self._chunk_ids:
            self._write_chunk()

    def _write_chunk(self) -> None:
        chunk, self._pending = (
            self._pending[: self._chunk_ids],
            self._pending[self._chunk_ids :],
        )
        for plane in chunk.view(np.uint8).reshape(-1, self._width).T:
            self._frames.append(
                self._frames[-1]
                + self._stream.write(self._compressor.compress(plane.tobytes()))
            )

    def finish(self) -> np.ndarray:
        """Flush any partial chunk, write the index and trailer, and return the document table."""
        if len(self._pending):
            self._write_chunk()
        documents = np.concatenate(self._documents)
        trailer = struct.pack(
            _TRAILER_FORMAT,
            MAGIC_BYTES,
            self._width,
            self._chunk_ids,
            len(self._frames) - 1,
            len(documents),
        )
        self._stream.write(
            np.array(self._frames, "<i8").tobytes() + documents.tobytes() + trailer
        )
        return documents


class PlaneReader:
    """Reads arbitrary ranges of token ids, decompressing only the chunks that overlap the range."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        trailer_start = file.size() - struct.calcsize(_TRAILER_FORMAT)
        trailer = file.read_at(struct.calcsize(_TRAILER_FORMAT), max(trailer_start, 0))
        if trailer_start < 0 or not trailer.startswith(MAGIC_BYTES):
            raise InputError("not a complete file of token ids")
        _, self._width, self._chunk_ids, n_frames, n_documents = struct.unpack(
            _TRAILER_FORMAT, trailer
        )
        index_bytes = 8 * (n_frames + 1) + DOCUMENT_DTYPE.itemsize * n_documents
        index = file.read_at(index_bytes, trailer_start - index_bytes)
        self._frames = np.frombuffer(index, "<i8", n_frames + 1)
        self.documents = np.frombuffer(
            index, DOCUMENT_DTYPE, offset=self._frames.nbytes
        )

    def _chunk(self, chunk_index: int) -> np.ndarray:
        offsets = self._frames[chunk_index * self._width :][: self._width + 1]
        data = np.frombuffer(
            self._file.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
        )
        planes = map(zstandard.decompress, np.split(data, offsets[1:-1] - offsets[0]))
        return (
            np.column_stack([np.frombuffer(plane, np.uint8) for plane in planes])
            .view(f"<u{self._width}")
            .ravel()
        )

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions `[start, stop)`, relative to this file."""
        first_chunk = start // self._chunk_ids
        last_chunk = (stop - 1) // self._chunk_ids
        token_ids = np.concatenate(
            [np.zeros(0, "<u4"), *map(self._chunk, range(first_chunk, last_chunk + 1))]
        )
        return token_ids[start - first_chunk * self._chunk_ids :][: stop - start]
