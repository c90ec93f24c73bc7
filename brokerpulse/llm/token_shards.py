"""Shard file format for token ids, bit-packed to the minimum width the vocabulary requires.

File layout (all values are little-endian):

    blocks          ``block_ids`` ids each (the last may have fewer), packed LSB first
    block offsets   int64 byte offset of each block, followed by the end offset
    starts          int64 token offset of each document, followed by the total token count
    doc ids         int64 per non-null id, ascending; the first ``n_null_ids`` documents have none
    footer          magic bytes, then int64: bits, block_ids, n_blocks, n_documents, n_null_ids
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from brokerpulse.llm.texts import run_offsets

MAGIC = b"TOKPACK1"
BLOCK_IDS = 1 << 16

_FOOTER_FORMAT = "<8s5q"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)


def required_bit_width(max_id: int) -> int:
    return max(max_id.bit_length(), 1)


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids into ``bits`` bits each. Raise ``ValueError`` if an id does not fit."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"id {ids.max()} does not fit into {bits} bits")
    groups = np.pad(ids, (0, -len(ids) % 8)).astype(np.uint64).reshape(-1, 8)
    packed = np.zeros((len(groups), bits), np.uint8)
    for lane, shift, byte_range in _packing_layout(bits):
        shifted = groups[:, lane] << shift
        for i, byte in enumerate(byte_range):
            packed[:, byte] |= (shifted >> 8 * i).astype(np.uint8)
    return packed.tobytes()[: (len(ids) * bits + 7) // 8]


def unpack_ids(data: bytes, bits: int, count: int) -> np.ndarray:
    """Unpack the first ``count`` ids from ``data``."""
    packed = np.pad(np.frombuffer(data, np.uint8), (0, -len(data) % bits)).reshape(
        -1, bits
    )
    groups = np.empty((len(packed), 8), np.uint32)
    for lane, shift, byte_range in _packing_layout(bits):
        parts = (
            packed[:, byte].astype(np.uint64) << 8 * i
            for i, byte in enumerate(byte_range)
        )
        groups[:, lane] = (sum(parts) >> shift) & ((1 << bits) - 1)
    return groups.ravel()[:count]


def _packing_layout(bits: int) -> Iterator[tuple[int, int, range]]:
    """Yield (lane, bit offset in first byte, byte range) for the eight ids in ``bits`` bytes."""
    for lane in range(8):
        first_byte, shift = divmod(lane * bits, 8)
        yield lane, shift, range(first_byte, first_byte + (shift + bits + 7) // 8)


class ShardWriter:
    """Streams documents to an open file. Input must be sorted by ``doc_id``, nulls first."""

    def __init__(self, file: pa.NativeFile, bits: int, block_ids: int = BLOCK_IDS):
        self._file = file
        self._bits = bits
        self._block_ids = block_ids
        self._pending = np.empty(0, np.uint32)
        self._block_offsets = [0]
        self._doc_ids, self._lengths = [], []
        self.n_documents = self.n_tokens = 0

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        self._doc_ids.append(np.array(doc_ids.drop_null()))
        self._lengths.append(lengths)
        self.n_documents += len(lengths)
        self.n_tokens += len(token_ids)
        self._pending = np.concatenate([self._pending, token_ids])
        while len(self._pending) >= self._block_ids:
            self._write_block()

    def finish(self) -> None:
        if len(self._pending):
            self._write_block()
        doc_ids = np.concatenate(self._doc_ids)
        for table in (
            self._block_offsets,
            run_offsets(np.concatenate(self._lengths)),
            doc_ids,
        ):
            self._file.write(np.asarray(table, "<i8").tobytes())
        counts = (
            len(self._block_offsets) - 1,
            self.n_documents,
            self.n_documents - len(doc_ids),
        )
        self._file.write(
            struct.pack(_FOOTER_FORMAT, MAGIC, self._bits, self._block_ids, *counts)
        )

    def _write_block(self) -> None:
        block, self._pending = np.split(self._pending, [self._block_ids])
        data = pack_ids(block, self._bits)
        self._file.write(data)
        self._block_offsets.append(self._block_offsets[-1] + len(data))


class ShardReader:
    """Random-access reader for an open shard file. Works without Spark, e.g. in training jobs."""

    def __init__(self, file: pa.NativeFile):
        footer_offset = file.size() - _FOOTER_BYTES
        if footer_offset < 0 or file.read_at(len(MAGIC), footer_offset) != MAGIC:
            raise ValueError("not a complete token shard")
        footer = struct.unpack(
            _FOOTER_FORMAT, file.read_at(_FOOTER_BYTES, footer_offset)
        )
        _, self.bits, self._block_ids, n_blocks, n_documents, n_null_ids = footer
        ends = np.cumsum([n_blocks + 1, n_documents + 1, n_documents - n_null_ids])
        tables = np.frombuffer(
            file.read_at(8 * ends[-1], footer_offset - 8 * ends[-1]), "<i8"
        )
        self._block_offsets, self.starts, non_null_ids = np.split(tables, ends[:-1])
        self.doc_ids = pa.concat_arrays(
            [pa.nulls(n_null_ids, pa.int64()), pa.array(non_null_ids)]
        )
        self._file = file

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, reading only the blocks needed."""
        if not 0 <= start <= stop <= self.starts[-1]:
            raise IndexError(f"ids {start} to {stop} of {self.starts[-1]}")
        chunks = [np.empty(0, np.uint32)]
        for block_start in range(
            start - start % self._block_ids, stop, self._block_ids
        ):
            begin, end = self._block_offsets[block_start // self._block_ids :][:2]
            count = min(stop - block_start, self._block_ids)
            ids = unpack_ids(self._file.read_at(end - begin, begin), self.bits, count)
            chunks.append(ids[max(start - block_start, 0) :])
        return np.concatenate(chunks)

    def document(self, index: int) -> np.ndarray:
        return self.read(self.starts[index], self.starts[index + 1])
