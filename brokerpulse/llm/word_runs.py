"""Word n-grams, hashed into buckets by CRC-32 without building the n-gram strings.

A CRC is linear: the CRC of two concatenated strings is the first CRC, shifted by as many zero bytes
as the second string has bytes, XOR the second CRC. So only distinct words are hashed, and n-gram
checksums are derived by table lookup.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from brokerpulse.llm.texts import (
    alphanumeric_words,
    ranges,
    iter_text_blocks,
    utf8_bytes,
)

_TABULATED_BYTES = 64


@dataclass(frozen=True)
class WordNgrams:
    """Hashes a text's n-grams of 1 to ``longest`` alphanumeric words, joined by single spaces."""

    longest: int = 3
    buckets: int = 10_000

    def of(self, block: pa.LargeStringArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n, yield the n-gram bucket ids in text order and the n-gram count per text."""
        words, n_words = alphanumeric_words(block)
        checksums, suffix_checksums = _word_checksums(words)
        suffix_lengths = np.diff(utf8_bytes(words)[1]) + 1
        word_positions = ranges(np.zeros_like(n_words), n_words)
        for offset in range(self.longest):
            if offset:
                checksums = (
                    _shift_crc_array(checksums[:-1], suffix_lengths[offset:])
                    ^ suffix_checksums[offset:]
                )
            valid_checksums = checksums[word_positions[offset:] >= offset]
            yield valid_checksums % self.buckets, np.maximum(n_words - offset, 0)

    def count(self, documents: DataFrame) -> np.ndarray:
        """Count the n-grams in each bucket across the ``text`` of all rows."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(self.buckets, np.int64)
            for batch in batches:
                for block in iter_text_blocks(batch.column(0)):
                    for buckets, _ in self.of(block):
                        totals += np.bincount(buckets, minlength=self.buckets)
            yield pa.record_batch(
                {"bucket": np.flatnonzero(totals), "runs": totals[totals > 0]}
            )

        partial_counts = documents.select("text").mapInArrow(
            count_partition, "bucket bigint, runs bigint"
        )
        buckets, counts = partial_counts.groupBy("bucket").sum("runs").toArrow().columns
        totals = np.zeros(self.buckets, np.int64)
        totals[buckets.to_numpy()] = counts.to_numpy()
        return totals


def _word_checksums(words: pa.LargeStringArray) -> list[np.ndarray]:
    """Return the CRC-32 of each word, first without and then with a leading space."""
    encoded = words.dictionary_encode()
    distinct = encoded.dictionary.cast(pa.large_binary()).to_pylist()
    codes = encoded.indices.to_numpy()
    return [
        np.fromiter(map(zlib.crc32, distinct, repeat(zlib.crc32(prefix))), np.uint32)[
            codes
        ]
        for prefix in (b"", b" ")
    ]


def _shift_crc_array(checksums: np.ndarray, zero_bytes: np.ndarray) -> np.ndarray:
    """Vectorized ``_shift_crc``, computed as the XOR of one table lookup per checksum byte."""
    one_byte_table = np.array([_shift_crc(byte, 1) for byte in range(256)], np.uint32)
    tables = [np.arange(256, dtype=np.uint32) << np.uint32([[0], [8], [16], [24]])]
    for _ in range(_TABULATED_BYTES):
        tables.append(tables[-1] >> 8 ^ one_byte_table[tables[-1] & 255])
    table_offsets = np.minimum(zero_bytes, _TABULATED_BYTES) << 8
    shifted = np.zeros_like(checksums)
    for byte, table in enumerate(np.hstack(tables)):
        shifted ^= table[table_offsets + (checksums >> 8 * byte & 255)]
    for i in np.flatnonzero(zero_bytes > _TABULATED_BYTES):
        shifted[i] = _shift_crc(checksums[i], zero_bytes[i])
    return shifted


def _shift_crc(checksum: int, zero_bytes: int) -> int:
    zeros = bytes(int(zero_bytes))
    return zlib.crc32(zeros, checksum) ^ zlib.crc32(zeros)
