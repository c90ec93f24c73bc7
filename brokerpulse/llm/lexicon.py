"""Corpus-wide word counts and the bounded-size lexicon used by the language model."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, length

from brokerpulse.llm.texts import (
    batch_by_size,
    lower_case_words,
    run_offsets,
    sum_runs,
    iter_text_blocks,
    utf8_bytes,
)

SMOOTHING = 0.1
SHAPES = 1021

_WORDS_IN_MEMORY = 1 << 20


class EncodedBlock(NamedTuple):
    """A block of texts encoded as symbols. All fields except ``symbols`` have one entry per text.

    ``log_counts`` sums log10(count + smoothing) over in-lexicon words and the end-of-text token.
    ``log_spelling`` sums log10 P(word | symbol). Both exclude the counts of ``unlisted``
    (out-of-lexicon) words.
    """

    symbols: np.ndarray
    n_tokens: np.ndarray
    n_known: np.ndarray
    log_counts: np.ndarray
    log_spelling: np.ndarray
    unlisted: pa.ListArray


class Lexicon:
    """The most frequent ``words``, sorted by descending ``counts``, plus totals for the rest.

    The first ``own_symbols`` words and the end-of-text token have dedicated symbols. Every other
    word maps to the shared symbol for its shape, with conditional probability proportional to its
    smoothed count. Unknown words count as one extra word per shape. Symbol IDs are assigned in
    descending order of probability mass.
    """

    def __init__(
        self,
        words: pa.Array,
        counts: np.ndarray,
        shape_stats: pa.Table,
        texts: int,
        own_symbols: int,
    ):
        shapes, token_counts, type_counts = (
            column.to_numpy() for column in shape_stats.columns
        )
        self.tokens = int(token_counts.sum()) + texts
        self.types = int(type_counts.sum()) + (texts > 0)
        self._words, self._texts = words, texts

        word_masses = counts[:own_symbols] + SMOOTHING
        shape_masses = SMOOTHING + np.bincount(
            shapes, token_counts + SMOOTHING * type_counts, SHAPES
        )
        shape_masses -= np.bincount(
            word_shapes(words[:own_symbols]), word_masses, SHAPES
        )
        masses = np.concatenate(
            [word_masses, np.maximum(shape_masses, SMOOTHING), [texts + SMOOTHING]]
        )
        order = np.argsort(-masses, kind="stable")
        self.masses = masses[order]
        self._symbols = np.argsort(order).astype(np.min_scalar_type(len(order)))
        self._own_symbols = len(word_masses)
        self.end_symbol = int(self._symbols[-1])
        self._log_counts = np.append(np.log10(counts + SMOOTHING), 0)

    def symbols(self, block: pa.LargeStringArray) -> np.ndarray:
        """Compute only the ``symbols`` field of ``encode``, which is all that training needs."""
        words, n_words = lower_case_words(block)
        symbols = self._symbols_of(
            words, _lookup_word_indices(words, self._words[: self._own_symbols])
        )
        return np.insert(symbols, np.cumsum(n_words), self.end_symbol)

    def encode(self, block: pa.LargeStringArray) -> EncodedBlock:
        words, n_words = lower_case_words(block)
        word_indices = _lookup_word_indices(words, self._words)
        is_shared = word_indices >= self._own_symbols
        is_unlisted = word_indices == len(self._words)
        symbols = self._symbols_of(words, word_indices)
        log_counts = self._log_counts[word_indices]
        log_spelling = is_shared * (log_counts - np.log10(self.masses)[symbols])
        n_unlisted = sum_runs(is_unlisted, n_words)
        unlisted = words.filter(is_unlisted).cast(pa.string())
        return EncodedBlock(
            symbols=np.insert(symbols, np.cumsum(n_words), self.end_symbol),
            n_tokens=n_words + 1,
            n_known=n_words - n_unlisted + (self._texts > 0),
            log_counts=sum_runs(log_counts, n_words)
            + np.log10(self._texts + SMOOTHING),
            log_spelling=sum_runs(log_spelling, n_words),
            unlisted=pa.ListArray.from_arrays(run_offsets(n_unlisted), unlisted),
        )

    def _symbols_of(
        self, words: pa.LargeStringArray, word_indices: np.ndarray
    ) -> np.ndarray:
        shared_positions = np.flatnonzero(word_indices >= self._own_symbols)
        symbol_indices = word_indices.copy()
        symbol_indices[shared_positions] = self._own_symbols + word_shapes(
            words, shared_positions
        )
        return self._symbols.take(symbol_indices)


def word_shapes(
    words: pa.LargeStringArray, selection: np.ndarray | slice = slice(None)
) -> np.ndarray:
    """Hash each selected word to a shape bucket using its first two bytes and its last byte."""
    data, offsets = utf8_bytes(words)
    first = offsets[:-1][selection]
    last = offsets[1:][selection] - 1
    key_bytes = (
        data[pos].astype(np.int32) for pos in (first, np.minimum(first + 1, last), last)
    )
    return sum(byte << 8 * i for i, byte in enumerate(key_bytes)) % SHAPES


def count_words(documents: DataFrame) -> DataFrame:
    """Return each distinct lowercased ``word`` in ``text`` with its ``shape`` and ``count``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            block for batch in batches for block in iter_text_blocks(batch["text"])
        )
        block_counts = (lower_case_words(block)[0].value_counts() for block in blocks)
        for chunk in batch_by_size(block_counts, len, _WORDS_IN_MEMORY):
            words, counts = pa.concat_arrays(chunk).flatten()
            encoded = words.dictionary_encode()
            yield pa.record_batch(
                {
                    "word": encoded.dictionary.cast(pa.string()),
                    "shape": word_shapes(encoded.dictionary),
                    "count": np.bincount(encoded.indices, counts).astype(np.int64),
                }
            )

    partial_counts = documents.select("text").mapInArrow(
        count_partition, "word string, shape int, count bigint"
    )
    # Counts are pre-aggregated per task, so repartition first to skip a redundant map-side combine.
    by_word = partial_counts.repartition("word").groupBy("word", "shape")
    return by_word.agg(F.sum("count").alias("count"))


def build_lexicon(
    word_counts: DataFrame, texts: int, listed: int, own_symbols: int
) -> Lexicon:
    """Build a lexicon of the ``listed`` most frequent words in a corpus of ``texts`` documents."""
    top_words = _get_top_words(word_counts, max(listed, own_symbols))
    shape_stats = word_counts.groupBy("shape").agg(F.sum("count"), count("*")).toArrow()
    words = top_words["word"].combine_chunks().cast(pa.large_string())
    return Lexicon(
        words, top_words["count"].to_numpy(), shape_stats, texts, own_symbols
    )


def _get_top_words(word_counts: DataFrame, k: int) -> pa.Table:
    """Return the top ``k`` words, prefiltered by a histogram so tasks don't each send k rows."""
    bit_length = length(F.bin("count"))
    histogram = sorted(
        word_counts.groupBy(bit_length).agg(count("*")).collect(), reverse=True
    )
    min_bit_length, n_candidates = 0, 0
    while histogram and n_candidates < k:
        min_bit_length, n_words = histogram.pop(0)
        n_candidates += n_words
    candidates = word_counts.filter(bit_length >= min_bit_length)
    return candidates.orderBy(desc("count"), "word").limit(k).toArrow()


def _lookup_word_indices(
    words: pa.LargeStringArray, listed: pa.LargeStringArray
) -> np.ndarray:
    """Return each word's index in ``listed``, or ``len(listed)`` if it is not found."""
    return pc.index_in(words, listed).fill_null(len(listed)).to_numpy()
