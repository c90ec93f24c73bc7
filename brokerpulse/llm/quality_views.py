"""Two separate feature views of a document: text content and page metadata."""

import operator
import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, lit, pmod, xxhash64

from brokerpulse.llm.corpus import with_struct_fields
from brokerpulse.llm.ngrams import Ngrams
from brokerpulse.llm.texts import to_python_strings, to_struct_array

METADATA_COLUMNS = ("source", "lang")

_NGRAMS = Ngrams(orders=(1, 2), bits=8)
_TAG_BUCKETS = 64
# Tag features are down-weighted so that it takes many labels for the source alone to shift a score.
_TAG_WEIGHT = 0.1
_BYTE_CLASSES = np.array(
    [
        [chr(byte) in charset for byte in range(256)]
        for charset in (
            string.ascii_uppercase,
            string.digits,
            string.whitespace,
            ".,",
            "#*$%&|<>!",
        )
    ],
    float,
)

VIEW_WIDTHS = {
    "content": (1 << _NGRAMS.bits) + 3,
    "metadata": _TAG_BUCKETS + len(_BYTE_CLASSES) + 5,
}


def with_feature_views(
    documents: DataFrame, tag_cols: Sequence[str] = METADATA_COLUMNS
) -> DataFrame:
    """Add or replace ``content`` and ``metadata``, two float16 feature vectors.

    The content view holds character n-gram and word repetition features of the full text. The
    metadata view has no lexical features: it holds the hashed ``tag_cols`` (null is its own
    category) and the page's size, compression ratio, line layout and character class frequencies.
    All values lie between 0 and about 1. A null text is treated as empty.
    """

    @arrow_udf("content binary, metadata binary")
    def extract_features(column: pa.Array, tag_buckets: pa.Array) -> pa.Array:
        texts = to_python_strings(column)
        compressor = zstandard.ZstdCompressor(level=1)
        pages = zip(texts, tag_buckets.to_pylist(), strict=True)
        return to_struct_array(
            content=[_content(text) for text in texts],
            metadata=[
                _metadata(text.encode(), buckets, compressor) for text, buckets in pages
            ],
        )

    buckets = [pmod(xxhash64(lit(tag), tag), lit(_TAG_BUCKETS)) for tag in tag_cols]
    return with_struct_fields(
        documents, extract_features("text", array(*buckets).cast("array<bigint>"))
    )


def view_matrix(vectors: pa.Array | pa.ChunkedArray, view: str) -> np.ndarray:
    """Decode a feature view column into a matrix with one row per document."""
    flat = np.frombuffer(b"".join(vectors.to_pylist()), "<f2")
    return flat.reshape(-1, VIEW_WIDTHS[view]).astype(np.float32)


def _content(text: str) -> bytes:
    counts = sum(
        np.bincount(part, minlength=1 << _NGRAMS.bits) for part in _NGRAMS.buckets(text)
    )
    ngram_freqs = counts / counts.sum()
    words = text.split() or [""]
    adjacent_repeats = sum(map(operator.eq, words, words[1:]))
    word_stats = np.array(
        [len(set(words)), adjacent_repeats, sum(map(str.isalpha, words))]
    ) / len(words)
    return np.concatenate([np.sqrt(ngram_freqs), word_stats]).astype("<f2").tobytes()


def _metadata(
    page: bytes, tag_buckets: list[int], compressor: zstandard.ZstdCompressor
) -> bytes:
    tags = np.zeros(_TAG_BUCKETS)
    tags[tag_buckets] = _TAG_WEIGHT
    size, lines = max(len(page), 1), page.split(b"\n")
    byte_freqs = np.bincount(np.frombuffer(page, np.uint8), minlength=256) / size
    char_stats = np.sqrt(_BYTE_CLASSES @ byte_freqs)
    size_stats = np.log1p([size, len(lines), max(map(len, lines))]) / 10
    repetition_stats = min(len(compressor.compress(page)) / size, 1), len(
        set(lines)
    ) / len(lines)
    return (
        np.concatenate([tags, char_stats, size_stats, repetition_stats])
        .astype("<f2")
        .tobytes()
    )
