"""Extract hashed character n-grams from full texts and count them per label."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerpulse.operators.bounded import collect_bounded

# Together with the number of buckets, this bounds the model size.
MAX_LABELS = 256

_WINDOW_CHARS = 1 << 15
_GOLDEN_RATIO_32 = 0x9E3779B1
_MAX_BUFFERED_COUNTS = 32


@dataclass(frozen=True)
class Ngrams:
    """Lowercase character n-grams of the given ``orders``, hashed into ``2 ** bits`` buckets.

    With ``letters_only``, runs of ASCII digits, punctuation and whitespace collapse to one space.
    """

    orders: tuple[int, ...]
    bits: int = 18
    letters_only: bool = False

    def buckets(self, text: str) -> Iterator[np.ndarray]:
        """Yield the bucket indices of all n-grams, split into several arrays for long texts."""
        codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
        if self.letters_only:
            is_letter = (codes > 127) | (codes - ord("a") < 26)
            follows_letter = np.concatenate([[True], is_letter[:-1]])
            codes = np.where(is_letter, codes, ord(" "))[is_letter | follows_letter]
        max_order = max(self.orders)
        for start in range(0, len(codes), _WINDOW_CHARS):
            window = codes[start : start + _WINDOW_CHARS + max_order - 1]
            hashes = [window * _GOLDEN_RATIO_32]
            for offset in range(1, max_order):
                hashes.append((hashes[-1][:-1] + window[offset:]) * _GOLDEN_RATIO_32)
            selected_hashes = [
                hashes[order - 1][:_WINDOW_CHARS] for order in self.orders
            ]
            yield (np.concatenate(selected_hashes) >> 32 - self.bits).astype(np.intp)

    def mean_weights(self, texts: Sequence[str], weights: np.ndarray) -> np.ndarray:
        """Average the rows of ``weights`` over each text's n-gram buckets."""
        means = np.zeros((len(texts), weights.shape[1]))
        for mean, text in zip(means, texts, strict=True):
            count = 0
            for buckets in self.buckets(text):
                mean += np.ones(len(buckets), weights.dtype) @ weights.take(
                    buckets, axis=0
                )
                count += len(buckets)
            mean /= max(count, 1)
        return means


def count_labels(labelled_df: DataFrame) -> dict[str, int]:
    """Count rows per ``label``, sorted by label. Raise if there are over ``MAX_LABELS`` labels."""
    return dict(
        sorted(collect_bounded(labelled_df.groupBy("label").count(), MAX_LABELS))
    )


def count_ngrams(
    labelled_df: DataFrame, labels: Sequence[str], ngrams: Ngrams
) -> np.ndarray:
    """Count the n-grams in ``text`` per ``label`` and return a label-by-bucket matrix."""
    label_ids = {label: label_id for label_id, label in enumerate(labels)}
    n_buckets = 1 << ngrams.bits

    def flush_counts(
        counts_by_label: dict[int, np.ndarray],
    ) -> Iterator[pa.RecordBatch]:
        while counts_by_label:
            label_id, bucket_counts = counts_by_label.popitem()
            nonzero = np.flatnonzero(bucket_counts)
            yield pa.record_batch(
                {
                    "cell": label_id * n_buckets + nonzero,
                    "count": bucket_counts[nonzero],
                }
            )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_label = {}
        for batch in batches:
            for label, text in zip(
                *batch.sort_by("label").to_pydict().values(), strict=True
            ):
                if label_ids[label] not in counts_by_label:
                    if len(counts_by_label) == _MAX_BUFFERED_COUNTS:
                        yield from flush_counts(counts_by_label)
                    counts_by_label[label_ids[label]] = np.zeros(n_buckets, np.int64)
                for buckets in ngrams.buckets(text or ""):
                    np.add.at(counts_by_label[label_ids[label]], buckets, 1)
        yield from flush_counts(counts_by_label)

    partial_counts = labelled_df.select("label", "text").mapInArrow(
        count_partition, "cell bigint, count bigint"
    )
    cells, counts = partial_counts.groupBy("cell").agg(F.sum("count")).toArrow().columns
    matrix = np.zeros((len(labels), n_buckets), np.float32)
    matrix.flat[cells.to_numpy()] = counts.to_numpy()
    return matrix
