"""Vectorized Arrow and NumPy helpers for processing text inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20

_ASCII_NON_ALNUM_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.Array]:
    """Yield blocks of whole texts, each exceeding ``block_bytes`` by at most one text.

    Nulls are replaced with empty strings.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets = utf8_bytes(texts)
    start = 0
    while start < len(texts):
        stop = min(
            int(np.searchsorted(offsets, offsets[start] + block_bytes)), len(texts)
        )
        yield texts[start:stop]
        start = stop
    # Workers are reused across tasks, and Arrow's pool would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()


def iter_document_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Split (doc_id, text) batches with ``iter_text_blocks``, yielding ``(doc_ids, block)``."""
    for batch in batches:
        doc_ids, texts = batch.columns
        for block in iter_text_blocks(texts, block_bytes):
            # Copy the ids: a view would keep the whole batch, including its texts, in memory.
            yield doc_ids.take(np.arange(len(block))), block
            doc_ids = doc_ids[len(block) :]


def batch_by_size(
    items: Iterable, size_fn: Callable[..., int], target_size: int
) -> Iterator[list]:
    """Group consecutive items into batches of at least ``target_size``; the last may be smaller."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += size_fn(item)
        if size >= target_size:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def to_python_strings(texts: pa.Array) -> list[str]:
    """Convert texts to Python strings, replacing nulls with empty strings."""
    return [text or "" for text in texts.to_pylist()]


def utf8_bytes(block: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the text offsets, ending with the total length."""
    if not len(block):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data_buffer = block.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(block) + 1, 8 * block.offset)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lower_case_words(
    block: pa.LargeStringArray,
) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Lowercase ASCII letters and split texts on ASCII whitespace.

    Return the flattened non-empty words and the word count of each text.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(block))
    parts = split.flatten()
    is_word = np.diff(utf8_bytes(parts)[1]) > 0
    return parts.filter(is_word), sum_runs(is_word, np.diff(split.offsets))


def alphanumeric_words(
    block: pa.LargeStringArray,
) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Like ``lower_case_words``, but split on every non-alphanumeric ASCII character."""
    data, offsets = utf8_bytes(block)
    buffers = map(
        pa.py_buffer, (offsets, data.tobytes().translate(_ASCII_NON_ALNUM_TO_SPACE))
    )
    return lower_case_words(pa.LargeStringArray.from_buffers(len(block), *buffers))


def run_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = run_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_runs(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum ``values`` over consecutive runs of the given lengths. Empty runs sum to 0."""
    sums = np.zeros(len(lengths), np.result_type(values, np.int64))
    nonempty = lengths > 0
    sums[nonempty] = np.add.reduceat(
        values, run_offsets(lengths)[:-1][nonempty], dtype=sums.dtype
    )
    return sums


def list_array_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(lists)).reshape(len(lists), width)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def to_struct_array(**fields: Sequence) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()
