"""Text encoding with the ``tokenizers`` library, using a cache to avoid re-encoding words.

BPE tokenizers pre-tokenize text on whitespace and punctuation and encode each piece independently.
Splitting at those boundaries preserves the token ids, so only uncached segments need tokenizing.
"""

import os
import re
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from brokerpulse.llm.texts import iter_document_blocks, ranges, run_offsets, utf8_bytes

CACHE_BYTES = 64 << 20

_BLOCK_BYTES = 2 << 20
# Covers every kind of segment boundary, plus similar-looking positions that must not be split.
_PROBE_TEXT = (
    "It's  two words,then\n\n more... a.b \u00a0 x\u2003\ty\r\nΟΔΟΣ.e\u0301 12,5 end!? "
)
# Latin, Greek and Cyrillic letters. No two of them compose under Unicode normalization.
_ALPHABET = "".join(filter(str.isalpha, map(chr, range(0x530))))


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class SharedTokenizer:
    """Broadcast tokenizer for Spark tasks. Only the driver needs access to the tokenizer file."""

    def __init__(self, spark: SparkSession, path: str | Path, end_id: int):
        definition = Path(path).read_text(encoding="utf-8")
        self.largest_id = max(
            end_id, *Tokenizer.from_str(definition).get_vocab().values()
        )
        self._end_id = end_id
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode_documents(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield (doc ids, flattened token ids, token counts) per block of (doc_id, text) rows.

        ``end_id`` is appended to every document and included in its token count.
        """
        # Workers reuse broadcast values, so the encoder and its segment cache persist across tasks.
        state = self._shared.value
        for doc_ids, block in iter_document_blocks(batches, _BLOCK_BYTES):
            if "encoder" not in state:
                state["encoder"] = SegmentEncoder(state["definition"])
            ids, offsets = state["encoder"].encode(block)
            yield doc_ids, np.insert(ids, offsets[1:], self._end_id), np.diff(
                offsets
            ) + 1


class SegmentEncoder:
    """Encodes text without adding special tokens, caching about ``memory_bytes`` of segments.

    Alphabetic segments go directly to the tokenizer's model, using a translation table in place of
    the normalizer and pre-tokenizer. Segmentation and this fast path are first validated on a probe
    text. If they change any token id, the encoder falls back to encoding whole texts.
    """

    def __init__(self, definition: str, memory_bytes: int = CACHE_BYTES):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._spelling = _build_translation_table(self._tokenizer)
        letters = "".join(filter(str.isalpha, map(chr, self._spelling)))
        self._plain_word = re.compile(f" ?[{letters}]+" if letters else "(?!)")
        self._memory_bytes = memory_bytes
        self._forget()
        self.cuts_texts = True
        segmented_ids, _ = self.encode(
            pa.array([_PROBE_TEXT + _ALPHABET], pa.large_string())
        )
        self.cuts_texts = segmented_ids.tolist() == self._encode_whole(
            _PROBE_TEXT + _ALPHABET
        )
        self._forget()

    def encode(self, block: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each text's offset, ending with the total count."""
        data, offsets = utf8_bytes(block)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.cuts_texts:
            is_boundary[3:-1] = _segment_boundary_mask(data)
        is_boundary[offsets] = True
        split_points = np.flatnonzero(is_boundary)
        buffers = pa.py_buffer(split_points), pa.py_buffer(data)
        segments = pa.LargeStringArray.from_buffers(
            len(split_points) - 1, *buffers
        ).dictionary_encode()
        slots = self._slots(segments.dictionary)[segments.indices.to_numpy()]
        ids = np.asarray(self._ids)
        bounds = np.asarray(self._id_bounds)
        lengths = bounds[slots + 1] - bounds[slots]
        return (
            ids[ranges(bounds[slots], lengths)],
            run_offsets(lengths)[split_points.searchsorted(offsets)],
        )

    def _slots(self, unique_segments: pa.LargeStringArray) -> np.ndarray:
        """Return each segment's cache slot, encoding and caching any misses."""
        cache_buffers = (self._texts, self._text_bounds, self._ids, self._id_bounds)
        if (
            sum(len(buffer) * buffer.itemsize for buffer in cache_buffers)
            > self._memory_bytes
        ):
            self._forget()
        # To save memory, build the hash table on the block's segments and probe with the larger cache.
        match_idx = pc.index_in(self._known(), unique_segments).fill_null(-1).to_numpy()
        hits = np.flatnonzero(match_idx >= 0)
        slots = np.full(len(unique_segments), -1)
        slots[match_idx[hits]] = hits
        misses = np.flatnonzero(slots < 0)
        slots[misses] = len(match_idx) + np.arange(len(misses))
        self._learn(unique_segments.take(misses))
        return slots

    def _known(self) -> pa.LargeStringArray:
        buffers = map(pa.py_buffer, (self._text_bounds, self._texts))
        return pa.LargeStringArray.from_buffers(len(self._text_bounds) - 1, *buffers)

    def _learn(self, segments: pa.LargeStringArray) -> None:
        for text in segments.to_numpy(zero_copy_only=False):
            if self.cuts_texts and self._plain_word.fullmatch(text):
                ids = [
                    token.id
                    for token in self._model.tokenize(text.translate(self._spelling))
                ]
            else:
                ids = self._encode_whole(text)
            self._ids.fromlist(ids)
            self._id_bounds.append(len(self._ids))
            self._texts.frombytes(text.encode())
            self._text_bounds.append(len(self._texts))

    def _encode_whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        """Reset the cache. Its arrays grow in place to avoid a full copy for each block."""
        self._texts, self._text_bounds = array("B"), array("q", [0])
        self._ids, self._id_bounds = array("I"), array("q", [0])


def ids_to_binary_array(ids: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Serialize each consecutive run of ids as one binary value of little-endian uint32s."""
    buffers = [
        None,
        pa.py_buffer(4 * run_offsets(lengths)),
        pa.py_buffer(ids.astype("<u4")),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def _build_translation_table(tokenizer: Tokenizer) -> dict[int, str]:
    """Map letters and a leading space to their normalized, pre-tokenized form.

    Return an empty table if the tokenizer has no pre-tokenizer or may split words before the model.
    """

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    added = tokenizer.get_added_tokens_decoder().values()
    if not tokenizer.pre_tokenizer or any(
        token.content.strip().isalpha() for token in added
    ):
        return {}
    probes = {letter: pre_tokenize(f"a{letter}a") for letter in _ALPHABET}
    char_map = {
        letter: pieces[0][1:-1] for letter, pieces in probes.items() if len(pieces) == 1
    }
    table = str.maketrans(char_map | {" ": "".join(pre_tokenize(" a"))[:-1]})
    word = f" {''.join(char_map)}"
    return table if pre_tokenize(word) == [word.translate(table)] else {}


def _segment_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the segment boundaries in ``data[3:]``.

    A boundary is a space or newline after a word, or a period or comma after an ASCII letter.
    """
    byte, prev_byte = data[3:], data[2:-1]
    # In UTF-8, all non-ASCII whitespace starts with C2 (two bytes) or E1 to E3 (three bytes).
    after_unicode_space = (data[1:-2] == 0xC2) | (
        (data[:-3] >= 0xE1) & (data[:-3] <= 0xE3)
    )
    after_word = (prev_byte > ord(" ")) & ~after_unicode_space
    after_letter = ((prev_byte | 0x20) >= ord("a")) & ((prev_byte | 0x20) <= ord("z"))
    is_space = (byte == ord(" ")) | (byte == ord("\n"))
    is_punctuation = (byte == ord(".")) | (byte == ord(","))
    return (is_space & after_word) | (is_punctuation & after_letter)
