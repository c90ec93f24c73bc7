"""Storage for a tokenized corpus: bit-packed shard files sorted by ``doc_id``, plus a manifest.

Texts are range-partitioned by ``doc_id`` in a single shuffle. Each task streams its partition
through the tokenizer into shards. Shards are written to a temporary path and renamed once complete.
Task retries are idempotent: they write the same bytes under the same names. Spark commits the
manifest last, and readers only use the shards it lists.
"""

from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from brokerpulse.llm.token_shards import ShardReader, ShardWriter, required_bit_width
from brokerpulse.llm.tokenizing import SharedTokenizer, ids_to_binary_array
from brokerpulse.operators.bounded import collect_bounded
from brokerpulse.sources.paths import SharedPath

SHARD_TOKENS = 1 << 28

_SHARD_SCHEMA = "file string, n_documents bigint, n_tokens bigint"
_IDS_PER_BATCH = 1 << 20


class TokenStore:
    """Token store rooted at ``path``, which must be on a file system shared by all executors."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = SharedPath(spark, path)

    def write(
        self,
        documents: DataFrame,
        tokenizer_path: str | Path,
        end_id: int,
        shard_tokens: int = SHARD_TOKENS,
    ) -> None:
        """Tokenize each ``text`` without truncation, append ``end_id`` and write it to the store.

        The store directory must be empty. A null or empty text is encoded as just ``end_id``. Null
        ids sort first, and rows with duplicate ids are all written in a deterministic order. Other
        columns are ignored. Empty input produces an empty store.
        """
        if self._folder.children():
            raise FileExistsError(f"{self._folder} is not empty")
        tokenizer = SharedTokenizer(self._spark, tokenizer_path, end_id)
        uri = self._folder.uri()

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, store_dir = _resolve_file_system(uri)
            fs.create_dir(store_dir)
            encoded = tokenizer.encode_documents(batches)
            for shard_idx, first_block in enumerate(encoded):
                name = (
                    f"shard-{TaskContext.get().partitionId():08d}-{shard_idx:06d}.bin"
                )
                temp_path = f"{store_dir}/.{name}.{uuid4().hex}"
                with fs.open_output_stream(temp_path) as file:
                    writer = ShardWriter(file, required_bit_width(tokenizer.largest_id))
                    for block in chain([first_block], encoded):
                        writer.add(*block)
                        if writer.n_tokens >= shard_tokens:
                            break
                    writer.finish()
                fs.move(temp_path, f"{store_dir}/{name}")
                counts = {
                    "n_documents": [writer.n_documents],
                    "n_tokens": [writer.n_tokens],
                }
                yield pa.record_batch({"file": [name], **counts})

        texts = documents.select(col("doc_id").cast("long"), "text")
        partitioned = texts.repartitionByRange("doc_id", xxhash64("text"))
        ordered = partitioned.sortWithinPartitions("doc_id", "text")
        shards = ordered.mapInArrow(write_partition, _SHARD_SCHEMA)
        # An unpartitioned window is safe: one row per shard, a few thousand per trillion tokens.
        start = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
        shards.withColumn("start", start).write.parquet(str(self._folder / "manifest"))

    def manifest(self) -> DataFrame:
        """Return each shard's ``file``, ``n_documents``, ``n_tokens`` and global ``start``."""
        reader = self._spark.read.schema(f"{_SHARD_SCHEMA}, start bigint")
        return reader.parquet(str(self._folder / "manifest"))

    def documents(self) -> DataFrame:
        """Read all documents as rows of ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

        ``start`` is the document's global token offset. ``ids`` holds its token ids as
        little-endian uint32 values.
        """
        uri = self._folder.uri()

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, store_dir = _resolve_file_system(uri)
            for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
                with fs.open_input_file(f"{store_dir}/{entry['file']}") as file:
                    yield from _decode_shard(ShardReader(file), entry["start"])

        shards = self.manifest()
        return shards.repartitionByRange(max(shards.count(), 1), "start").mapInArrow(
            read_shards, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )

    def window(self, start: int, length: int) -> np.ndarray:
        """Read up to ``length`` token ids, beginning at global token offset ``start``."""
        stop = start + length
        overlaps = (col("start") < stop) & (col("start") + col("n_tokens") > start)
        fs, store_dir = _resolve_file_system(self._folder.uri())
        chunks = [np.empty(0, np.uint32)]
        for shard in collect_bounded(self.manifest().filter(overlaps).orderBy("start")):
            with fs.open_input_file(f"{store_dir}/{shard.file}") as file:
                bounds = np.clip(
                    [start - shard.start, stop - shard.start], 0, shard.n_tokens
                )
                chunks.append(ShardReader(file).read(*bounds))
        return np.concatenate(chunks)


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _decode_shard(shard: ShardReader, shard_start: int) -> Iterator[pa.RecordBatch]:
    batch_starts = shard.starts.searchsorted(
        np.arange(0, shard.starts[-1], _IDS_PER_BATCH)
    )
    for start_idx, stop_idx in pairwise(np.unique([*batch_starts, len(shard.doc_ids)])):
        offsets = shard.starts[start_idx : stop_idx + 1]
        lengths = np.diff(offsets)
        yield pa.record_batch(
            {
                "doc_id": shard.doc_ids[start_idx:stop_idx],
                "start": shard_start + offsets[:-1],
                "n_tokens": lengths,
                "ids": ids_to_binary_array(
                    shard.read(offsets[0], offsets[-1]), lengths
                ),
            }
        )
