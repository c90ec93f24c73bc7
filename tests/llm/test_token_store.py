import zlib
from itertools import combinations_with_replacement
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from brokerpulse.llm.queries import packed_token_ids
from brokerpulse.llm.token_shards import (
    ShardReader,
    ShardWriter,
    required_bit_width,
    pack_ids,
    unpack_ids,
)
from brokerpulse.llm.token_store import TokenStore
from brokerpulse.llm.tokenizing import resolve_tokenizer_path
from tests.llm.support import (
    documents,
    generate_text,
    encode_text,
    add_colliding_columns,
)
from tests.support import assert_same_rows, sort_rows, settings

VOCABULARY = "word_bpe_49k.json"


@pytest.mark.parametrize("bits", range(1, 33))
def test_ids_are_bit_packed_contiguously_lsb_first(bits):
    for count in (0, 1, 7, 8, 9, 100):
        ids = np.random.default_rng(count).integers(0, 2**bits, count, np.uint32)
        packed_int = sum(int(token_id) << bits * i for i, token_id in enumerate(ids))
        assert pack_ids(ids, bits) == packed_int.to_bytes(
            (count * bits + 7) // 8, "little"
        )
        assert unpack_ids(pack_ids(ids, bits), bits, count).tolist() == ids.tolist()


def test_bit_width_is_minimal_for_vocabulary():
    assert [required_bit_width(max_id) for max_id in (0, 1, 255, 256, 31_999)] == [
        1,
        1,
        8,
        9,
        15,
    ]
    with pytest.raises(ValueError, match="does not fit"):
        pack_ids(np.array([8]), 3)


def test_shard_supports_arbitrary_range_reads():
    ids = np.arange(30, dtype=np.uint32)
    sink = pa.BufferOutputStream()
    writer = ShardWriter(sink, bits=5, block_ids=7)
    writer.add(pa.array([None, 4]), ids[:10], np.array([1, 9]))
    writer.add(pa.array([6]), ids[10:], np.array([20]))
    writer.finish()
    data = sink.getvalue()
    shard = ShardReader(pa.BufferReader(data))
    assert shard.doc_ids.to_pylist() == [None, 4, 6]
    assert shard.document(1).tolist() == list(range(1, 10))
    for start, stop in combinations_with_replacement(range(31), 2):
        assert shard.read(start, stop).tolist() == list(range(start, stop))
    with pytest.raises(IndexError):
        shard.read(0, 31)
    with pytest.raises(ValueError, match="not a complete"):
        ShardReader(pa.BufferReader(data[:-1]))


def test_documents_round_trip_in_doc_id_order(spark, mixed, mixed_rows):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = sorted(
            packed_token_ids(spark, mixed).collect(), key=lambda row: row.start
        )
    encoded = [
        (doc_id, [*encode_text(VOCABULARY, text), 1]) for doc_id, text in mixed_rows
    ]
    expected = [
        (doc_id, len(ids), zlib.crc32(np.array(ids, "<u4"))) for doc_id, ids in encoded
    ]
    assert_same_rows(
        [(row.doc_id, row.n_tokens, row.ids_crc32) for row in actual], expected
    )
    assert [row.doc_id for row in actual] == [row[0] for row in sort_rows(expected)]
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual])[:-1],
    ]


def test_store_reads_across_shards_and_rejects_overwrite(spark, output):
    texts = [generate_text(seed) for seed in range(9)]
    docs_df = add_colliding_columns(documents(spark, list(enumerate(texts))[::-1]))
    store = TokenStore(spark, output)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        store.write(
            docs_df, resolve_tokenizer_path(VOCABULARY), end_id=1, shard_tokens=500
        )
    expected_ids = [
        token for text in texts for token in (*encode_text(VOCABULARY, text), 1)
    ]
    shard_sizes = [path.stat().st_size for path in Path(output).glob("*.bin")]
    assert len(shard_sizes) == store.manifest().count() > 1
    assert 0 < sum(shard_sizes) - 2 * len(expected_ids) < 200 * len(shard_sizes)
    assert store.window(100, 10_000).tolist() == expected_ids[100:]
    with pytest.raises(FileExistsError):
        store.write(docs_df, resolve_tokenizer_path(VOCABULARY), end_id=1)


def test_empty_input_produces_empty_store(spark, empty):
    assert packed_token_ids(spark, empty).collect() == []
