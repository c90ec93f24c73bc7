import zlib
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from brokerpulse.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from brokerpulse.llm.packing_plan import solve_configuration_lp, plan_sequences
from brokerpulse.llm.queries import packed_sequences
from brokerpulse.llm.tokenizing import resolve_tokenizer_path
from tests.llm.support import documents, encode_text, add_colliding_columns
from tests.support import make_df, sort_rows

VOCABULARY = "byte_bpe_50k.json"


def reference_pieces(doc_id, text):
    ids = np.array([*encode_text(VOCABULARY, text), 0], "<u4")
    for piece_index, end in enumerate(reversed(range(len(ids), 0, -2048))):
        start = max(end - 2048, 0)
        yield doc_id, piece_index, start, end - start, zlib.crc32(ids[start:end])


def count_sequences(pieces, capacity):
    """Count the sequences, asserting that each fits ``capacity`` and has no gaps or overlaps."""
    sorted_pieces = sorted(pieces, key=lambda row: (row.sequence_id, row.offset))
    for _, sequence_pieces in groupby(sorted_pieces, key=lambda row: row.sequence_id):
        next_offset = 0
        for row in sequence_pieces:
            assert row.offset == next_offset
            next_offset += row.length
        assert next_offset <= capacity
    return len({row.sequence_id for row in pieces})


@given(
    counts=st.lists(
        st.integers(0, 9) | st.integers(0, 10**12), min_size=1, max_size=40
    ),
    groups=st.integers(1, 9),
)
def test_plan_allocates_exactly_one_slot_per_piece(counts, groups):
    histogram = np.array([0, *counts])
    slot_counts = np.zeros_like(histogram)
    for free_space, runs, count in plan_sequences(histogram, groups):
        assert (
            0
            <= free_space
            == len(counts) - sum(length * repeats for length, repeats in runs)
        )
        assert runs and count > 0
        for length, repeats in runs:
            slot_counts[length] += repeats * count
    assert slot_counts.tolist() == histogram.tolist()


def test_configuration_lp_finds_fractional_optimum():
    sizes = np.array([45, 36, 31, 14])
    demand = np.array([97, 610, 395, 211])
    configurations, usage = solve_configuration_lp(sizes, demand, 100)
    assert (configurations @ sizes <= 100).all()
    assert usage @ configurations == pytest.approx(demand, abs=0.1)
    assert usage.sum() == pytest.approx(452.25, abs=0.1)


def test_optimised_configurations_use_fewer_sequences_than_best_fit():
    # Best fit pairs the 40s and leaves 10% of the capacity unused; 40 + 30 + 30 wastes none.
    histogram = np.bincount([40, 30, 30] * 600, minlength=101)
    assert sum(pattern.count for pattern in plan_sequences(histogram)) == 600
    assert (
        sum(pattern.count for pattern in plan_sequences(histogram, small_share=1))
        == 700
    )


def brute_force_min_sequences(lengths, capacity):
    """Return the optimal sequence count by minimising (count, last sequence's fill) per subset."""
    best = [(1, 0)]
    for subset in range(1, 1 << len(lengths)):
        candidates = []
        for i, length in enumerate(lengths):
            if subset >> i & 1:
                count, fill = best[subset ^ 1 << i]
                fits = fill + length <= capacity
                candidates.append(
                    (count, fill + length) if fits else (count + 1, length)
                )
        best.append(min(candidates))
    return best[-1][0]


def test_plans_nearly_always_match_brute_force_optimum():
    excess = []
    for lengths in np.random.default_rng(0).integers(5, 70, (100, 10)).tolist():
        plan = plan_sequences(np.bincount(lengths, minlength=101))
        excess.append(
            sum(count for *_, count in plan) - brute_force_min_sequences(lengths, 100)
        )
    assert set(excess) <= {0, 1} and sum(excess) <= 5


def test_plan_reclaims_capacity_lost_to_rounding_up():
    # With one group, every length rounds up to 60, so each piece starts in its own sequence.
    histogram = np.bincount([60, 40] * 500, minlength=101)
    assert sum(pattern.count for pattern in plan_sequences(histogram, groups=1)) == 500


def test_packs_every_token_once_with_high_utilisation(spark, mixed, mixed_rows):
    actual = packed_sequences(spark, mixed).collect()
    expected = [piece for row in mixed_rows for piece in reference_pieces(*row)]
    assert sort_rows(tuple(row)[:5] for row in actual) == sort_rows(expected)
    assert (
        count_sequences(actual, 2048)
        <= 1.01 * sum(row.length for row in actual) / 2048 + 1
    )


def test_packing_matches_plan_with_skewed_piece_lengths(spark):
    lengths_df = spark.range(30_000).select(
        expr("if(id % 3 = 0, id % 17 + 1, 7) AS length")
    )
    packed_df = pack_pieces(add_colliding_columns(lengths_df), capacity=20)
    rows = packed_df.select("length", "sequence_id", "offset").collect()
    histogram = np.bincount([row.length for row in rows], minlength=21)
    assert len(rows) == 30_000
    assert count_sequences(rows, 20) == sum(
        pattern.count for pattern in plan_sequences(histogram)
    )


def test_assembled_sequences_contain_document_token_ids(spark):
    (token_id,) = encode_text(VOCABULARY, " a")
    docs_df = add_colliding_columns(
        documents(spark, [(1, " a" * 3), (2, " a" * 6), (3, None)])
    )
    pieces_df = tokenize_and_split(
        docs_df, resolve_tokenizer_path(VOCABULARY), end_id=0, capacity=4
    )
    actual = assemble_sequences(pack_pieces(pieces_df, capacity=4)).collect()
    assert sorted(
        (r.doc_ids, r.offsets, np.frombuffer(r.ids, "<u4").tolist()) for r in actual
    ) == [
        ([1], [0], [token_id, token_id, token_id, 0]),
        ([2], [0], [token_id, token_id, token_id, 0]),
        ([2, 3], [0, 3], [token_id, token_id, token_id, 0]),
    ]


@pytest.mark.parametrize("length", [None, 0, 5])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="fits no sequence"):
        pack_pieces(make_df(spark, "length bigint", [(length,)]), capacity=4)


def test_empty_input_returns_no_sequences(spark, empty):
    assert packed_sequences(spark, empty).collect() == []
