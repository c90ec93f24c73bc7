import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from brokerpulse.llm.queries import simhash_components
from brokerpulse.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    find_near_duplicate_edges,
)
from tests.llm.support import (
    documents,
    split_lowercase_words,
    generate_text,
    add_colliding_columns,
    write_corpus,
)
from tests.support import (
    make_df,
    sort_rows,
    plan_of,
    collect_sorted,
    settings,
    written_frames,
)


def reference_fingerprint(text):
    words = split_lowercase_words(text)
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = np.uint64(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def find_near_duplicate_pairs(fingerprints):
    pairs = combinations(set(fingerprints), 2)
    return [
        (left, right)
        for left, right in pairs
        if ((left ^ right) % 2**64).bit_count() <= 4
    ]


@pytest.mark.parametrize("radius", range(5))
def test_masks_cover_all_differences_within_hamming_radius(radius):
    bit_positions = np.array(list(combinations(range(64), radius)), np.int64)
    differences = (1 << bit_positions).sum(axis=1)
    assert np.any(
        [differences & mask == 0 for mask in covering_masks(radius)], axis=0
    ).all()


def test_mask_refinement_preserves_coverage_and_reduces_free_bits():
    fixed_mask = 0
    for max_free_bits in (32, 16, 8):
        fixed_mask = min(
            covering_masks(4, fixed_mask), key=lambda mask: (mask % 2**64).bit_count()
        )
        free_bits = [bit for bit in range(64) if not fixed_mask >> bit & 1]
        differences = (1 << np.array(list(combinations(free_bits, 4)))).sum(axis=1)
        assert len(free_bits) <= max_free_bits
        assert np.any(
            [differences & mask == 0 for mask in covering_masks(4, fixed_mask)], axis=0
        ).all()


def test_components_match_all_pairs_comparison(spark, mixed_rows, tmp_path):
    # Each text differs a little more from the first, so the chain's ends connect only transitively.
    words = generate_text("chain", 1200).split()
    chain = [(5000 - step, " ".join(words[4 * step :][:1000])) for step in range(40)]
    rows = [*mixed_rows, *chain]
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    values = [value for _, value in fingerprints]
    components = reference_components(values, find_near_duplicate_pairs(values))

    def get_component_id(value):
        member_ids = {
            doc_id for doc_id, other in fingerprints if other in components[value]
        }
        return min(member_ids - {None}, default=None)

    expected = [
        (doc_id, f"{value:016x}", get_component_id(value))
        for doc_id, value in fingerprints
    ]
    assert collect_sorted(
        simhash_components(spark, write_corpus(tmp_path, rows))
    ) == sort_rows(expected)
    assert any(
        (left ^ right).bit_count() > 4 for left in values for right in components[left]
    )


def test_splitting_oversized_buckets_preserves_components(spark):
    rng = random.Random(3)
    centre = -0x1234_5678_9ABC_DEF0
    values = {
        centre ^ sum(1 << bit for bit in rng.sample(range(40), 5)) for _ in range(300)
    }
    values |= {centre ^ 1 << 60 ^ 1 << 61 ^ rng.getrandbits(9) << 44 for _ in range(90)}
    edges_df = find_near_duplicate_edges(
        make_df(spark, "fingerprint bigint", zip(values)), 4, max_bucket=16
    )
    expected = reference_components(values, find_near_duplicate_pairs(values))
    assert any("refined" in file for file in edges_df.inputFiles())
    assert 10 < len(set(expected.values())) < 300
    assert reference_components(values, edges_df.collect()) == expected


def test_deduplication_keeps_one_row_per_component(spark):
    long_text = generate_text("long", 3000)
    rows = [
        *[(doc_id, generate_text("copy")) for doc_id in range(100, 1100)],
        *((3, long_text), (2, f"{long_text} more"), (4, long_text.upper())),
        *[(5, generate_text("repeated"))] * 2,
        *(
            (6, generate_text("one")),
            (6, generate_text("other")),
            (None, generate_text("nameless")),
        ),
        *((8, None), (9, ""), (None, " ")),
    ]
    docs_df = add_colliding_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted(deduped_df, "doc_id") == [
        (None,),
        (2,),
        (5,),
        (6,),
        (6,),
        (8,),
        (100,),
    ]


def test_empty_input_returns_no_components(spark, empty):
    assert simhash_components(spark, empty).collect() == []


def test_skewed_fingerprint_is_salted_when_broadcast_is_disabled(spark, tmp_path):
    text = generate_text("common", 2_000)
    rows = [
        (0, f"{text} more"),
        *[(doc_id, text) for doc_id in range(1, 30)],
        (30, generate_text(30)),
    ]
    input_dir = write_corpus(tmp_path, rows)
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    ), written_frames() as written_dfs:
        actual = collect_sorted(
            simhash_components(spark, input_dir), "doc_id", "component_id"
        )
        assert "_salt" in plan_of(written_dfs[-1])
    assert actual == [*[(doc_id, 0) for doc_id in range(30)], (30, 30)]
