"""Test SimHash fingerprints and connected components against a brute-force all-pairs comparison."""

import itertools
import random

import numpy as np
import pytest
import xxhash

from grantbook.llm import queries, simhash
from grantbook.sources.scratch import TemporaryTables
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, read_table_rows
from tests.support import assert_same_rows, frame
from tests.work import recorded


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 4] for i in range(max(1, len(words) - 3))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def cluster_brute_force(rows):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    pairs = itertools.combinations(fingerprints, 2)
    edges = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    components = reference_components(fingerprints, edges)
    return [
        (doc_id, f"{value:016x}", min(components[doc_id]))
        for doc_id, value in fingerprints.items()
    ]


def test_simhash_groups_match_brute_force(spark, corpus_dir):
    expected = cluster_brute_force(
        read_table_rows(corpus_dir, "documents", "doc_id", "text")
    )
    assert_same_rows(queries.simhash_groups(spark, corpus_dir), expected)


def test_fingerprint_matches_reference_on_edge_cases():
    for text in [
        *EDGE_CASE_TEXTS[1:],
        "a b c d e",
        "A b\tC",
        "a " * 70_000 + "b c d e f",
    ]:
        assert simhash.fingerprint(text.encode()) % 2**64 == reference_simhash(text)


def test_masks_cover_every_four_bit_difference():
    bits = np.uint64(1) << np.array(
        list(itertools.combinations(range(64), 4)), np.uint64
    )
    is_covered = np.zeros(len(bits), bool)
    for mask in simhash.covering_masks(0, 4):
        is_covered |= bits.sum(axis=1) & mask == 0
    assert is_covered.all()


@pytest.mark.parametrize("n_free", [5, 6, 9, 17])
def test_refined_masks_extend_parent_mask_and_preserve_coverage(n_free):
    free_bits = random.Random(n_free).sample(range(64), n_free)
    parent_mask = 2**64 - 1 - sum(1 << bit for bit in free_bits)
    masks = simhash.covering_masks(parent_mask, 4).tolist()
    assert all(mask & parent_mask == parent_mask != mask for mask in masks)
    for differing_bits in itertools.combinations(free_bits, 4):
        assert any(not mask & sum(1 << bit for bit in differing_bits) for mask in masks)


@pytest.mark.parametrize("capacity", [16, 256])
def test_skewed_buckets_preserve_connected_components(spark, as_on_a_cluster, capacity):
    rng = random.Random(3)
    base_fingerprint = rng.getrandbits(63)
    variable_bits = rng.sample(range(63), 30)
    fingerprints = {
        base_fingerprint ^ sum(1 << bit for bit in rng.sample(variable_bits, 6))
        for _ in range(150)
    }
    fingerprints_df = frame(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    with TemporaryTables(spark) as temp_tables:
        spanning_edges = simhash.find_spanning_edges(
            fingerprints_df, 4, capacity, temp_tables
        ).collect()
    all_edges = [
        (a, b)
        for a, b in itertools.combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= 4
    ]
    expected = reference_components(fingerprints, all_edges)
    assert 10 < len(set(map(frozenset, expected.values()))) < 140
    assert reference_components(fingerprints, spanning_edges) == expected


def test_handles_null_ids_duplicate_rows_and_empty_texts(spark):
    text_a = prose(1, 50)
    text_b = prose(2, 50)
    text_c = prose(3, 50)
    rows = [
        (4, text_a),
        (4, text_a),
        (9, text_a.upper()),
        (None, text_a),
        (None, text_b),
        (4, text_c),
    ]
    docs_df = documents(spark, [*rows, (7, None), (6, ""), (8, " \n")])
    assert_same_rows(
        simhash.near_duplicate_groups(docs_df).drop("fingerprint"),
        [
            (4, 4),
            (4, 4),
            (9, 4),
            (None, 4),
            (None, None),
            (4, 4),
            (7, 6),
            (6, 6),
            (8, 6),
        ],
    )
    expected = [(4, text_a), (None, text_b), (4, text_c), (6, "")]
    assert_same_rows(simhash.drop_near_duplicates(docs_df), expected)


def test_deduplication_does_not_broadcast_buckets_or_retained_rows(spark):
    docs_df = documents(
        spark, [(doc_id, prose(doc_id % 20, 30)) for doc_id in range(30)]
    )
    with recorded(spark) as metrics:
        assert simhash.drop_near_duplicates(docs_df).count() == 20
    assert "mask" not in metrics.below("BroadcastExchange")
    assert "leader" not in metrics.below("BroadcastExchange")


def test_grouping_does_not_broadcast_buckets_or_representatives(spark):
    docs_df = documents(
        spark, [(doc_id, prose(doc_id % 20, 30)) for doc_id in range(30)]
    )
    with recorded(spark) as metrics:
        groups_df = simhash.near_duplicate_groups(docs_df).drop("fingerprint")
        assert_same_rows(groups_df, [(doc_id, doc_id % 20) for doc_id in range(30)])
    assert "mask" not in metrics.below("BroadcastExchange")
    assert "leader" not in metrics.below("BroadcastHashJoin")
