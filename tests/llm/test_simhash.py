import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from spokewise.llm.bit_planes import find_cluster_roots
from spokewise.llm.queries import simhash_groups
from spokewise.llm.simhash import (
    drop_near_duplicates,
    assign_near_duplicate_groups,
    find_spanning_edges,
    table_masks,
)
from tests.compare import sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges):
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def near_pairs(fingerprints: dict, radius):
    pairs = combinations(fingerprints, 2)
    return [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]


def random_walk_fingerprints(seed, n):
    """Generate fingerprints by repeatedly flipping a few bits of a random earlier one."""
    rng = random.Random(seed)
    values = [rng.getrandbits(64) for _ in range(4)]
    while len(values) < n:
        flipped_bits = rng.sample(range(64), rng.randint(0, 6))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    return values


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 6, 9])
def test_bit_sliced_clustering_matches_pairwise_hamming_distance(radius):
    values = random_walk_fingerprints(radius, 300)
    sizes = [1, 70, 2, 64, 163]
    ends = np.repeat(np.cumsum(sizes), sizes)
    edges = [
        (a, b)
        for a, b in near_pairs(dict(enumerate(values)), radius)
        if ends[a] == ends[b]
    ]
    roots = find_cluster_roots(np.array(values, np.uint64), ends, radius)
    assert dict(enumerate(roots)) == reference_components(range(300), edges)


@pytest.mark.parametrize("size, tables", [(0, 4), (10**8, 10), (10**11, 20)])
def test_fingerprints_three_bits_apart_collide_in_at_least_one_table(size, tables):
    masks = table_masks(3, size)
    assert len(masks) == tables
    flips = (sum(1 << bit for bit in bits) for bits in combinations(range(64), 3))
    assert all(any(flip & mask == 0 for mask in masks) for flip in flips)


@pytest.mark.parametrize("tile_rows", [5, 10_000])
def test_tiling_preserves_connected_components(spark, tile_rows):
    signed = {
        value - (value >> 63 << 64): value for value in random_walk_fingerprints(1, 400)
    }
    df = spark.createDataFrame([(value,) for value in signed], "fingerprint long")
    edges = sorted_rows(find_spanning_edges(df, 3, tile_rows))
    assert reference_components(signed, edges) == reference_components(
        signed, near_pairs(signed, 3)
    )


def test_sample_matches_brute_force(spark, sample_dir, sample):
    fingerprints = {
        doc_id: reference_simhash(row["text"]) for doc_id, row in sample.items()
    }
    labels = reference_components(fingerprints, near_pairs(fingerprints, 3))
    expected = [
        (doc_id, f"{value:016x}", labels[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert sorted_rows(simhash_groups(spark, sample_dir)) == sorted(expected)


def test_handles_edge_case_rows(odd_docs, no_docs):
    groups = assign_near_duplicate_groups(odd_docs).collect()
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups]
    fingerprints = [
        (doc_id, reference_simhash(text)) for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    expected = [
        (doc_id, value, doc_id if value else 1) for doc_id, value in fingerprints
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    distinct = sorted({value for _, value in fingerprints})
    assert (
        sorted(reference_simhash(row.text) for row in deduped_df.collect()) == distinct
    )
    assert assign_near_duplicate_groups(no_docs).count() == 0
