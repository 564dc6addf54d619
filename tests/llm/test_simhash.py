"""Test SimHash clustering and BK-trees against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from rookledger.llm.bk_trees import build_forest, search_forest
from rookledger.llm.jobs import near_duplicates
from rookledger.llm.simhash import (
    build_blocking_masks,
    drop_near_duplicates,
    find_hamming_edges,
    find_near_duplicate_groups,
    with_fingerprints,
)
from rookledger.llm.xxh64 import xxh64
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    prose,
    read_sample_texts,
    with_conflicting_columns,
)
from tests.support import in_order, get_physical_plan, settings, collect_sorted_rows


def fingerprint(text):
    words = (text or "").encode().lower().split()
    starts = range(max(1, len(words) - 3) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[start : start + 4]), 42)
        for start in starts
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


def find_near_duplicate_pairs(fingerprints):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= 4
    ]


def reference_clusters(rows):
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    fingerprints = [value for _, value in doc_fingerprints]
    components = connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    for doc_id, value in doc_fingerprints:
        member_ids = (
            other_id
            for other_id, x in doc_fingerprints
            if x in components[value] and other_id is not None
        )
        yield doc_id, value, min(member_ids, default=None)


def make_clustered_fingerprints(count):
    """Generate signed fingerprints: a third in one dense cluster, the rest in chains of 3-5 bit flips."""
    rng, fingerprints = random.Random(9), set()
    while len(fingerprints) < count // 3:
        fingerprints.add(sum(1 << bit for bit in rng.sample(range(0, 60, 3), 5)))
    while len(fingerprints) < count:
        value = rng.getrandbits(64)
        for _ in range(8):
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.choice([3, 4, 4, 5]))
            )
            fingerprints.add(value)
    return np.array(sorted(fingerprints), np.uint64).view(np.int64)


@pytest.mark.parametrize("seed", [0, 42, 2**64 - 1])
def test_xxh64_matches_reference_for_all_byte_ranges(seed):
    data = random.Random(8).randbytes(300)
    starts, ends = np.triu_indices(len(data) + 1)
    expected = [
        xxhash.xxh64_intdigest(data[start:end], seed)
        for start, end in zip(starts, ends)
    ]
    assert xxh64(np.frombuffer(data, np.uint8), starts, ends, seed).tolist() == expected


def test_chunking_long_text_preserves_fingerprint(spark):
    gap = " " * 600_000
    texts = [
        prose(1, 200_000, "de"),
        gap.join("abcdef"),
        gap.join("AB"),
        "x" * 2**20 + " y",
        gap,
    ]
    fingerprints_df = with_fingerprints(documents(spark, list(enumerate(texts))))
    actual = [
        value % 2**64
        for _, value in collect_sorted_rows(fingerprints_df, "doc_id", "fingerprint")
    ]
    assert actual == [fingerprint(text) for text in texts]


def test_bk_tree_search_matches_brute_force_within_each_cell():
    fingerprints = make_clustered_fingerprints(1_500)
    cells = np.arange(len(fingerprints)) % 2
    forest = build_forest(cells, fingerprints)
    actual = [
        pair
        for probes, nodes in search_forest(forest, cells, fingerprints, 4)
        for pair in zip(fingerprints[probes], forest.fingerprints[nodes])
    ]
    hamming_distances = np.bitwise_count(
        (fingerprints[:, None] ^ fingerprints).view(np.uint64)
    )
    a, b = np.nonzero((hamming_distances <= 4) & (cells[:, None] == cells))
    assert sorted(actual) == sorted(zip(fingerprints[a], fingerprints[b]))


@pytest.mark.parametrize("total", [0, 10**7, 10**10, 10**13])
def test_near_duplicates_share_a_blocking_key_at_any_corpus_size(total):
    masks = build_blocking_masks(total, 4)
    rng = random.Random(10)
    assert len(masks) <= 128 and total / 2 ** min(map(int.bit_count, masks)) < 300
    for _ in range(2_000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & flipped_bits for mask in masks)


@pytest.mark.parametrize("max_broadcast_nodes", [0, 10**6])
def test_splitting_shards_preserves_connected_components(spark, max_broadcast_nodes):
    fingerprints = make_clustered_fingerprints(900).tolist()
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        edges_df = find_hamming_edges(fingerprints_df, 4, 64, max_broadcast_nodes)
        assert ("Broadcast" in get_physical_plan(edges_df)) == bool(max_broadcast_nodes)
        assert connected_components(
            fingerprints, edges_df.collect()
        ) == connected_components(fingerprints, find_near_duplicate_pairs(fingerprints))


def test_handles_near_duplicates_edge_case_rows_and_conflicting_columns(spark):
    original = prose(1, 1_500)
    rows = [(n, f"{original} note {n}") for n in range(10, 40)]
    rows += [
        (1, "One two"),
        (2, "one\tTWO"),
        (3, "É"),
        (4, "é"),
        (5, "a b c d e"),
        *edge_case_rows(),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    groups = [
        (doc_id, x % 2**64, group_id)
        for doc_id, x, group_id in collect_sorted_rows(find_near_duplicate_groups(docs))
    ]
    assert in_order(groups) == in_order(reference_clusters(rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected_ids = None, -1, 1, 3, 4, 5, 10, 900, 903, 904, 905, 906
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (doc_id,) for doc_id in expected_ids
    ]


def test_deduplication_shuffles_texts_once(spark):
    docs = documents(spark, [(n, prose(n % 3, 40)) for n in range(6)])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        deduplicated_df = drop_near_duplicates(docs)
        exchanges = [
            line
            for line in get_physical_plan(deduplicated_df).splitlines()
            if "hashpartitioning(" in line
        ]
        identity_exchanges = [
            line for line in exchanges if "identity" in line or "text" in line
        ]
        assert (
            len(identity_exchanges) == 2
        ), "one of the texts, and one of the identities that stay"
        assert collect_sorted_rows(deduplicated_df, "doc_id") == [(0,), (1,), (2,)]


def test_empty_corpus_returns_no_rows(spark):
    docs = documents(spark, [])
    assert (
        find_near_duplicate_groups(docs).collect()
        == drop_near_duplicates(docs).collect()
        == []
    )


def test_job_matches_reference_on_sample_data(spark, sample_dir):
    expected = [
        (doc_id, f"{x:016x}", group_id)
        for doc_id, x, group_id in reference_clusters(read_sample_texts(sample_dir))
    ]
    assert collect_sorted_rows(near_duplicates(spark, sample_dir)) == sorted(expected)
