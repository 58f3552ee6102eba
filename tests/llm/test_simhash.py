"""Test SimHash fingerprints, BK-trees and near-duplicate groups against brute force."""

from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from lodgehouse.llm import bk_trees
from lodgehouse.llm.links import UnionFind
from lodgehouse.llm.simhash import (
    TREE_SIZE,
    drop_near_duplicates,
    fingerprints,
    key_masks,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
)
from tests.support import sort_nulls_first, collect_rows, reference_connected_components


def simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def generate_near_duplicates():
    """Generate rows with many exact duplicates and chains of successive one-word edits."""
    texts = [generate_text(9, 80)] * 60
    for seed in range(4):
        words = generate_text(seed, 300).split()
        for step in range(40):
            words[step * 7] = f"edit{step}"
            texts.append(" ".join(words))
    return [(i * 101 % 997, text) for i, text in enumerate([*texts, *EDGE_CASE_TEXTS])]


def test_fingerprints_match_reference_on_edge_cases(spark):
    actual = collect_rows(
        fingerprints(make_documents(spark, EDGE_CASE_ROWS)), "doc_id", "fingerprint"
    )
    unsigned = sort_nulls_first(
        (doc_id, fingerprint % 2**64) for doc_id, fingerprint in actual
    )
    assert unsigned == sort_nulls_first(
        (doc_id, simhash(text)) for doc_id, text in EDGE_CASE_ROWS
    )


@pytest.mark.parametrize("radius", [0, 3, 12, 64])
def test_bk_forest_radius_search_matches_brute_force(radius, monkeypatch):
    monkeypatch.setattr(bk_trees, "_VISITS_AT_ONCE", 500)
    rng = np.random.default_rng(0)
    noise = np.bitwise_and.reduce(rng.integers(2**64, size=(5, 600), dtype=np.uint64))
    hashes = rng.integers(2**64, size=10, dtype=np.uint64).repeat(60) ^ noise
    hashes[1] = ~hashes[0]
    keys = rng.integers(3, size=600)
    forest, order = bk_trees.BKForest.build(keys[keys > 0], hashes[keys > 0])
    source_indices = np.flatnonzero(keys > 0)[order]
    actual = [
        pair
        for a, b in forest.search(keys, hashes, radius)
        for pair in zip(a, source_indices[b])
    ]
    within_radius = np.bitwise_count(hashes[:, None] ^ hashes) <= radius
    assert sorted(actual) == list(
        zip(*np.nonzero(within_radius & (keys[:, None] == keys) & (keys > 0)))
    )


def test_union_find_matches_reference_connected_components():
    edges = np.random.default_rng(0).integers(500, size=(2, 400))
    union_find = UnionFind(500)
    for batch in np.array_split(edges, 3, axis=1):
        union_find.link(*batch)
    roots = reference_connected_components(zip(*edges.tolist(), strict=True))
    assert union_find.smallest(np.arange(500)).tolist() == [
        roots.get(n, n) for n in range(500)
    ]


@pytest.mark.parametrize("n_nodes", [0, 10**6, 10**9, 10**11])
@pytest.mark.parametrize("radius", [0, 1, 3])
def test_key_masks_have_full_recall_and_bound_tree_size(n_nodes, radius):
    masks = key_masks(n_nodes, radius)
    differences = map(sum, combinations([1 << bit for bit in range(64)], radius))
    assert all(
        any(difference & mask == 0 for mask in masks) for difference in differences
    )
    assert all(n_nodes / 2 ** (mask % 2**64).bit_count() <= TREE_SIZE for mask in masks)
    assert len(masks) <= 20


@pytest.mark.parametrize(
    ("shard_size", "broadcast", "planned_for"),
    [(50_000, "10m", 200), (6, "-1", 200), (50_000, "-1", 10**11)],
)
def test_near_duplicate_groups_match_brute_force(
    spark, settings, monkeypatch, shard_size, broadcast, planned_for
):
    monkeypatch.setattr(
        "lodgehouse.llm.simhash.key_masks", lambda _, r: key_masks(planned_for, r)
    )
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast})
    hashes = {doc_id: simhash(text) for doc_id, text in generate_near_duplicates()}
    edges = [
        (a, b)
        for a, b in combinations(hashes, 2)
        if (hashes[a] ^ hashes[b]).bit_count() <= 3
    ]
    roots = reference_connected_components(edges)
    assert any(
        (hashes[doc_id] ^ hashes[root]).bit_count() > 3
        for doc_id, root in roots.items()
    )
    groups_df = find_near_duplicate_groups(
        make_documents(spark, generate_near_duplicates()), shard_size=shard_size
    )
    assert collect_rows(groups_df, "doc_id", "component_id") == sorted(
        (k, roots.get(k, k)) for k in hashes
    )


def test_keeps_one_row_per_duplicate_group(spark):
    docs_df = make_documents(spark, EDGE_CASE_ROWS)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    duplicates = {
        (1001, ""),
        (1002, " "),
        (1003, "\n"),
        (None, None),
        (1005, "Two Words"),
    }
    assert collect_rows(deduped_df, "doc_id", "text") == sort_nulls_first(
        set(EDGE_CASE_ROWS) - duplicates
    )
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []
