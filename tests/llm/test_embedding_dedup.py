"""Test embedding deduplication against a brute-force, double-precision comparison."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodgehouse.llm import embedding_dedup
from lodgehouse.llm.embedding_dedup import (
    QuantisedVectors,
    find_near_duplicate_vectors,
    find_similar_pairs,
)
from tests.llm.support import capture_materialized
from tests.support import sort_nulls_first, collect_rows, reference_connected_components


def generate_clustered_vectors(count, dimensions):
    """Generate noisy clusters in which many pairs have a cosine similarity near 0.9."""
    rng = np.random.default_rng(dimensions)
    centres = rng.normal(size=(12, dimensions))[rng.integers(12, size=count)]
    noisy = centres + rng.normal(size=centres.shape) / 3
    return (noisy * rng.uniform(0.1, 50, (count, 1))).astype(np.float32)


def cosine_similarity_matrix(vectors):
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(np.float64), axis=1, keepdims=True
    )
    return unit_vectors @ unit_vectors.T


def table(spark, rows, element_type="float"):
    conflicting_columns = {
        name: F.lit("clash") for name in ("vector", "node", "copies", "kept", "n_links")
    }
    schema = f"vec_id long, embedding array<{element_type}>"
    return spark.createDataFrame(rows, schema).withColumns(conflicting_columns)


@pytest.mark.parametrize("dimensions", [2, 64, 1500])
def test_quantisation_error_is_bounded_and_no_pairs_are_missed(dimensions):
    vectors = generate_clustered_vectors(300, dimensions)
    quantised = QuantisedVectors.of(vectors)
    dequantised = quantised.codes * quantised.scale[:, None]
    bound = np.add.outer(quantised.error, quantised.error) + np.outer(
        quantised.error, quantised.error
    )
    assert (
        np.abs(dequantised @ dequantised.T - cosine_similarity_matrix(vectors)) <= bound
    ).all()
    assert np.array_equal(
        find_similar_pairs(quantised, quantised, 0.9),
        np.nonzero(cosine_similarity_matrix(vectors) >= 0.9),
    )


def test_edge_counts_and_components_match_brute_force(spark):
    vectors = generate_clustered_vectors(400, 32)
    vectors[::3] = vectors[1]
    adjacency = cosine_similarity_matrix(vectors) >= 0.9
    roots = reference_connected_components(np.argwhere(adjacency).tolist())
    embeddings_df = table(spark, list(enumerate(vectors.tolist())))
    result_df = find_near_duplicate_vectors(
        embeddings_df, block_values=1200, tile_vectors=16
    )
    assert collect_rows(result_df) == [
        (k, adjacency[k].sum() - 1, roots[k], roots[k] == k) for k in range(400)
    ]


def test_only_candidate_vectors_are_shuffled_in_full_precision(spark, monkeypatch):
    materialized = capture_materialized(embedding_dedup, monkeypatch)
    vectors = np.random.default_rng(0).normal(size=(600, 48))
    vectors[590:] = vectors[:10] + vectors[590:] / 10
    rows = [*enumerate(vectors.tolist()), (600, [2.0]), (601, [5.0]), (602, [-1.0])]
    result_df = find_near_duplicate_vectors(
        table(spark, rows), block_values=5000, tile_vectors=32
    )
    expected = [*((k, k) for k in range(10)), *((590 + k, k) for k in range(10))]
    expected += [(600, 600), (601, 600)]
    assert (
        collect_rows(result_df.filter("n_links > 0"), "vec_id", "component_id")
        == expected
    )
    assert materialized["suspects"].count() == len(expected)


def test_edge_case_vectors_and_threshold_boundary(spark):
    def make_unit_vector(cosine):
        return [cosine, math.sqrt(1 - cosine**2)]

    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        (1, [1e300, 0.0]),
        (2, make_unit_vector(0.9 + 1e-12)),
        (3, [0.9 - 1e-12, -make_unit_vector(0.9 - 1e-12)[1]]),
    ]
    rows += [
        (4, [3.0, 1.0, 0.0]),
        (5, [3.0, 0.0, 1.0]),
        (5, [3.0, 0.0, 1.0]),
        (None, [1.0, 0.0]),
    ]
    result_df = find_near_duplicate_vectors(
        table(spark, [*rows, *enumerate(invalid_vectors, 10)], "double")
    )
    expected = [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
        (None, 0, None, True),
    ]
    expected += [(4, 2, 4, True), (5, 2, 4, False), (5, 2, 4, False)]
    assert collect_rows(result_df) == sort_nulls_first(
        [*expected, *((k, 0, k, True) for k in range(10, 22))]
    )
    assert find_near_duplicate_vectors(table(spark, [])).collect() == []
