"""Find near-duplicate vectors by exact cosine similarity, prefiltered with tiled int8 dot products.

A unit vector ``u`` is stored as ``scale * codes + residual``, with int8 codes and a known
``error = |residual|``. By the Cauchy-Schwarz inequality, the dot product of two quantised vectors
is within ``e1 + e2 + e1 * e2`` of their cosine similarity. This bound decides nearly every pair;
only those that could fall on either side of the threshold are recomputed in double precision.

Distinct vectors are hash-partitioned into blocks, and each block is quantised once. Every block
pair is compared in quantised form to find candidates. Only those candidates are then shuffled to
the block pair in full precision for verification.

The search is exhaustive, so prefiltering time is quadratic in the number of distinct vectors.
Memory stays bounded: a task holds two blocks and returns at most one row per vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, fields
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgehouse.llm.arrays import unpack_lists
from lodgehouse.llm.links import UnionFind, with_component_id
from lodgehouse.llm.parcels import CheckpointStore
from lodgehouse.operators.joins import lookup
from lodgehouse.scratch import materialize

# Number of vector elements per block, and number of vectors along each side of a tile.
BLOCK_VALUES = 4_000_000
TILE_VECTORS = 512

# Added to every quantisation error to cover floating-point rounding when computing the bounds.
_ROUNDING_TOLERANCE = 1e-5
_MAX_BATCH_PAIRS = 4096

# With more block pairs than this, a task processes several sequentially.
_MAX_TASKS = 50_000

_BLOCK_PAIR_KEY = ["low", "high", "dimensions"]


@dataclass(frozen=True)
class Int8Vectors:
    """Int8-quantised vectors of equal dimension."""

    codes: np.ndarray
    scale: np.ndarray
    error: np.ndarray

    def tiles(self, start: int, stop: int, size: int) -> Iterator[tuple[int, Self]]:
        """Yield ``(offset, tile)`` over ``[start, stop)``, with up to ``size`` vectors per tile."""
        for offset in range(start, stop, size):
            span = slice(offset, min(offset + size, stop))
            yield offset, type(self)(
                *(getattr(self, field.name)[span] for field in fields(self))
            )

    def tile_pairs(
        self, split_idx: int, size: int
    ) -> Iterator[tuple[int, Self, int, Self]]:
        """Pair each tile before ``split_idx`` with each after it, or pair all tiles if it is 0."""
        count = len(self.codes)
        for left_offset, left in self.tiles(0, split_idx or count, size):
            for right_offset, right in self.tiles(
                split_idx or left_offset, count, size
            ):
                yield left_offset, left, right_offset, right


@dataclass(frozen=True)
class QuantisedVectors(Int8Vectors):
    """Vectors of equal dimension, held in both int8 and full precision."""

    exact: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> QuantisedVectors:
        """Quantise finite, non-zero vectors."""
        # Scaling by a power of two is exact, and prevents overflow or underflow when squaring.
        _, exponent = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
        exact = np.ldexp(vectors.astype(np.float64), -exponent)
        unit = exact / np.linalg.norm(exact, axis=1, keepdims=True)
        scale = np.abs(unit).max(axis=1) / 127
        codes = np.rint(unit / scale[:, None]).astype(np.int8)
        unit -= codes * scale[:, None]
        return cls(
            codes, scale, np.linalg.norm(unit, axis=1) + _ROUNDING_TOLERANCE, exact
        )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    block_values: int = BLOCK_VALUES,
    tile_vectors: int = TILE_VECTORS,
) -> DataFrame:
    """Link and cluster rows whose ``embedding`` cosine similarity is at least ``threshold``.

    For each input row, returns ``vec_id``, ``n_links`` (the number of other rows linked directly),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether that is its
    own id). Identical vectors are always linked.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked.
    Rows with a null id are also never linked, and are kept. Vectors of different dimensions are not
    linked. Duplicate rows are linked to each other and all get the same result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    vector_hash = F.struct(
        F.xxhash64("embedding"), F.xxhash64(F.size("embedding"), "embedding")
    )
    hashed_df = embeddings.select(
        F.col("vec_id").cast("long"),
        "embedding",
        F.when(is_valid, vector_hash).alias("vector"),
    )
    distinct_df = (
        hashed_df.filter("vector IS NOT NULL")
        .groupBy("vector")
        .agg(
            F.min("vec_id").alias("node"),
            F.count("*").alias("copies"),
            F.first("embedding").alias("embedding"),
        )
    )
    vectors_df = materialize(distinct_df, "vectors")
    links_df = materialize(
        _compare_blocks(vectors_df, threshold, block_values, tile_vectors), "links"
    )

    degrees_df = links_df.groupBy("vector").agg(F.sum("links").alias("links"))
    components_df = with_component_id(vectors_df.drop("embedding"), links_df)
    joined_df = lookup(
        hashed_df.drop("embedding"),
        lookup(components_df, degrees_df, ["vector"]),
        ["vector"],
    )
    return joined_df.selectExpr(
        "vec_id",
        "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
    ).withColumn("kept", F.expr("vec_id <=> component_id"))


def find_similar_pairs(
    left: QuantisedVectors, right: QuantisedVectors, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``left`` and ``right`` indices of pairs with cosine similarity >= ``threshold``."""
    products, cutoffs = _compute_tile_products(left, right, threshold)
    candidates = np.flatnonzero(products.max(axis=1) >= cutoffs)
    candidate_idx, right_idx = np.nonzero(
        products[candidates] >= cutoffs[candidates, None]
    )
    left_idx = candidates[candidate_idx]

    margin = products[left_idx, right_idx] * left.scale[left_idx] - threshold
    error_bound = _quantisation_error_bound(
        left.error[left_idx], right.error[right_idx]
    )
    is_match = margin >= error_bound
    borderline_idx = np.flatnonzero(np.abs(margin) <= error_bound)
    for start in range(0, len(borderline_idx), _MAX_BATCH_PAIRS):
        batch = borderline_idx[start : start + _MAX_BATCH_PAIRS]
        a = left.exact[left_idx[batch]]
        b = right.exact[right_idx[batch]]
        is_match[batch] = (
            np.vecdot(a, b) / np.sqrt(np.vecdot(a, a) * np.vecdot(b, b)) >= threshold
        )
    return left_idx[is_match], right_idx[is_match]


def _compute_tile_products(
    left: Int8Vectors, right: Int8Vectors, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return quantised dot products and per-row candidate cutoffs, in units of ``left.scale``."""
    # BLAS has no int8 routine, but float32 sums these integers exactly below 2 ** 24.
    dtype = np.float32 if left.codes.shape[1] * 127**2 < 2**24 else np.float64
    products = left.codes.astype(dtype) @ right.codes.astype(dtype).T
    products *= right.scale.astype(dtype)
    cutoffs = (
        threshold - _quantisation_error_bound(left.error, right.error.max())
    ) / left.scale
    return products, cutoffs.astype(dtype)


def _quantisation_error_bound(error: np.ndarray, other: np.ndarray) -> np.ndarray:
    return error + other + error * other


def _compare_blocks(
    vectors_df: DataFrame, threshold: float, block_values: int, tile_vectors: int
) -> DataFrame:
    """Return each linked vector's ``links`` count and a connected ``other`` node per block pair."""
    total_values = vectors_df.agg(F.sum(F.size("embedding"))).first()[0] or 0
    min_blocks = (
        math.isqrt(2 * vectors_df.sparkSession.sparkContext.defaultParallelism) + 1
    )
    num_blocks = max(math.ceil(total_values / block_values), min_blocks)
    num_partitions = min(num_blocks * (num_blocks + 1), _MAX_TASKS)
    # A hash collision on ``mark`` fetches extra vectors: a small cost with no effect on the result.
    blocked_df = vectors_df.selectExpr(
        "*",
        "xxhash64(vector) AS mark",
        f"pmod(xxhash64(vector), {num_blocks}) AS block",
        "bigint(size(embedding)) AS dimensions",
    )

    def find_candidates(rows: pa.Table) -> pa.Table:
        return _find_block_candidates(rows, threshold, tile_vectors)

    def verify_candidates(rows: pa.Table) -> pa.Table:
        return _verify_block_candidates(rows, threshold, tile_vectors)

    block_pairs = (
        _build_block_pairs(blocked_df, num_blocks)
        .repartition(num_partitions, "low", "high")
        .groupBy(*_BLOCK_PAIR_KEY)
    )
    candidates_df = block_pairs.applyInArrow(
        find_candidates, "low long, high long, dimensions long, mark long"
    )
    candidate_vectors_df = lookup(
        materialize(candidates_df, "suspects"),
        blocked_df,
        ["mark", "dimensions"],
        "inner",
    )
    schema = vectors_df.selectExpr(
        "vector", "node", "node AS other", "node AS links"
    ).schema
    return (
        candidate_vectors_df.repartition(num_partitions, *_BLOCK_PAIR_KEY)
        .groupBy(*_BLOCK_PAIR_KEY)
        .applyInArrow(verify_candidates, schema)
    )


def _record_dtype(dimensions: int) -> np.dtype:
    """Return the binary layout of a quantised vector in a serialised block."""
    layout = [
        ("mark", "<i8"),
        ("scale", "<f4"),
        ("error", "<f4"),
        ("codes", "i1", (dimensions,)),
    ]
    return np.dtype(layout)


def _build_block_pairs(blocked_df: DataFrame, num_blocks: int) -> DataFrame:
    """Quantise each block into one ``records`` row, replicated per ``(low, high)`` block pair."""

    def quantise_block(key: tuple, rows: pa.Table) -> pa.Table:
        block, dimensions = (scalar.as_py() for scalar in key)
        quantised = QuantisedVectors.of(_to_embedding_matrix(rows))
        records = np.empty(len(rows), _record_dtype(dimensions))
        records["mark"] = rows["mark"].to_numpy()
        for field in fields(Int8Vectors):
            records[field.name] = getattr(quantised, field.name)
        row = {"block": block, "dimensions": dimensions, "records": records.tobytes()}
        return pa.Table.from_pylist([row])

    grouped = blocked_df.drop("vector", "node", "copies").groupBy("block", "dimensions")
    quantised_df = grouped.applyInArrow(
        quantise_block, "block long, dimensions long, records binary"
    )
    partner_blocks = F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    pairs_df = (
        CheckpointStore("coded-blocks")
        .store(quantised_df)
        .withColumn("partner", partner_blocks)
    )
    return pairs_df.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )


def _find_block_candidates(
    rows: pa.Table, threshold: float, tile_vectors: int
) -> pa.Table:
    """Return the hash (``mark``) of each candidate across two quantised blocks, or within one."""
    dtype = _record_dtype(rows["dimensions"][0].as_py())
    blocks = [np.frombuffer(block.as_buffer(), dtype) for block in rows["records"]]
    records = np.concatenate(blocks)
    quantised = Int8Vectors(
        *(np.ascontiguousarray(records[field.name]) for field in fields(Int8Vectors))
    )
    split_idx = 0 if rows["low"][0] == rows["high"][0] else len(blocks[0])

    is_candidate = np.zeros(len(records), bool)
    for left_offset, left, right_offset, right in quantised.tile_pairs(
        split_idx, tile_vectors
    ):
        products, cutoffs = _compute_tile_products(left, right, threshold)
        if left_offset == right_offset:
            np.fill_diagonal(products, -np.inf)
        left_idx = np.flatnonzero(products.max(axis=1) >= cutoffs)
        right_idx = np.flatnonzero(
            (products[left_idx] >= cutoffs[left_idx, None]).any(axis=0)
        )
        is_candidate[left_offset + left_idx] = is_candidate[
            right_offset + right_idx
        ] = True
    candidate_hashes = np.unique(records["mark"][is_candidate])
    key_columns = {
        name: pa.repeat(rows[name][0], len(candidate_hashes))
        for name in _BLOCK_PAIR_KEY
    }
    return pa.table(key_columns | {"mark": candidate_hashes})


def _verify_block_candidates(
    rows: pa.Table, threshold: float, tile_vectors: int
) -> pa.Table:
    """Compute the exact links between candidates across two blocks, or within one."""
    rows = rows.sort_by("block")
    is_same_block = rows["low"][0] == rows["high"][0]
    split_idx = (
        0 if is_same_block else pc.sum(pc.equal(rows["block"], rows["low"])).as_py()
    )

    copy_counts = rows["copies"].to_numpy()
    link_counts = np.zeros(len(rows), np.int64)
    components = UnionFind(len(rows))
    for left_offset, left, right_offset, right in QuantisedVectors.of(
        _to_embedding_matrix(rows)
    ).tile_pairs(split_idx, tile_vectors):
        left_idx, right_idx = find_similar_pairs(left, right, threshold)
        left_idx = left_idx + left_offset
        right_idx = right_idx + right_offset
        left_idx, right_idx = (
            left_idx[left_idx < right_idx],
            right_idx[left_idx < right_idx],
        )
        np.add.at(link_counts, left_idx, copy_counts[right_idx])
        np.add.at(link_counts, right_idx, copy_counts[left_idx])
        components.link(left_idx, right_idx)
    min_node_ids = components.smallest(rows["node"].to_numpy())
    columns = {
        "vector": rows["vector"],
        "node": rows["node"],
        "other": min_node_ids,
        "links": link_counts,
    }
    return pa.table(columns).filter(link_counts > 0)


def _to_embedding_matrix(rows: pa.Table) -> np.ndarray:
    return unpack_lists(rows["embedding"])[0].reshape(len(rows), -1)
