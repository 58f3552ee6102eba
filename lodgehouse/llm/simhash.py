"""Near-duplicate document detection using SimHash fingerprints and BK-trees.

Documents with identical fingerprints collapse into one node, so exact duplicates add no search
cost. Fingerprints within Hamming distance ``r`` differ in at most ``r`` bit bands, so building one
BK-tree per combination of matching bands and their value finds every pair. Larger corpora use more
bands, which lengthens the keys and keeps the trees small (Manku et al., 2007).

Trees are hash-partitioned into cells, and oversized cells are split into shards of bounded size.
Each shard's trees are searched against all shards in the same cell.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lodgehouse.llm.arrays import (
    RankBitmap,
    lengths_to_offsets,
    concat_ranges,
    to_list_array,
)
from lodgehouse.llm.bk_trees import BKForest
from lodgehouse.llm.corpus import map_text_batches, row_key, sanitised_text
from lodgehouse.llm.links import UnionFind, with_component_id
from lodgehouse.llm.words import tokenize_whitespace
from lodgehouse.operators.joins import fits_broadcast, lookup
from lodgehouse.scratch import materialize
from lodgehouse.session import shuffle_partitions

SHINGLE_SEED = 42
SHARD_SIZE = 50_000

# Bands are added while the average tree size exceeds TREE_SIZE, as long as each fingerprint stays
# in at most MAX_TREES_PER_NODE trees. Neither limit affects the results.
TREE_SIZE = 256
MAX_TREES_PER_NODE = 64

# Fingerprints whose documents all have null ids get a node id in the top quarter of positive longs.
_NULL_ID_NODE_BASE = 3 << 61

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
_TREE_COLUMNS = ("tree_keys", "fingerprints", "edges", "keys", "nodes")


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the 64-bit ``fingerprint`` of each row.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64
    of more than half of the space-joined shingles. A text shorter than ``shingle_words`` forms a
    single shingle, and a null or blank text has the fingerprint 0.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> list:
        simhashes = _simhash(batch["text"], shingle_words)
        return [batch["doc_id"], batch["text_hash"], simhashes]

    schema = "doc_id long, text_hash long, fingerprint long"
    return map_text_batches(
        documents.select(*row_key(), sanitised_text()), fingerprint_batch, schema
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return ``fingerprints`` plus ``component_id``, the minimum id in the connected component.

    Fingerprints are connected if their Hamming distance is at most ``radius``. Rows that share an
    id are in one component if it is the minimum id for both fingerprints. Rows with a null id are
    matched like any others, and a component with only null ids gets an id above 6.9e18.
    """
    if not 0 <= radius < 64:
        raise ValueError("the radius must lie between 0 and 63 bits")
    fingerprints_df = materialize(
        fingerprints(documents, shingle_words), "fingerprints"
    )
    fallback_id = (
        F.shiftrightunsigned(F.xxhash64("fingerprint"), 3) + _NULL_ID_NODE_BASE
    )
    node_ids = fingerprints_df.groupBy("fingerprint").agg(
        F.coalesce(F.min("doc_id"), fallback_id).alias("node")
    )
    nodes = materialize(node_ids, "nodes")
    edges = _search_shard_trees(_build_shard_trees(nodes, radius, shard_size), radius)
    components = with_component_id(nodes, edges).drop("node")
    return lookup(fingerprints_df, components, ["fingerprint"])


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep one row per group from ``find_near_duplicate_groups``, with all its columns.

    The row with the smallest id is kept, with ties broken by text hash and then row hash. Identical
    rows are deduplicated. Null and blank texts form one group.
    """
    groups = find_near_duplicate_groups(documents, shingle_words, radius)
    key_counts = groups.groupBy("component_id", "doc_id", "text_hash").count()
    min_key = F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_hash", "count")).alias(
        "first"
    )
    representatives = key_counts.groupBy("component_id").agg(min_key)
    retained_keys = materialize(
        representatives.select("first.doc_id", "first.text_hash", "first.count"), "kept"
    )

    keyed = documents.select(*row_key(), F.struct("*").alias("row"))

    def filter_by_keys(keys: DataFrame) -> DataFrame:
        build_side = keys if fits_broadcast(keys) else keys.hint("shuffle_hash")
        return lookup(
            keyed, build_side, ["doc_id", "text_hash"], "semi", null_safe=["doc_id"]
        )

    deduplicated = filter_by_keys(retained_keys.filter("count = 1"))
    duplicate_keys = retained_keys.filter("count > 1")
    if not duplicate_keys.isEmpty():
        first_row = F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias(
            "row"
        )
        deduplicated = deduplicated.unionByName(
            filter_by_keys(duplicate_keys).groupBy("doc_id", "text_hash").agg(first_row)
        )
    return deduplicated.select("row.*")


def key_masks(n_nodes: int, radius: int) -> list[int]:
    """Return signed bit masks such that fingerprints within ``radius`` match under at least one."""
    n_bands = radius + 1
    while (
        n_nodes > TREE_SIZE * 2 ** (64 * (n_bands - radius) / n_bands)
        and math.comb(n_bands + 1, radius) <= MAX_TREES_PER_NODE
    ):
        n_bands += 1
    boundaries = [64 * band // n_bands for band in range(n_bands + 1)]
    band_masks = [(1 << high) - (1 << low) for low, high in pairwise(boundaries)]
    masks = [sum(subset) for subset in combinations(band_masks, n_bands - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _simhash(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = tokenize_whitespace(texts)
    lengths = words.ends - words.starts + 1
    byte_offsets = lengths_to_offsets(lengths)
    buffer = words.data.take(concat_ranges(words.starts, lengths))
    buffer[byte_offsets[1:] - 1] = ord(" ")

    n_words = np.diff(words.offsets)
    width = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - width + 1, 0)
    first_words = concat_ranges(words.offsets[:-1], n_shingles)
    starts = byte_offsets[first_words]
    ends = byte_offsets[first_words + np.repeat(width, n_shingles)] - 1
    shingles = map(
        buffer.tobytes().__getitem__, map(slice, starts.tolist(), ends.tolist())
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8", len(first_words)
    )

    bin_offsets = np.repeat(np.arange(len(texts)) * 256, n_shingles)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def _build_shard_trees(nodes: DataFrame, radius: int, shard_size: int) -> DataFrame:
    """Build one forest row per ``cell`` and ``shard``, with up to about ``shard_size`` nodes."""
    n_nodes = nodes.count()
    masks = map(F.lit, key_masks(n_nodes, radius))
    band_keys = [
        F.xxhash64(mask, F.col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    cells_at_half_load = math.ceil(2 * n_nodes * len(band_keys) / shard_size)
    n_cells = max(cells_at_half_load, shuffle_partitions(nodes.sparkSession))
    entries = nodes.withColumn("key", F.explode(F.array(*band_keys)))
    entries = entries.withColumn("cell", F.pmod("key", F.lit(n_cells)))
    shard_counts = entries.groupBy("cell").agg(
        F.ceil(F.count("*") / shard_size).alias("shards")
    )
    skewed_cells = materialize(shard_counts.filter("shards > 1"), "crowded-cells")
    shard = F.pmod(F.xxhash64("fingerprint"), F.coalesce("shards", F.lit(1)))
    sharded = (
        lookup(entries, skewed_cells, ["cell"])
        .withColumn("shard", shard)
        .drop("shards")
    )

    def build_forest(group_key: tuple, table: pa.Table) -> pa.Table:
        keys = table["key"].to_numpy()
        ids = table["node"].to_numpy()
        forest, order = BKForest.build(
            keys, table["fingerprint"].to_numpy().view(np.uint64)
        )
        fields = (
            forest.keys,
            forest.fingerprints,
            forest.edges.bitmap,
            keys[order],
            ids[order],
        )
        list_arrays = [
            to_list_array(field.view(np.int64), np.array([0, len(field)]))
            for field in fields
        ]
        tree = pa.StructArray.from_arrays(list_arrays, _TREE_COLUMNS)
        return pa.table({"cell": [group_key[0]], "shard": [group_key[1]], "tree": tree})

    tree_type = ", ".join(f"{name} array<long>" for name in _TREE_COLUMNS)
    schema = f"cell long, shard long, tree struct<{tree_type}>"
    return materialize(
        sharded.groupBy("cell", "shard").applyInArrow(build_forest, schema), "trees"
    )


def _search_shard_trees(trees: DataFrame, radius: int) -> DataFrame:
    """Search every pair of shards within a cell and return spanning edges for the matches."""
    probes = trees.selectExpr(
        "cell",
        "shard AS asking",
        "struct(tree.keys, tree.fingerprints, tree.nodes) AS probes",
    )
    # Broadcast the trees if they fit. Otherwise each is shuffled only to the tasks that probe it.
    build_side = F.broadcast(trees) if fits_broadcast(trees) else trees
    shard_pairs = probes.join(build_side, "cell").filter("shard <= asking")
    n_partitions = shuffle_partitions(trees.sparkSession)
    repartitioned = shard_pairs.repartition(
        n_partitions, "cell", "shard", "asking"
    ).select("probes", "tree")

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for probe_shard, tree in zip(*batch.columns, strict=True):
                probe_keys, probe_hashes, probe_ids = (
                    field.values.to_numpy() for field in probe_shard.values()
                )
                tree_keys, tree_hashes, edges, _, node_ids = (
                    field.values.to_numpy() for field in tree.values()
                )
                forest = BKForest(
                    tree_keys,
                    tree_hashes.view(np.uint64),
                    RankBitmap(edges.view(np.uint64)),
                )
                union_find = UnionFind(len(probe_ids) + len(node_ids))
                for probe, node in forest.search(
                    probe_keys, probe_hashes.view(np.uint64), radius
                ):
                    union_find.link(probe, node + len(probe_ids))
                spanning_edges = union_find.edges(np.concatenate([probe_ids, node_ids]))
                yield pa.record_batch(list(spanning_edges), ["node", "other"])

    return repartitioned.mapInArrow(search_partition, "node long, other long")
