"""Detect duplicate keys in a large, mostly unique table without shuffling the full keys."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgehouse.operators.joins import fits_broadcast, sift
from lodgehouse.scratch import has_scratch, materialize

# Approximate number of key fingerprints compared per group.
GROUP_ROWS = 2**16

# Number of Arrow batches of fingerprints that a task packs at a time.
PACKED_BATCHES = 200


def should_split_duplicates(rows: DataFrame) -> bool:
    """Check if the input size justifies ``split_duplicate_candidates`` and scratch space exists."""
    return not fits_broadcast(rows) and has_scratch(rows.sparkSession)


def split_duplicate_candidates(
    rows: DataFrame, key: Sequence[str], count: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible duplicates and rows with a unique key. Null keys compare equal.

    ``key`` contains SQL expressions, and ``count`` is the approximate row count. Each key is hashed
    to a group, and only four more bytes of the hash are shuffled. Hashes can collide, so callers
    must compare the candidates' actual keys. ``rows`` is rescanned and should be materialized.
    """

    def pack_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while buffer := [
            batch[0].to_numpy() for batch in islice(batches, PACKED_BATCHES)
        ]:
            hashes = np.sort(np.concatenate(buffer))
            # Keep at most two copies: enough to detect a duplicate without hot keys causing skew.
            hashes = np.concatenate([hashes[:2], hashes[2:][hashes[2:] != hashes[:-2]]])
            high_bits, offsets = np.unique(hashes >> 32, return_index=True)
            low_bits = pa.ListArray.from_arrays(
                np.append(offsets, len(hashes)), hashes.astype("int32")
            )
            yield pa.record_batch([high_bits, low_bits], names=["high", "lows"])

    num_groups = count // GROUP_ROWS + 1
    fingerprint = F.expr(f"pmod(xxhash64({', '.join(key)}), {num_groups << 32}L)")
    packed = rows.select(fingerprint.alias("print")).mapInArrow(
        pack_fingerprints, "high long, lows array<int>"
    )
    merged = packed.groupBy("high").agg(
        F.expr("sort_array(flatten(collect_list(lows))) AS lows")
    )
    duplicates_expr = (
        "array_distinct(filter(lows, (low, place) -> low = get(lows, place + 1)))"
    )
    hash_parts = merged.selectExpr("high", f"explode({duplicates_expr}) AS low")
    duplicate_hashes = hash_parts.selectExpr(
        f"shiftleft(high, 32) | (low & {2**32 - 1}L) AS print"
    )
    return sift(rows, [fingerprint], materialize(duplicate_hashes, "repeats"))
