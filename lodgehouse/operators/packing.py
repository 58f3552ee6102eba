"""Shuffle rows in a compressed columnar format.

A row-based shuffle takes about twice the bytes of the source Parquet files. This module hashes
keys into groups of bounded size. Each task serializes its rows for a group as a small Parquet
chunk, and the receiving task processes the group with Arrow.

Functions that run on executors are nested so that workers do not need this library installed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lodgehouse.functions.columns import quoted

# Below this row count, packing is not worth the Python worker overhead.
MIN_ROWS = 2**16

# Approximate maximum rows per group, so that a group fits in a task's memory.
GROUP_ROWS = 2**18

# With more groups, a task would have too few rows per group to compress well.
MAX_GROUPS = 2**11

# Approximate input buffer size in bytes, and output batch size in rows, for each task.
HELD_BYTES = 64 * 2**20
BATCH_ROWS = 2**14

# Key types have the same equality semantics in Arrow and Spark. Value types only need to be
# serialized and sorted.
_KEY_TYPES = {"string", "int", "bigint", "boolean", "date", "timestamp"}
_VALUE_TYPES = _KEY_TYPES | {"double"}

# A group's input: a (side index, tables of bounded size) pair for each non-empty side.
GroupInputs = Iterator[tuple[int, Iterator[pa.Table]]]


def choose_group_count(
    sides: Sequence[DataFrame], key: Sequence[str], count: int
) -> int:
    """Return the number of groups for packing ``count`` rows, or 0 to use a row-based shuffle."""
    side_dtypes = [dict(side.dtypes) for side in sides]
    is_packable = all(
        set(dtypes.values()) <= _VALUE_TYPES for dtypes in side_dtypes
    ) and all(
        dtypes.get(name) in _KEY_TYPES and dtypes[name] == side_dtypes[0][name]
        for dtypes in side_dtypes
        for name in key
    )
    parallelism = sides[0].sparkSession.sparkContext.defaultParallelism
    groups = max(
        math.ceil(count / GROUP_ROWS), min(count // BATCH_ROWS + 1, 4 * parallelism)
    )
    return groups if is_packable and count >= MIN_ROWS and groups <= MAX_GROUPS else 0


def packed_left_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], groups: int
) -> DataFrame:
    """Left join using a columnar shuffle, keeping rows with the same key together in the output.

    ``groups`` is the result of ``choose_group_count`` for ``rows``. Spark cannot apply predicate
    pushdown, column pruning or skew optimization to this join.
    """
    on, right_fields = list(on), table.drop(*on).schema
    schema = StructType([*rows.schema, *right_fields]).toNullable()
    output_names = schema.names
    right_schema = to_arrow_schema(table.schema.toNullable())

    def select_keys_with_index(side: pa.Table, index_name: str) -> pa.Table:
        return side.select(on).append_column(index_name, pa.array(np.arange(len(side))))

    def join_group(sides: GroupInputs) -> Iterator[pa.Table]:
        side, chunks = next(sides)
        if side:
            return
        left = pa.concat_tables(chunks).combine_chunks()
        left_keys = left[on[0]].unique()
        right_chunks = [right_schema.empty_table()]
        for _, chunks in sides:
            right_chunks += [
                chunk.filter(pc.is_in(chunk[on[0]], left_keys)).cast(right_schema)
                for chunk in chunks
            ]
        right = pa.concat_tables(right_chunks).combine_chunks()
        index_pairs = select_keys_with_index(left, "_left").join(
            select_keys_with_index(right, "_right"),
            on,
            join_type="left outer",
            use_threads=False,
        )
        index_pairs = index_pairs.sort_by(
            [(name, "ascending") for name in (*on, "_left")]
        )
        for batch in index_pairs.to_batches(BATCH_ROWS):
            left_rows = left.take(batch["_left"])
            right_rows = right.drop_columns(on).take(batch["_right"])
            yield pa.table(
                [*left_rows.columns, *right_rows.columns], names=output_names
            )

    packed = _pack_rows(rows, on, groups).union(_pack_rows(table, on, groups, side=1))
    return _map_groups(packed, join_group, schema)


def packed_latest_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str], groups: int
) -> DataFrame:
    """Deduplicate like ``incremental.get_latest_per_key``, using a columnar shuffle.

    ``groups`` is the result of ``choose_group_count``. Each task shuffles only one row per key from
    each input buffer, even for hot keys.
    """

    def deduplicate(chunk: pa.Table) -> pa.Table:
        sort_columns = []
        for name in (*key, *order_by):
            if pa.types.is_floating(chunk[name].type):
                # Spark sorts NaN above every number, whereas Arrow sorts it next to null.
                sort_columns.append(pc.is_nan(chunk[name]))
            sort_columns.append(chunk[name])
        sort_table = pa.table(
            sort_columns, names=list(map(str, range(len(sort_columns))))
        )
        sort_indices = pc.sort_indices(
            sort_table, [(name, "descending") for name in sort_table.column_names]
        )
        is_first = np.arange(len(chunk)) == 0
        for values in chunk.select(key).take(sort_indices).columns:
            current, previous = values[1:], values[:-1]
            key_changed = pc.coalesce(
                pc.not_equal(current, previous),
                pc.or_(current.is_valid(), previous.is_valid()),
            )
            is_first[1:] |= key_changed.to_numpy()
        return chunk.take(sort_indices.filter(is_first))

    def deduplicate_group(sides: GroupInputs) -> Iterator[pa.Table]:
        for _, chunks in sides:
            yield deduplicate(pa.concat_tables(chunks).combine_chunks())

    return _map_groups(
        _pack_rows(rows, key, groups, shrink=deduplicate),
        deduplicate_group,
        rows.schema.toNullable(),
    )


def _pack_rows(
    rows: DataFrame,
    key: Sequence[str],
    groups: int,
    side: int = 0,
    shrink: Callable[[pa.Table], pa.Table] = lambda chunk: chunk,
) -> DataFrame:
    """Serialize each input buffer to one Parquet ``piece`` per ``group``, tagged with ``side``."""
    coalesce_batches = _make_batch_coalescer()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in map(shrink, coalesce_batches(map(pa.table, batches))):
            group_ids = chunk["_group"].to_numpy()
            values = chunk.drop_columns("_group")
            sort_indices = np.argsort(group_ids, kind="stable")
            unique_ids, offsets = np.unique(group_ids[sort_indices], return_index=True)
            for group_id, row_indices in zip(
                unique_ids, np.split(sort_indices, offsets[1:]), strict=True
            ):
                sink = pa.BufferOutputStream()
                pq.write_table(
                    values.take(row_indices),
                    sink,
                    compression="zstd",
                    use_dictionary=False,
                    write_statistics=False,
                    store_schema=False,
                )
                parquet_bytes = sink.getvalue().to_pybytes()
                yield pa.record_batch(
                    {"group": [group_id], "side": [side], "piece": [parquet_bytes]}
                )

    with_group_id = rows.withColumn(
        "_group", F.pmod(F.xxhash64(*map(quoted, key)), F.lit(groups))
    )
    return with_group_id.mapInArrow(pack, "group long, side long, piece binary")


def _map_groups(
    packed: DataFrame,
    func: Callable[[GroupInputs], Iterator[pa.Table]],
    schema: StructType,
) -> DataFrame:
    """Shuffle the Parquet chunks by group, then deserialize each group and apply ``func``."""
    coalesce_batches = _make_batch_coalescer()

    def read_chunks(records: Iterable[dict]) -> Iterator[pa.Table]:
        files = (pq.ParquetFile(pa.BufferReader(record["piece"])) for record in records)
        return coalesce_batches(file.read(use_threads=False) for file in files)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (record for batch in batches for record in batch.to_pylist())
        for _, group in groupby(records, itemgetter("group")):
            sides = groupby(group, itemgetter("side"))
            for result in func(
                (side, read_chunks(side_records)) for side, side_records in sides
            ):
                yield from result.to_batches(BATCH_ROWS)

    shuffled = packed.repartition("group").sortWithinPartitions("group", "side")
    return shuffled.mapInArrow(process_partition, schema)


def _make_batch_coalescer() -> Callable[[Iterable[pa.Table]], Iterator[pa.Table]]:
    def coalesce_batches(chunks: Iterable[pa.Table]) -> Iterator[pa.Table]:
        buffer, buffer_bytes = [], 0
        for chunk in filter(len, chunks):
            buffer.append(chunk)
            buffer_bytes += chunk.nbytes
            if buffer_bytes >= HELD_BYTES:
                combined = pa.concat_tables(buffer).combine_chunks()
                buffer = []
                buffer_bytes = 0
                yield combined
        if buffer:
            yield pa.concat_tables(buffer).combine_chunks()

    return coalesce_batches
