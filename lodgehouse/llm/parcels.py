"""Pack many small records with the same destination into one row with an array per column.

Spark then shuffles and stores a row per destination, which costs far less than a row per record.
Numbers that only Python reads can be packed as opaque binary values, which Spark need not decode.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgehouse.llm.arrays import unpack_strings, to_list_array, to_binary_array
from lodgehouse.scratch import scratch_path

# Multi-megabyte rows need small row groups to limit reader and writer memory use.
WIDE_ROW_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def packed_records_type(**columns: str) -> str:
    """Return the DDL type of packed records with the given columns."""
    return f"struct<{', '.join(f'{name} array<{data_type}>' for name, data_type in columns.items())}>"


def pack(columns: Mapping, offsets: np.ndarray | None = None) -> pa.Array:
    """Pack NumPy or Arrow columns into one struct of arrays, or one per slice between ``offsets``."""
    table = pa.table(columns)
    offsets = np.array([0, len(table)]) if offsets is None else offsets
    lists = [
        to_list_array(column.combine_chunks(), offsets) for column in table.columns
    ]
    return pa.StructArray.from_arrays(lists, table.column_names)


def group_by_destination(
    destinations: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct destinations, the indices that sort records by them, and group offsets."""
    downcast = destinations.astype(np.min_scalar_type(destinations.max(initial=0)))
    order = np.argsort(downcast, kind="stable")
    group_starts = np.flatnonzero(np.diff(destinations[order], prepend=-1))
    return destinations[order[group_starts]], order, np.append(group_starts, len(order))


def pack_longs(longs: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode ragged rows of 64-bit integers as a binary array."""
    return to_binary_array(longs.view(np.uint8), 8 * offsets)


def unpack_longs(column: pa.ChunkedArray) -> np.ndarray:
    """Decode a ``pack_longs`` column into a flat integer array, skipping nulls."""
    return unpack_strings(column.drop_null().combine_chunks())[0].view(np.int64)


def unpack_records(packed: pa.Array | pa.ChunkedArray) -> pa.Table:
    """Flatten packed records into a table with one row per record."""
    lists = zip(packed.type, packed.flatten(), strict=True)
    return pa.table({field.name: pc.list_flatten(column) for field, column in lists})


def records(packed_column: str, *names: str) -> Column:
    """Explode the named fields of a packed column into one row per record, for use in ``select``."""
    return F.inline(
        F.arrays_zip(*(F.col(packed_column)[name].alias(name) for name in names))
    )


def collect_packed_records(*names: str) -> Column:
    """Collect a group's rows as packed records, for use in ``agg``. Columns must contain no nulls."""
    return F.struct(*(F.collect_list(name).alias(name) for name in names))


class CheckpointStore:
    """Checkpoints iterative state to shared scratch space, keeping only the latest state on disk."""

    def __init__(self, label: str):
        self._label = label
        self._own_folder = None

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and read it back, deleting this store's previous checkpoint after the write."""
        spark = df.sparkSession
        path = scratch_path(df.sparkSession, self._label)
        with _shuffle_cleanup(spark):
            df.write.options(**WIDE_ROW_OPTIONS).parquet(path)
        if self._own_folder:
            stale_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
                self._own_folder
            )
            stale_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                stale_path, True
            )
        self._own_folder = path
        return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when a write ends, without waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
