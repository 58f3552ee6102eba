"""Read corpus tables and process their text in size-bounded Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lodgehouse.llm.arrays import slice_by_size
from lodgehouse.operators.frames import estimate_size_bytes
from lodgehouse.session import configure, set_default

# Processing a text batch takes roughly 20 to 50 times its size in memory.
BATCH_BYTES = 2 << 20

# Per-row overhead, so that batches of empty texts are also bounded.
ROW_BYTES = 256

# Up to this size, repartitioning a table costs far less than leaving cores idle.
SMALL_TABLE_BYTES = 256 << 20


def configure_session(spark: SparkSession) -> SparkSession:
    """Configure a session for text processing and add the library to local workers' PYTHONPATH."""
    set_default(spark, "spark.sql.execution.arrow.maxBytesPerBatch", 4 * BATCH_BYTES)
    environment = spark.sparkContext.environment
    library_path = str(Path(__file__).parents[2])
    python_paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if library_path not in python_paths:
        environment["PYTHONPATH"] = os.pathsep.join([*python_paths, library_path])
    return configure(spark)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Configure the session and read ``<folder>/<name>.parquet``."""
    return configure_session(spark).read.parquet(
        f"{str(folder).rstrip('/')}/{name}.parquet"
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning a small single-file input for parallelism."""
    documents = read_table(spark, folder, "documents")
    size_bytes = estimate_size_bytes(documents)
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // BATCH_BYTES
    )
    if (
        num_partitions > 1
        and size_bytes <= SMALL_TABLE_BYTES
        and len(documents.inputFiles()) == 1
    ):
        return documents.repartition(num_partitions)
    return documents


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def sanitised_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate for documents in ``fold``, assigned by the CRC-32 of the id string."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def slice_by_bytes(texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield slices that split ``texts`` into batches of about ``batch_bytes``."""
    return slice_by_size(pc.binary_length(texts).to_numpy() + ROW_BYTES, batch_bytes)


def map_text_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Iterable],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``batch_fn`` to batches with about ``batch_bytes`` in their ``text`` column.

    ``batch_fn`` must return the columns of ``schema`` in order, as NumPy or Arrow arrays.
    """
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in slice_by_bytes(batch["text"], batch_bytes):
                yield pa.record_batch(
                    list(batch_fn(batch[batch_slice])), schema=output_schema
                )

    return df.mapInArrow(process_partition, schema)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def row_key() -> list[Column]:
    """Return a composite key of id and text hash, to distinguish documents with duplicate ids."""
    return [doc_id(), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash")]


def exclude_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``documents`` against ``rejected`` on ``row_key``, preserving all columns."""
    keyed_documents = documents.select(*row_key(), F.struct("*").alias("row"))
    rejected_keys = rejected.selectExpr(
        "doc_id AS rejected_id", "text_hash AS rejected_hash"
    )
    join_condition = F.expr("doc_id <=> rejected_id AND text_hash = rejected_hash")
    return keyed_documents.join(rejected_keys, join_condition, "anti").select("row.*")


def sample_labels(labels: DataFrame, label_col: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` ids whose ``label_col`` is 0 or 1, using a hash of the id.

    Rows with a null id or any other label are ignored. Conflicting labels resolve to 1.
    """
    typed_labels = labels.select(doc_id(), F.col(label_col).cast("int").alias("label"))
    valid_labels = typed_labels.where("doc_id IS NOT NULL AND label IN (0, 1)")
    deduplicated = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    return deduplicated.orderBy(F.xxhash64("doc_id")).limit(max_rows)
