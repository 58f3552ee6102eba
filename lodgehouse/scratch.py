"""Materialization and caching of intermediate results, tolerant of executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def has_scratch(spark: SparkSession) -> bool:
    """Return whether the session can provide a directory for ``scratch_path``."""
    is_local = re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master)
    return bool(is_local or _get_checkpoint_dir(spark))


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return an unused path in the shared folder named by ``spark.checkpoint.dir``.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = _get_checkpoint_dir(spark)
    if not checkpoint_dir:
        if not has_scratch(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lodgehouse-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to shared scratch space and read them back.

    This truncates the lineage. Unlike ``checkpoint()``, it also gives downstream steps column
    pruning and accurate size statistics.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, prefix)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block, preserving lineage.

    The cache is populated eagerly so that Spark picks join strategies from the actual size.
    """
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def _get_checkpoint_dir(spark: SparkSession) -> str | None:
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
