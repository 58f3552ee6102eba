"""Reader options shared by all warehouse file streams."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader


def file_stream(
    spark: SparkSession, batch_bytes: int | None = None
) -> DataStreamReader:
    """Return a file stream reader that tracks processed files indefinitely.

    By default, Spark skips files more than a week older than the newest one, and reprocesses a
    path that is rewritten after that week.

    All new files form one micro-batch unless ``batch_bytes`` limits its size. Smaller batches lose
    less work when a job stops, but a flow that reads its target table does so once per batch.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    return reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader
