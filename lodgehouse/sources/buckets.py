"""Read and write bucketed Parquet directories, so joins on the bucket column avoid a shuffle.

Spark reads bucketing metadata from its catalog, not from the files. The catalog tables used here
are external: creating or dropping them never modifies the data.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lodgehouse.functions.columns import quoted
from lodgehouse.operators.frames import estimate_size_bytes

# Below this size per bucket, small-file overhead outweighs the shuffle savings.
MIN_BUCKET_BYTES = 4 * 2**20


def should_bucket(df: DataFrame, num_buckets: int) -> bool:
    """Return whether ``df`` is large enough to justify ``num_buckets`` buckets."""
    return num_buckets > 0 and estimate_size_bytes(df) >= num_buckets * MIN_BUCKET_BYTES


def write_bucketed(
    df: DataFrame,
    path: str,
    bucket_col: str,
    num_buckets: int,
    options: Mapping[str, str],
) -> None:
    """Write a new bucketed directory. Repartition ``df`` to match first for one file per bucket."""
    table_name = f"lodgehouse_{uuid.uuid4().hex}"
    writer = df.write.options(**options).bucketBy(num_buckets, bucket_col)
    writer.saveAsTable(table_name, format="parquet", path=path)
    df.sparkSession.sql(f"DROP TABLE {table_name}")


def read_bucketed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    bucket_col: str,
    num_buckets: int,
) -> DataFrame:
    """Read ``write_bucketed`` output. The DataFrame stays valid after its table is dropped."""
    table_name = f"lodgehouse_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({schema.toDDL()}) USING parquet"
        f" CLUSTERED BY ({quoted(bucket_col)}) INTO {num_buckets} BUCKETS LOCATION :folder",
        {"folder": path},
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
