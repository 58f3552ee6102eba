"""Window computations for groups that are too large for one task.

Rows are range-partitioned evenly by group key and sort column, and the window runs within each
partition. Only one group can span each partition boundary, so the carry-over state is at most one
row per shuffle partition and is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgehouse.operators.joins import lookup
from lodgehouse.scratch import materialize

# Maximum number of rows per group to process in a single window task.
MAX_WINDOW_ROWS = 200_000


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    value_column: str,
    output_column: str,
) -> DataFrame:
    """Add ``output_column``, the inclusive cumulative sum of ``value_column`` within each group.

    Pass empty ``keys`` for a global running total. Aggregate first so that ``order_by`` is unique
    within each group.
    """
    partitioned = _range_partition(df, keys, order_by)
    partition_keys = [*keys, "_slice"]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    subtotals = partitioned.groupBy(*partition_keys).agg(
        F.sum(value_column).alias("_total")
    )
    carry_over = subtotals.select(
        *partition_keys, F.sum("_total").over(preceding_window).alias("_carried")
    )
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = F.sum(value_column).over(running_window) + F.coalesce("_carried", F.lit(0))
    return (
        _join_carry_over(partitioned, carry_over, partition_keys)
        .withColumn(output_column, total)
        .drop("_slice", "_carried")
    )


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    columns: Sequence[str] = (),
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add ``next``, a struct of ``order_by`` and ``columns`` from the group's next row, or null.

    ``order_by`` must be unique within each group. Group sizes are counted first, and range
    partitioning is used only if a group exceeds ``max_window_rows``.
    """
    payload = F.struct(order_by, *columns)
    if df.groupBy(*keys).count().filter(F.col("count") > max_window_rows).isEmpty():
        window = Window.partitionBy(*keys).orderBy(order_by)
        return df.withColumn("next", F.lead(payload).over(window))

    partitioned = _range_partition(df, keys, order_by)
    partition_keys = [*keys, "_slice"]
    first_rows = partitioned.groupBy(*partition_keys).agg(
        F.min(payload).alias("_first")
    )
    boundary_lead = F.lead("_first").over(Window.partitionBy(*keys).orderBy("_slice"))
    carry_over = first_rows.select(*partition_keys, boundary_lead.alias("_carried"))
    local_lead = F.lead(payload).over(
        Window.partitionBy(*partition_keys).orderBy(order_by)
    )
    result = _join_carry_over(partitioned, carry_over, partition_keys).withColumn(
        "next", F.coalesce(local_lead, "_carried")
    )
    return result.drop("_slice", "_carried")


def _range_partition(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    # Range boundaries are sampled, so materialize the result to keep partition IDs stable.
    partitioned = df.repartitionByRange(*keys, order_by)
    return materialize(
        partitioned.withColumn("_slice", F.spark_partition_id()), "slices"
    )


def _join_carry_over(
    partitioned: DataFrame, carry_over: DataFrame, partition_keys: Sequence[str]
) -> DataFrame:
    boundary_rows = carry_over.filter("_carried IS NOT NULL")
    return lookup(
        partitioned,
        F.broadcast(boundary_rows),
        partition_keys,
        null_safe=partition_keys,
    )
