"""Cross-table reconciliation: row counts, join fan-out, orphan keys and batch/stream parity."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from lodgehouse.operators.frames import union_with_labels, create_small_df
from lodgehouse.operators.joins import fits_broadcast, lookup
from lodgehouse.session import map_concurrently
from lodgehouse.sources.tables import Table
from lodgehouse.sources.warehouse import Warehouse

# Maps each batch/stream parity metric to the expression that is summed over distinct rows.
PARITY_COUNTS = {
    "batch_rows": "_in_batch",
    "stream_rows": "_in_stream",
    "only_in_batch": "greatest(surplus, 0)",
    "only_in_stream": "greatest(-surplus, 0)",
}

# Number of hash buckets for the initial checksum comparison of large tables.
PARITY_BUCKETS = 4096


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``total_rows`` for each table."""
    weight_dfs = {name: df.selectExpr("1L AS weight") for name, df in tables.items()}
    combined_df = union_with_labels(weight_dfs, "table_name")
    # Add a zero-weight row per table so that empty tables also appear.
    zeros_df = create_small_df(
        combined_df.sparkSession, [(n, 0) for n in tables], combined_df.schema.toDDL()
    )
    return (
        combined_df.union(zeros_df)
        .groupBy("table_name")
        .agg(F.sum("weight").alias("total_rows"))
    )


def compute_join_fan_out(
    bookings_df: DataFrame, listings_df: DataFrame, hosts_df: DataFrame
) -> DataFrame:
    """Compute how many rows each mart's left joins would produce from these typed inputs.

    Every input may have duplicate join keys, so running the joins could cause a row explosion.
    Per-key counts are multiplied instead. ``joined_rows`` is null if it overflows a 64-bit integer.
    """

    def count_by_keys(df: DataFrame, alias: str, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.count("*").cast("decimal(38,0)").alias(alias))

    def coalesce_to_one(count_col: str) -> Column:
        return F.coalesce(count_col, F.lit(1))

    listing_counts_df = count_by_keys(listings_df, "listings", "listing_id", "host_id")
    listing_hosts_df = lookup(
        listing_counts_df, count_by_keys(hosts_df, "hosts", "host_id"), ["host_id"]
    )
    match_counts_df = listing_hosts_df.groupBy("listing_id").agg(
        F.sum("listings").alias("listings"),
        F.sum(F.col("listings") * coalesce_to_one("hosts")).alias("hosted"),
    )
    joined_counts_df = count_by_keys(bookings_df, "bookings", "listing_id").join(
        match_counts_df, "listing_id", "left"
    )
    totals_df = joined_counts_df.agg(
        F.sum("bookings").alias("booking_rows"),
        F.sum(F.col("bookings") * coalesce_to_one("listings")).alias("fact_bookings"),
        F.sum(F.col("bookings") * coalesce_to_one("hosted")).alias("obt"),
    )
    mart_counts_df = totals_df.fillna(0).unpivot(
        "booking_rows", ["fact_bookings", "obt"], "mart", "joined"
    )
    return mart_counts_df.selectExpr(
        "mart",
        "cast(booking_rows AS bigint) AS booking_rows",
        "try_cast(joined AS bigint) AS joined_rows",
        "joined != booking_rows AS fans_out",
    )


def find_orphan_keys(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return non-null foreign keys with no parent, with their row count and earliest load time."""
    non_null_df = child_df.filter(F.col(key).isNotNull())
    child_keys_df = non_null_df.groupBy(key).agg(
        F.count("*").alias("child_rows"),
        F.min("ingested_at").alias("oldest_ingested_at"),
    )
    return child_keys_df.join(parent_df.select(key), key, "anti").withColumnRenamed(
        key, "missing_id"
    )


def compare_paths(
    batch_df: DataFrame, stream_df: DataFrame, key: str, diff_table: Table
) -> list[int]:
    """Compare a table's batch and stream copies on all shared columns; return ``PARITY_COUNTS``.

    ``diff_table`` is overwritten with the unmatched rows and their ``surplus``: the batch count
    minus the stream count. Rows with a null key are excluded, because the two paths retain
    different numbers of them by design. For large tables, only the buckets whose 128-bit full-row
    checksums differ are shuffled and compared row by row.
    """
    shared_cols = [name for name in batch_df.columns if name in stream_df.columns]
    union_df = union_with_labels(
        {
            "batch": batch_df.select(shared_cols),
            "stream": stream_df.select(shared_cols),
        },
        "_path",
    )
    keyed_df = union_df.filter(F.col(key).isNotNull())
    matched_count = 0
    # Checksum atomic types only: Spark's hash ignores the position of nulls in nested values.
    if not fits_broadcast(union_df) and all(
        isinstance(c.dataType, AtomicType) for c in union_df.schema
    ):
        bucket = F.pmod(F.xxhash64(key), F.lit(PARITY_BUCKETS))
        matched_count, mismatched_buckets = _compare_buckets(
            keyed_df, shared_cols, bucket
        )
        if not mismatched_buckets:
            diff_table.replace(
                keyed_df.filter("false").select(*shared_cols, F.expr("0L AS surplus"))
            )
            return [matched_count, matched_count, 0, 0]
        keyed_df = keyed_df.filter(bucket.isin(mismatched_buckets))
    counts_df = keyed_df.groupBy(*shared_cols).agg(
        F.expr("count_if(_path = 'batch') AS _in_batch"),
        F.expr("count_if(_path = 'stream') AS _in_stream"),
    )
    observation = Observation()
    metrics = [
        F.expr(f"coalesce(sum({expr}), 0) AS {name}")
        for name, expr in PARITY_COUNTS.items()
    ]
    diff_df = counts_df.selectExpr("*", "_in_batch - _in_stream AS surplus").observe(
        observation, *metrics
    )
    diff_table.replace(diff_df.filter("surplus != 0").select(*shared_cols, "surplus"))
    batch_count, stream_count, *unmatched_counts = (
        observation.get[name] for name in PARITY_COUNTS
    )
    return [
        matched_count + batch_count,
        matched_count + stream_count,
        *unmatched_counts,
    ]


def check_path_parity(
    warehouse: Warehouse, batch_tables: Iterable[Table], stream_tables: Iterable[Table]
) -> DataFrame:
    """Run ``compare_paths`` on each table present in both paths, using its first column as the key.

    Mismatched rows are stored in the warehouse as ``<table>_differences``.
    """
    stream_tables_by_name = {table.name: table for table in stream_tables}

    def compare_table(table: Table) -> tuple:
        batch_df = table.read()
        stream_df = stream_tables_by_name[table.name].read()
        diff_table = warehouse.table(f"{table.name}_differences")
        return table.name, *compare_paths(
            batch_df, stream_df, batch_df.columns[0], diff_table
        )

    shared_tables = [
        table for table in batch_tables if table.name in stream_tables_by_name
    ]
    results = map_concurrently(warehouse.spark, compare_table, shared_tables, at_once=5)
    count_fields_ddl = ", ".join(f"{name} bigint" for name in PARITY_COUNTS)
    return create_small_df(
        warehouse.spark, results, f"table_name string, {count_fields_ddl}"
    )


def _compare_buckets(
    union_df: DataFrame, columns: list[str], bucket: Column
) -> tuple[int, list[int]]:
    """Return the per-path row count of the matching buckets, and the IDs of the mismatched ones."""
    # Spark's hash skips nulls, so hash each value together with a null indicator.
    hash_inputs = [expr for name in columns for expr in (F.isnull(name), F.col(name))]
    hashes = {f"hash_{salt}": F.xxhash64(F.lit(salt), *hash_inputs) for salt in (1, 2)}
    hashed_df = union_df.select(
        bucket.alias("slice"),
        F.expr("if(_path = 'batch', 1, -1) AS sign"),
        *(value.cast("decimal(20,0)").alias(name) for name, value in hashes.items()),
    )
    match_condition = " AND ".join(f"sum(sign * {expr}) = 0" for expr in ["1", *hashes])
    buckets_df = hashed_df.groupBy("slice").agg(
        F.expr("count_if(sign = 1) AS size"), F.expr(f"{match_condition} AS agrees")
    )
    return buckets_df.selectExpr(
        "coalesce(sum(size) FILTER (WHERE agrees), 0)",
        "collect_list(if(agrees, NULL, slice))",
    ).first()
