"""Tests for the correctness and size of compressed columnar shuffles. All data is synthetic."""

import pytest
from pyspark.sql import functions as F

from lodgehouse.entities import BOOKINGS, HOSTS, LISTINGS
from lodgehouse.operators import joins, packing
from lodgehouse.operators.frames import with_missing_columns
from lodgehouse.operators.incremental import (
    get_latest_stored_per_key,
    get_latest_per_key,
)
from lodgehouse.plans import marts, models
from lodgehouse.plans.batch import BatchPipeline, with_descendants
from lodgehouse.plans.stream import StreamPipeline
from lodgehouse.scratch import materialize
from lodgehouse.sources.tables import Table
from tests.support import assert_same_table, collect_rows

ROWS = 100_000

EDGE_CASE_VALUES = (
    "get(array(double('NaN'), double('inf'), double('-inf'), 0D, -1.5D), int(id % 6)) AS amount",
    "get(array('', 'a', 'Z', 'é', '\uffff', '\U0001f600', string(x'ff')), int(id % 8)) AS text",
    "get(array(date '0001-01-01', date '1582-10-10', date '+10000-01-01'), int(id % 5)) AS day",
    "get(array(timestamp '0001-01-01', timestamp_micros(-1)), int(id % 3)) AS moment",
    "get(array(true, false), int(id % 7)) AS flag",
)


@pytest.fixture(autouse=True)
def nothing_is_broadcast(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def tiny_pieces(monkeypatch):
    """Lower the thresholds so even small DataFrames are packed into many groups and chunks."""
    thresholds = {
        "MIN_ROWS": 0,
        "GROUP_ROWS": 500,
        "HELD_BYTES": 2000,
        "BATCH_ROWS": 300,
    }
    for name, value in thresholds.items():
        monkeypatch.setattr(packing, name, value)


@pytest.fixture
def written(monkeypatch):
    """Capture the last DataFrame written to each table, keyed by table name."""
    dfs_by_table = {}
    original_publish = Table._publish

    def spy_publish(table, df, *args, **kwargs):
        dfs_by_table[table.name] = df
        return original_publish(table, df, *args, **kwargs)

    monkeypatch.setattr(Table, "_publish", spy_publish)
    return dfs_by_table


@pytest.fixture(scope="module")
def raw(spark):
    """Build raw logs in which each booking ID appears twice, in widely separated rows."""

    def make_raw_log(entity, count, *field_exprs):
        audit_exprs = (
            "timestamp_seconds(id div 50000) AS ingested_at",
            "'a.csv' AS source_file",
        )
        df = spark.range(0, count, numPartitions=2).selectExpr(
            *field_exprs, *audit_exprs
        )
        return materialize(with_missing_columns(df, entity.raw_schema), "raw")

    key_exprs = (
        f"md5(string(id % {ROWS})) AS booking_id",
        "string(id % 5003) AS listing_id",
    )
    measure_exprs = (
        "string(id % 9) AS nights_booked",
        "string(id % 997) AS booking_amount",
    )
    return {
        BOOKINGS: make_raw_log(BOOKINGS, 2 * ROWS, *key_exprs, *measure_exprs),
        LISTINGS: make_raw_log(
            LISTINGS, 5000, "string(id) AS listing_id", "string(id % 60) AS host_id"
        ),
        HOSTS: make_raw_log(
            HOSTS, 50, "string(id) AS host_id", "string(id) AS response_rate"
        ),
    }


def measure_shuffle_bytes(df):
    def sum_shuffle_bytes(node):
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            return sum_shuffle_bytes(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("shuffleBytesWritten").value()
            if name == "Exchange"
            else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(children.apply(i)) for i in range(children.size())
        )

    checksum_df = df.select(F.bit_xor(F.xxhash64("*")))
    checksum_df.collect()
    return sum_shuffle_bytes(checksum_df._jdf.queryExecution().executedPlan())


def as_text(df):
    """Collect rows as hex strings so that Python can represent and compare any value."""
    return collect_rows(
        df.select(*(F.hex(F.col(name).cast("string")) for name in df.columns))
    )


def test_streaming_obt_rebuild_shuffles_fewer_bytes_than_row_shuffle(
    warehouse, raw, written
):
    pipeline = StreamPipeline(warehouse, {"obt": {"has_host": "host_id IS NOT NULL"}})
    for entity, df in raw.items():
        pipeline.silver(entity).upsert(models.current(df, entity))
    pipeline.run({})
    baseline_df = marts.one_big_table(*map(pipeline.current, raw)).drop(
        *marts.ONE_BIG_TABLE.batch_only
    )
    assert_same_table(pipeline.mart(marts.ONE_BIG_TABLE).read(), baseline_df)
    metrics_df = pipeline.expectations().filter("expectation = 'has_host'")
    assert collect_rows(metrics_df, "failed_rows") == [
        (baseline_df.filter("host_id IS NULL").count(),)
    ]
    assert measure_shuffle_bytes(written["obt"]) < 0.6 * measure_shuffle_bytes(
        baseline_df
    )


@pytest.mark.usefixtures("tiny_pieces")
@pytest.mark.parametrize(
    ("count", "known"), [(3000, 400), (3, 400), (3000, 0), (0, 400)]
)
def test_packed_lookup_matches_left_join_on_edge_case_keys_and_values(
    spark, count, known
):
    df = spark.range(count).selectExpr(
        "id", "if(id % 3 = 0, 7, nullif(id % 500, 1)) AS key"
    )
    lookup_df = spark.range(known).selectExpr(
        "nullif(id % 390, 2) AS key", "-id AS rank", *EDGE_CASE_VALUES
    )
    expected_df = joins.lookup(df, lookup_df, ["key"])
    result_df = joins.packed_lookup(df, lookup_df, ["key"])
    assert result_df.dtypes == expected_df.dtypes
    assert as_text(result_df) == as_text(expected_df)


@pytest.mark.usefixtures("tiny_pieces")
@pytest.mark.parametrize("key", ["int(id)", "double(id)"])
def test_packed_lookup_matches_join_keys_of_different_types(spark, key):
    lookup_df = spark.range(100).selectExpr(f"{key} AS id", "id AS value")
    result_df = joins.packed_lookup(spark.range(100), lookup_df, ["id"])
    assert collect_rows(result_df) == [(i, i) for i in range(100)]


def test_packed_lookup_distributes_hot_key_across_partitions(spark, settings):
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "64"}
    )
    df = spark.range(4 * ROWS).selectExpr("id", "if(id % 2 = 0, 7, id) AS key")
    joined_df = joins.packed_lookup(
        df, spark.range(ROWS).selectExpr("id AS key"), ["key"]
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4 * ROWS
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)


def test_staging_deduplication_shuffles_fewer_bytes_than_row_shuffle(
    warehouse, raw, written
):
    pipeline = BatchPipeline(warehouse)
    baseline_df = models.build_staging(raw[BOOKINGS], BOOKINGS)
    pipeline.update_staging(BOOKINGS, raw[BOOKINGS])
    assert_same_table(pipeline.staging(BOOKINGS).read(), baseline_df)
    assert measure_shuffle_bytes(written["stg_bookings"]) < 0.7 * measure_shuffle_bytes(
        baseline_df
    )


@pytest.mark.usefixtures("tiny_pieces")
@pytest.mark.parametrize("keys", [["key"], ["key", "flag"], ["text"]])
@pytest.mark.parametrize("leading", ["amount", "text", "moment"])
def test_packed_deduplication_matches_spark_sort_order(spark, keys, leading):
    key_expr = "if(id % 11 = 0, 7, nullif(pmod(hash(id), 900), 1)) AS key"
    df = spark.range(3000).selectExpr("id", key_expr, *EDGE_CASE_VALUES)
    order_by = [leading, "flag", "day", "amount", "id"]
    expected_df = get_latest_per_key(df, keys, order_by)
    assert as_text(get_latest_stored_per_key(df, keys, order_by)) == as_text(
        expected_df
    )


def test_listing_refresh_shuffles_fewer_bytes_than_row_shuffle(warehouse, raw, written):
    pipeline = BatchPipeline(warehouse)
    pipeline.build(raw)
    written.clear()
    updates_df = raw[LISTINGS].withColumns(
        {"city": F.lit("Elsewhere"), "ingested_at": F.timestamp_seconds(F.lit(9))}
    )
    pipeline.build({LISTINGS: updates_df}, select=with_descendants("stg_listings"))
    assert set(written) == {"stg_listings", "silver_listings", "obt", "fact_bookings"}
    baseline_df = marts.one_big_table(
        *(pipeline.silver(entity).read() for entity in raw)
    )
    obt_df = pipeline.mart(marts.ONE_BIG_TABLE).read()
    assert_same_table(obt_df, baseline_df)
    assert collect_rows(obt_df.select("city").distinct()) == [(None,), ("Elsewhere",)]
    assert measure_shuffle_bytes(written["obt"]) < 0.6 * measure_shuffle_bytes(
        baseline_df
    )
