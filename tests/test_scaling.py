"""Tests for the query plan properties needed to scale to large and skewed inputs."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lodgehouse.entities import BOOKINGS
from lodgehouse.operators.joins import lookup, salted_lookup
from lodgehouse.plans.batch import BatchPipeline
from lodgehouse.plans.marts import FACT_BOOKINGS
from lodgehouse.plans.stream import StreamPipeline
from lodgehouse.quality.statistics import compute_table_statistics
from lodgehouse.queries import (
    batch_path,
    data_quality,
    exploration,
    reports,
    stream_path,
)
from lodgehouse.queries.inputs import before_cutoff, run_full_build, read_raw
from lodgehouse.queries.statements import statement
from lodgehouse.scratch import scratch_path
from lodgehouse.sources.datasets import Dataset
from lodgehouse.sources.tables import Table
from lodgehouse.sources.warehouse import Warehouse
from tests.support import assert_same_table, run_sql

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(capsys, settings):
    """Return a function that executes a DataFrame and returns its final physical plan."""
    settings({"spark.sql.maxMetadataStringLength": "1000"})

    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half the rows share one hot key."""
    return spark.range(0, 80_000, numPartitions=16).selectExpr(
        "id", "if(id % 2 = 0, 7, id) AS key"
    )


def get_largest_partition_fraction(df):
    sizes = (
        df.groupBy(F.spark_partition_id()).agg(F.count("*"), F.max("value")).collect()
    )
    return max(size[1] for size in sizes) / sum(size[1] for size in sizes)


def test_salting_spreads_hot_key_across_partitions(spark, skewed, settings):
    settings({**NO_BROADCAST, "spark.sql.adaptive.enabled": "false"})
    settings({"spark.sql.shuffle.partitions": "32"})
    lookup_df = spark.range(80_000).selectExpr("id AS key", "-id AS value")
    assert get_largest_partition_fraction(skewed.join(lookup_df, "key", "left")) > 0.5
    assert (
        get_largest_partition_fraction(salted_lookup(skewed, lookup_df, ["key"])) < 0.1
    )


def test_lookup_splits_hot_key_even_when_joining_to_an_aggregate(skewed, settings):
    settings(NO_BROADCAST)
    settings({"spark.sql.shuffle.partitions": "32"})
    settings({"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k"})
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"})
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = skewed.withColumn("value", F.xxhash64("id"))
    counts_df = skewed.groupBy("key").count()
    assert get_largest_partition_fraction(df.join(counts_df, "key")) > 0.5
    assert get_largest_partition_fraction(lookup(df, counts_df, ["key"], "inner")) < 0.1


@pytest.mark.parametrize(
    ("query", "key"),
    [
        (exploration.latest_per_key, "booking_id"),
        (reports.top_listings_per_city, "country"),
    ],
)
def test_window_group_limit_is_applied_before_shuffle(
    spark, folders, plan_of, query, key
):
    plan = plan_of(query(spark, folders["sample"]))
    assert re.search(rf"WindowGroupLimit \[{key}.*Partial", plan)


def test_incremental_staging_read_uses_one_filtered_scan(
    spark, folders, warehouse, plan_of
):
    pipeline = BatchPipeline(warehouse)
    raw_df = read_raw(spark, folders["sample"], BOOKINGS)
    pipeline.update_staging(BOOKINGS, before_cutoff(raw_df))
    high_water_mark = pipeline.staging(BOOKINGS).high_water_mark
    pipeline.update_staging(BOOKINGS, raw_df)
    plan = plan_of(pipeline.staging(BOOKINGS).read_after(high_water_mark))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(ingested_at", plan)
    assert not re.search("Join|Exchange", plan)


@pytest.mark.usefixtures("tiny_buckets")
@pytest.mark.parametrize("wanted_keys", [None, 5])
def test_bucketed_table_is_not_shuffled_for_upserts_or_key_lookups(
    spark, tmp_path, settings, plan_of, wanted_keys
):
    settings(NO_BROADCAST)
    table = Table(
        spark, tmp_path / "t", ["id", "if(id IS NULL, load, NULL)"], buckets=4
    )
    for load_id, num_rows in enumerate([1000, 10]):
        table.upsert(
            spark.range(num_rows).selectExpr(
                "nullif(id, 0) AS id", f"{load_id} AS load"
            )
        )
    keys = spark.range(wanted_keys) if wanted_keys else None
    # Spark only uses a bucketed scan when it avoids a shuffle.
    assert re.search(
        r"Bucketed: true, DataFilters: \[isnotnull\(id", plan_of(table.read(keys))
    )
    assert table.read(keys).count() == (4 if wanted_keys else 1001)


@pytest.mark.usefixtures("tiny_buckets")
def test_key_tests_use_bucketing_and_leave_catalog_unchanged(spark, tmp_path, plan_of):
    table = Table(spark, tmp_path / "t", ["id"], buckets=4)
    existing = spark.catalog.listTables()
    for num_rows in (1000, 10):
        table.upsert(spark.range(num_rows))
        table.compact()
        statistics = compute_table_statistics({"t": table.read()})
        assert "hashpartitioning" not in plan_of(statistics)
        assert statistics.first()["distinct_keys"] == 1000
    assert spark.catalog.listTables() == existing


def test_bucketing_is_enabled_only_with_many_shuffle_partitions(
    spark, tmp_path, settings
):
    assert Warehouse(spark, tmp_path).buckets == 0
    settings({"spark.sql.shuffle.partitions": "4000"})
    assert Warehouse(spark, tmp_path).buckets == 4000


def test_columns_used_only_as_tiebreakers_are_pruned(spark, folders, plan_of):
    plan = plan_of(data_quality.orphan_keys(spark, folders["sample"]))
    assert not re.search("booking_date|city|host_name", plan)


@pytest.mark.parametrize("data", ["awkward", "empty"])
@pytest.mark.parametrize(
    ("query", "name"),
    [
        (batch_path.fact_bookings, "fact_bookings"),
        (batch_path.one_big_table, "one_big_table"),
        (batch_path.listings_snapshot, "listings_snapshot"),
        (stream_path.stream_enrich_bookings, "enriched_bookings"),
    ],
)
def test_results_match_reference_sql_with_broadcast_disabled(
    spark, folders, settings, data, query, name
):
    settings(NO_BROADCAST)
    assert_same_table(
        query(spark, folders[data]), run_sql(folders[data], statement(name))
    )


def test_facts_derived_from_wide_table_match_reference_sql(
    spark, folders, settings, warehouse
):
    settings(NO_BROADCAST)
    stream_pipeline = StreamPipeline(warehouse)
    stream_pipeline.run(
        Dataset(spark, folders["awkward"]).raw_streams(), dimensions=False
    )
    results = {
        "fact_bookings": run_full_build(spark, folders["awkward"])
        .mart(FACT_BOOKINGS)
        .read(),
        "stream_fact_bookings": stream_pipeline.mart(FACT_BOOKINGS).read(),
        "row_expectations": stream_pipeline.expectations(),
    }
    for name, df in results.items():
        assert_same_table(df, run_sql(folders["awkward"], statement(name)))


@pytest.mark.parametrize(
    "query",
    [
        reports.revenue_rollup,
        reports.host_scorecard,
        reports.overlapping_stays,
        reports.bookings_as_of,
        reports.listing_host_timeline,
        data_quality.fan_out_check,
        data_quality.load_audit,
    ],
)
def test_reports_avoid_nested_loop_joins_and_python_udfs(
    spark, folders, plan_of, settings, query
):
    settings(NO_BROADCAST)
    plan = plan_of(query(spark, folders["sample"]))
    assert not re.search("Broadcast|Cartesian|Python|_rescued_data", plan)


def test_scratch_path_uses_checkpoint_dir_and_requires_it_on_a_cluster(spark):
    assert scratch_path(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir"))
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=cluster_context), "x")
