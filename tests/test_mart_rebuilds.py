"""Tests for rebuilding marts after some of their inputs change. All data is synthetic."""

import pytest
from pyspark.sql import functions as F

from lodgehouse.entities import BOOKINGS, HOSTS, LISTINGS
from lodgehouse.operators import joins
from lodgehouse.operators.frames import with_missing_columns
from lodgehouse.plans import models
from lodgehouse.plans.batch import BatchPipeline, with_descendants
from lodgehouse.plans.marts import FACT_BOOKINGS, MARTS, ONE_BIG_TABLE
from lodgehouse.plans.stream import StreamPipeline
from lodgehouse.sources.tables import DELETED, Table
from tests.support import assert_same_table, collect_rows
from tests.test_data_volume import count_shuffled_rows

ROWS = 4000

# Some bookings and listings have a null ID or reference a parent that has not been loaded.
FIELDS = {
    BOOKINGS: (
        "string(nullif(id, 5)) AS booking_id",
        "string(nullif(id % 410, 0)) AS listing_id",
    ),
    LISTINGS: (
        "string(nullif(id, 0)) AS listing_id",
        "string((id + load) % 22) AS host_id",
        "concat('City ', load) AS city",
    ),
    HOSTS: ("string(id) AS host_id", "string(id + load) AS response_rate"),
}
COUNTS = {BOOKINGS: ROWS, LISTINGS: 400, HOSTS: 20}


@pytest.fixture(autouse=True)
def nothing_is_broadcast(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def make_raw_load(spark, entity, ids, load_number):
    df = spark.range(ids.start, ids.stop, ids.step, 1).withColumn(
        "load", F.lit(load_number)
    )
    audit_exprs = "timestamp_seconds(load) AS ingested_at", "'a.csv' AS source_file"
    return with_missing_columns(
        df.selectExpr(*FIELDS[entity], *audit_exprs), entity.raw_schema
    )


def make_silver_rows(spark, entity, ids, load_number):
    return models.add_derived_columns(
        models.cast_raw(make_raw_load(spark, entity, ids, load_number), entity), entity
    )


def build_pipeline(pipeline):
    for entity, count in COUNTS.items():
        pipeline.silver(entity).upsert(
            make_silver_rows(pipeline.spark, entity, range(count), 1)
        )
    pipeline.marts.rebuild()
    return pipeline


def assert_up_to_date(pipeline, marts=MARTS):
    for mart in marts:
        input_dfs = (pipeline.silver(entity).read() for entity in mart.inputs)
        expected_df = mart.build(*input_dfs, join=joins.lookup)
        excluded_columns = mart.batch_only if pipeline.marts.streamed else ()
        assert_same_table(
            pipeline.mart(mart).read(), expected_df.drop(*excluded_columns)
        )


def test_small_listing_refresh_rewrites_both_marts_and_shuffles_few_bookings(
    spark, warehouse, monkeypatch
):
    written, original_replace = {}, Table.replace

    def spy_replace(table, df, notes=None):
        written[table.name] = df
        return original_replace(table, df, notes)

    monkeypatch.setattr(Table, "replace", spy_replace)
    pipeline = BatchPipeline(warehouse)
    pipeline.build(
        {
            entity: make_raw_load(spark, entity, range(n), 1)
            for entity, n in COUNTS.items()
        }
    )
    updates_df = make_raw_load(spark, LISTINGS, range(0, 410, 45), 2)
    pipeline.build({LISTINGS: updates_df}, select=with_descendants("stg_listings"))
    assert_up_to_date(pipeline)
    for mart in MARTS:
        assert [(c.number, c.rows) for c in pipeline.mart(mart).commits()] == [
            (2, ROWS)
        ]
    assert count_shuffled_rows(written["obt"]) < ROWS / 10


@pytest.mark.parametrize("path", [BatchPipeline, StreamPipeline])
def test_marts_reflect_listing_upserts_and_deletes_despite_filter_false_positives(
    spark, warehouse, monkeypatch, path
):
    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", 1)
    pipeline = build_pipeline(path(warehouse))
    listings = pipeline.silver(LISTINGS)
    listings.upsert(make_silver_rows(spark, LISTINGS, range(390, 405), 2))
    listings.upsert(
        make_silver_rows(spark, LISTINGS, range(5), 1).withColumn(DELETED, F.lit(True))
    )
    pipeline.marts.rebuild([FACT_BOOKINGS])
    assert_up_to_date(pipeline, [FACT_BOOKINGS])
    listings.upsert(make_silver_rows(spark, LISTINGS, range(4, 8), 3))
    pipeline.marts.rebuild()
    assert_up_to_date(pipeline)


@pytest.mark.parametrize("entity", [BOOKINGS, HOSTS], ids=lambda entity: entity.name)
def test_marts_reflect_changes_to_listings_and_another_input(spark, warehouse, entity):
    pipeline = build_pipeline(BatchPipeline(warehouse))
    pipeline.silver(LISTINGS).upsert(
        make_silver_rows(spark, LISTINGS, range(50, 55), 2)
    )
    pipeline.silver(entity).upsert(make_silver_rows(spark, entity, range(10, 15), 2))
    pipeline.marts.rebuild()
    assert_up_to_date(pipeline)


def test_marts_drop_listings_removed_by_overwrite(spark, warehouse):
    pipeline = build_pipeline(BatchPipeline(warehouse))
    pipeline.silver(LISTINGS).replace(make_silver_rows(spark, LISTINGS, range(300), 1))
    pipeline.marts.rebuild()
    assert_up_to_date(pipeline)


@pytest.mark.parametrize(("column", "always"), [("city", True), ("retired", False)])
def test_full_refresh_or_schema_change_does_not_reuse_stored_mart(
    spark, warehouse, column, always
):
    pipeline = build_pipeline(BatchPipeline(warehouse))
    obt_table = pipeline.mart(ONE_BIG_TABLE)
    obt_table.replace(obt_table.read().withColumn(column, F.lit("outdated")))
    pipeline.silver(LISTINGS).upsert(
        make_silver_rows(spark, LISTINGS, range(50, 55), 2)
    )
    pipeline.marts.rebuild(always=always)
    assert_up_to_date(pipeline, [ONE_BIG_TABLE])
    assert collect_rows(obt_table.read().select("city").distinct()) == [
        (None,),
        ("City 1",),
        ("City 2",),
    ]
