"""Queries that run the streaming pipeline over the input tables and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgehouse.entities import BOOKINGS, HOSTS, LISTINGS, Entity
from lodgehouse.functions.money import with_combined_revenue
from lodgehouse.plans.batch import with_ancestors
from lodgehouse.plans.marts import FACT_BOOKINGS, ONE_BIG_TABLE, Mart
from lodgehouse.plans.stream import StreamPipeline
from lodgehouse.queries.inputs import create_pipeline
from lodgehouse.sources.datasets import Dataset
from lodgehouse.sources.warehouse import Warehouse
from lodgehouse.streaming import bookings, change_feed
from lodgehouse.streaming.price_alerts import price_alerts


def stream_bronze_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze bookings, with each raw row cast and appended exactly once."""
    return _build_bronze_pipeline(spark, data_dir, BOOKINGS).bronze(BOOKINGS).read()


def stream_bronze_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze listings, with each raw row cast and appended exactly once."""
    return _build_bronze_pipeline(spark, data_dir, LISTINGS).bronze(LISTINGS).read()


def stream_bronze_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze hosts, with each raw row cast and appended exactly once."""
    return _build_bronze_pipeline(spark, data_dir, HOSTS).bronze(HOSTS).read()


def scd1_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of each booking, with its total amount."""
    return _build_current(spark, data_dir, BOOKINGS)


def scd1_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of each listing, with its price tag."""
    return _build_current(spark, data_dir, LISTINGS)


def scd1_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of each host, with a cleaned name and a response tag."""
    return _build_current(spark, data_dir, HOSTS)


def scd2_dim_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 listing history, with one version per listing and load."""
    return _build_history(spark, data_dir, LISTINGS)


def scd2_dim_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 host history, with one version per host and load."""
    return _build_history(spark, data_dir, HOSTS)


def stream_fact_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from the streaming pipeline's current-state tables."""
    return _build_mart(spark, data_dir, FACT_BOOKINGS)


def stream_one_big_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide table from the streaming pipeline's current-state tables."""
    return _build_mart(spark, data_dir, ONE_BIG_TABLE)


def row_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passing and failing rows for each id expectation on the bronze tables and marts."""
    pipeline = StreamPipeline(Warehouse.in_scratch(spark))
    pipeline.run(Dataset(spark, data_dir).raw_streams(), dimensions=False)
    return pipeline.expectations()


def change_feed_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed in sequence order and return the current listings."""
    changes_df = Dataset(spark, data_dir).stream("listing_changes")
    return change_feed.apply_to_current(
        Warehouse.in_scratch(spark), LISTINGS, changes_df
    )


def change_feed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build listing host, city and price history from the change feed. Deletes close versions."""
    changes_df = Dataset(spark, data_dir).stream("listing_changes")
    return change_feed.apply_to_history(
        Warehouse.in_scratch(spark), LISTINGS, changes_df
    ).select(
        "listing_id",
        "change_seq",
        "host_id",
        "city",
        "price_per_night",
        "valid_from",
        "valid_to",
        "end_seq",
        "deleted",
    )


def stream_dedup_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate re-sent records in the bookings stream."""
    raw_stream = Dataset(spark, data_dir).raw_stream(BOOKINGS)
    return bookings.deduplicate_bookings(Warehouse.in_scratch(spark), raw_stream).read()


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate bookings, cancellations and revenue by booking date."""
    raw_stream = Dataset(spark, data_dir).raw_stream(BOOKINGS)
    return with_combined_revenue(
        bookings.daily_revenue(Warehouse.in_scratch(spark), raw_stream).read()
    )


def stream_enrich_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each incoming booking with its current listing and host from the silver tables."""
    dataset = Dataset(spark, data_dir)
    pipeline = create_pipeline(spark)
    required_models = with_ancestors("silver_listings") | with_ancestors("silver_hosts")
    pipeline.build(dataset.raw_logs(LISTINGS, HOSTS), required_models)
    listings_df, hosts_df = (
        pipeline.silver(entity).read() for entity in (LISTINGS, HOSTS)
    )
    raw_stream = dataset.raw_stream(BOOKINGS)
    return bookings.enrich_bookings(
        pipeline.warehouse, raw_stream, listings_df, hosts_df
    ).read()


def stream_early_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bookings that arrived before their listing, whether released or still buffered."""
    streams = Dataset(spark, data_dir).raw_streams(BOOKINGS, LISTINGS)
    return bookings.buffer_early_bookings(
        Warehouse.in_scratch(spark), *streams.values()
    ).read()


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listing versions whose price at least doubled or halved."""
    raw_stream = Dataset(spark, data_dir).raw_stream(LISTINGS)
    return price_alerts(Warehouse.in_scratch(spark), raw_stream).read()


def _build_bronze_pipeline(
    spark: SparkSession, data_dir: str, entity: Entity
) -> StreamPipeline:
    pipeline = StreamPipeline(Warehouse.in_scratch(spark))
    pipeline.update_bronze(entity, Dataset(spark, data_dir).raw_stream(entity))
    return pipeline


def _build_current(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    pipeline = _build_bronze_pipeline(spark, data_dir, entity)
    pipeline.update_silver(entity)
    return pipeline.current(entity)


def _build_history(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    pipeline = _build_bronze_pipeline(spark, data_dir, entity)
    pipeline.update_dimension(entity)
    return pipeline.history(entity)


def _build_mart(spark: SparkSession, data_dir: str, mart: Mart) -> DataFrame:
    pipeline = StreamPipeline(Warehouse.in_scratch(spark))
    pipeline.run(
        Dataset(spark, data_dir).raw_streams(*mart.inputs), (mart,), dimensions=False
    )
    return pipeline.mart(mart).read()
