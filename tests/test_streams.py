"""Streaming results do not depend on arrival order, batch boundaries, restarts or replays.

Tests that use ``feed`` ingest the edge-case ("awkward") dataset in three out-of-order batches,
inject a failure during the second, and compare the final result with the reference SQL over the
full dataset. An additional scenario runs the job on bucketed tables without failures.
"""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lodgehouse.entities import BOOKINGS, ENTITIES, HOSTS, LISTINGS
from lodgehouse.functions.money import with_combined_revenue
from lodgehouse.operators.frames import create_small_df
from lodgehouse.plans.marts import FACT_BOOKINGS, ONE_BIG_TABLE
from lodgehouse.plans.stream import StreamPipeline
from lodgehouse.queries.inputs import read_current
from lodgehouse.queries.statements import statement
from lodgehouse.sources.datasets import Dataset
from lodgehouse.sources.tables import Table
from lodgehouse.sources.warehouse import Warehouse
from lodgehouse.streaming import bookings, change_feed
from lodgehouse.streaming.flows import BATCH_ID, append_flow, upsert_latest
from lodgehouse.streaming.price_alerts import price_alerts
from tests.support import assert_same_table, at, make_raw_df, collect_rows, run_sql

NUM_BATCHES = 3
INPUT_TABLES = ["raw_bookings", "raw_listings", "raw_hosts", "listing_changes"]


@pytest.fixture(params=["stop_before", "stop_after", "bucketed"])
def trial(request):
    return request.param


@pytest.fixture
def target(spark, tmp_path, trial, tiny_buckets):
    """Return the warehouse that the job under test writes to."""
    return Warehouse(
        spark, tmp_path / "target", buckets=3 if trial == "bucketed" else 0
    )


@pytest.fixture
def feed(request, spark, folders, tmp_path, trial):
    """Return a function that runs a job after each batch, failing it once per ``fail_on`` table."""
    inject_failure = None if trial == "bucketed" else request.getfixturevalue(trial)

    def run_in_batches(job, *fail_on):
        dataset = Dataset(spark, tmp_path / "growing")
        for batch_index in range(NUM_BATCHES):
            for name in INPUT_TABLES:
                full_table = pq.read_table(f"{folders['awkward']}/{name}.parquet")
                batch = full_table.take(
                    list(range(batch_index, len(full_table), NUM_BATCHES))
                )
                pq.write_to_dataset(batch, f"{dataset.folder}/{name}.parquet")
            for table_name in fail_on if inject_failure and batch_index == 1 else ():
                inject_failure(table_name)
                with pytest.raises(Exception, match="stopped"):
                    job(dataset)
            result = job(dataset)
        return result

    return run_in_batches


@pytest.fixture
def check(folders):
    """Return a function that checks a result against reference SQL on the full edge-case data."""
    return lambda df, name: assert_same_table(
        df, run_sql(folders["awkward"], statement(name))
    )


def test_stream_pipeline_matches_reference_sql(target, feed, check):
    fail_on = ["bronze_bookings", "silver_bookings", "obt"]
    feed(lambda dataset: StreamPipeline(target).run(dataset.raw_streams()), *fail_on)
    pipeline = StreamPipeline(target)
    for name, entity in ENTITIES.items():
        check(pipeline.bronze(entity).read(), f"typed_{name}")
        check(pipeline.current(entity), f"current_{name}")
    check(pipeline.history(LISTINGS), "listing_versions")
    check(pipeline.history(HOSTS), "host_versions")
    check(pipeline.mart(FACT_BOOKINGS).read(), "stream_fact_bookings")
    check(pipeline.mart(ONE_BIG_TABLE).read(), "stream_one_big_table")
    check(pipeline.expectations(), "row_expectations")
    update_counts = pipeline.expectation_counts.read()
    assert update_counts.count() == 7 * NUM_BATCHES
    current_counts = update_counts.filter(
        f"table_name LIKE 'bronze%' OR update_no = {NUM_BATCHES}"
    )
    sums = (F.sum(name).alias(name) for name in ("passed_rows", "failed_rows"))
    check(
        current_counts.groupBy("table_name", "expectation").agg(*sums),
        "row_expectations",
    )


def test_custom_expectations_are_counted_per_update_and_not_on_replay(spark, warehouse):
    custom_expectations = {"bronze_bookings": {"long": F.col("nights_booked") > 2}}
    custom_expectations["obt"] = {"long": "nights_booked > 2"}
    pipeline = StreamPipeline(warehouse, custom_expectations)
    for entity, log in warehouse.raw_logs().items():
        log.append(make_raw_df(spark, entity, []))
    for day, nights in [("01", {"a": "1", "b": "x"}), ("02", {"a": "5"}), ("03", {})]:
        load = {"day": f"2025-01-{day}"}
        records = [
            load | {"booking_id": key, "nights_booked": n} for key, n in nights.items()
        ]
        warehouse.raw(BOOKINGS).append(make_raw_df(spark, BOOKINGS, records))
        streams = {
            entity: log.read_stream() for entity, log in warehouse.raw_logs().items()
        }
        pipeline.run(streams, dimensions=False)
    counts = (
        pipeline.expectation_counts.read()
        .filter("expectation = 'long'")
        .drop("expectation")
    )
    assert collect_rows(counts) == [
        (1, "bronze_bookings", 0, 2),
        (1, "obt", 0, 2),
        (2, "bronze_bookings", 1, 0),
        (2, "obt", 1, 1),
    ]
    with pytest.raises(ValueError, match="takes no expectations"):
        StreamPipeline(warehouse, {"bookings": {}})


def test_change_feed_current(target, feed, check):
    def job(dataset):
        return change_feed.apply_to_current(
            target, LISTINGS, dataset.stream("listing_changes")
        )

    check(feed(job, "listings_feed_current"), "change_feed_current")


def test_change_feed_history(target, feed, check):
    def job(dataset):
        return change_feed.apply_to_history(
            target, LISTINGS, dataset.stream("listing_changes")
        )

    value_columns = ["listing_id", "change_seq", "host_id", "city", "price_per_night"]
    history_df = feed(job, "listings_feed_history")
    validity_columns = ["valid_from", "valid_to", "end_seq", "deleted"]
    check(history_df.select(*value_columns, *validity_columns), "change_feed_history")


def test_deduplicate_bookings(target, feed, check):
    def job(dataset):
        return bookings.deduplicate_bookings(target, dataset.raw_stream(BOOKINGS))

    check(feed(job, "distinct_booking_records").read(), "distinct_booking_records")


def test_enrich_bookings(spark, folders, target, feed, check):
    dimensions = read_current(spark, folders["awkward"], LISTINGS, HOSTS)

    def job(dataset):
        return bookings.enrich_bookings(
            target, dataset.raw_stream(BOOKINGS), *dimensions
        )

    check(feed(job, "enriched_bookings").read(), "enriched_bookings")


def test_update_daily_revenue(target, feed, check):
    def job(dataset):
        return bookings.daily_revenue(target, dataset.raw_stream(BOOKINGS))

    totals_df = feed(job, "daily_revenue_bookings", "daily_revenue").read()
    check(with_combined_revenue(totals_df), "daily_revenue")


def test_buffer_early_bookings(target, feed, check):
    def job(dataset):
        streams = dataset.raw_stream(BOOKINGS), dataset.raw_stream(LISTINGS)
        return bookings.buffer_early_bookings(target, *streams)

    check(feed(job, "listing_arrivals", "early_bookings").read(), "early_bookings")


def test_update_price_alerts(target, feed, check):
    def job(dataset):
        return price_alerts(target, dataset.raw_stream(LISTINGS))

    check(feed(job, "price_alert_versions", "price_alerts").read(), "price_alerts")


def test_backlog_is_processed_in_multiple_micro_batches(spark, warehouse):
    source = warehouse.table("source")
    sink = warehouse.table("copy")
    for start in range(3):
        source.append(spark.range(start, start + 1, numPartitions=1))
    append_flow(source.read_stream(batch_bytes=1), sink)
    assert [commit.rows for commit in sink.commits()] == [1, 1, 1]


def test_append_flow_fails_when_sink_checkpoint_is_missing(spark, warehouse):
    source = warehouse.table("source")
    sink = warehouse.table("copy")
    source.append(spark.range(1))
    sink.append(spark.range(1), {BATCH_ID: 4})
    with pytest.raises(FileNotFoundError, match="lost its checkpoint"):
        append_flow(source.read_stream(), sink)


def test_in_order_batch_is_upserted_without_reading_table(
    spark, warehouse, monkeypatch
):
    table = warehouse.table("t", key=["id"])
    with monkeypatch.context() as patch:
        patch.delattr(Table, "read")
        for day in ("2025-01-01", "2025-01-02"):
            batch_df = create_small_df(
                spark, [(1, at(day))], "id int, ingested_at timestamp"
            )
            upsert_latest(table, batch_df, ["ingested_at"])
    assert collect_rows(table.read()) == [(1, at("2025-01-02"))]


def test_late_change_splits_validity_interval_and_does_not_become_current(
    spark, warehouse
):
    source = warehouse.table("source")
    pipeline = StreamPipeline(warehouse)
    for day in ("2025-01-01", "2025-01-03", "2025-01-02"):
        source.append(
            make_raw_df(spark, HOSTS, [{"host_id": "1", "host_name": day, "day": day}])
        )
        pipeline.run({HOSTS: source.read_stream()}, marts=())
    assert collect_rows(pipeline.current(HOSTS), "host_name") == [("2025-01-03",)]
    assert collect_rows(pipeline.history(HOSTS), "valid_from", "valid_to") == [
        (at("2025-01-01"), at("2025-01-02")),
        (at("2025-01-02"), at("2025-01-03")),
        (at("2025-01-03"), None),
    ]


def test_ties_across_batches_are_broken_by_raw_host_name(spark, warehouse):
    source = warehouse.table("source")
    pipeline = StreamPipeline(warehouse)
    # A space sorts before X, but the underscore that replaces it in the silver layer sorts after.
    for name in ("Ann Lee", "AnnXLee"):
        record = {"host_id": "1", "host_name": name, "day": "2025-01-01"}
        source.append(make_raw_df(spark, HOSTS, [record]))
        pipeline.run({HOSTS: source.read_stream()}, marts=())
    assert collect_rows(pipeline.current(HOSTS), "host_name") == [("AnnXLee",)]
    assert collect_rows(pipeline.history(HOSTS), "host_name") == [("AnnXLee",)]
