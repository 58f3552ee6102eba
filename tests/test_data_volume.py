"""Tests for shuffle volume, write volume and file listing overhead. All data is synthetic."""

import threading
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from lodgehouse.entities import BOOKINGS, HOSTS
from lodgehouse.operators import joins, repeats
from lodgehouse.operators.frames import create_small_df
from lodgehouse.operators.history import with_validity
from lodgehouse.operators.incremental import get_latest_per_key
from lodgehouse.plans import marts, models
from lodgehouse.plans.batch import BatchPipeline
from lodgehouse.plans.stream import StreamPipeline
from lodgehouse.quality import reconcile
from lodgehouse.quality.statistics import compute_table_statistics
from lodgehouse.scratch import materialize
from lodgehouse.sources import csv_files, csv_headers
from lodgehouse.sources.tables import Table
from lodgehouse.streaming import flows, ingest
from tests.support import assert_same_table, at, write_files, make_raw_df, collect_rows

ROWS = 6000


@pytest.fixture(autouse=True)
def every_table_is_large(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def written(monkeypatch):
    """Capture the last DataFrame written to each table, keyed by table name."""
    dfs_by_table = {}
    original_publish = Table._publish

    def capture_and_publish(table, df, *args, **kwargs):
        dfs_by_table[table.name] = df
        return original_publish(table, df, *args, **kwargs)

    monkeypatch.setattr(Table, "_publish", capture_and_publish)
    return dfs_by_table


def count_shuffled_rows(df):
    def sum_shuffle_records(node):
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if name == "Exchange"
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize("filter_is_full", [False, True])
def test_reading_large_upserts_avoids_full_shuffle(
    spark, warehouse, monkeypatch, filter_is_full
):
    if filter_is_full:
        monkeypatch.setattr(joins, "MAX_FILTER_WORDS", 1)
    table = warehouse.table("t", key=["id", "if(id IS NULL, load > 0, NULL)"])
    expected = {}
    for load, ids in enumerate([range(ROWS), range(-ROWS, 20), range(-5, 5)]):
        df = spark.range(ids.start, ids.stop)
        table.upsert(
            df.selectExpr("nullif(id, 0) AS id", f"{load} AS load", "id = 3 _deleted")
        )
        expected |= {
            (key, key or load > 0): (key or None, load) for key in ids if key != 3
        }
    assert_same_table(
        table.read(), create_small_df(spark, expected.values(), "id long, load int")
    )
    assert filter_is_full or count_shuffled_rows(table.read()) < ROWS / 10


def test_staging_deduplication_avoids_full_shuffle(spark, warehouse, written):
    keys = [*map(str, range(ROWS)), None, None, *["7"] * 50, "8"]
    records = [
        {"booking_id": key, "nights_booked": str(i), "day": "2025-01-01"}
        for i, key in enumerate(keys)
    ]
    pipeline = BatchPipeline(warehouse)
    raw_df = materialize(make_raw_df(spark, BOOKINGS, records), "r")
    pipeline.update_staging(BOOKINGS, raw_df)
    assert_same_table(
        pipeline.staging(BOOKINGS).read(), models.build_staging(raw_df, BOOKINGS)
    )
    assert count_shuffled_rows(written["stg_bookings"]) < ROWS / 10


@pytest.mark.parametrize("differs", [False, True])
def test_reconciling_large_tables_avoids_full_shuffle(
    spark, warehouse, written, differs
):
    schema = "id long, a string, b string"
    common_df = spark.range(ROWS).selectExpr(
        "id", "string(id) AS a", "string(NULL) AS b"
    )
    extra_batch_rows = (
        [(-1, "x", None), (5, "5", None), (5, "5", None)] if differs else []
    )
    extra_stream_rows = [(-1, None, "x")] if differs else [(None, "x", "x")]
    batch_df = common_df.union(create_small_df(spark, extra_batch_rows, schema))
    stream_df = common_df.union(create_small_df(spark, extra_stream_rows, schema))
    diff_table = warehouse.table("differences")
    counts = reconcile.compare_paths(batch_df, stream_df, "id", diff_table)
    assert counts == ([ROWS + 3, ROWS + 1, 3, 1] if differs else [ROWS, ROWS, 0, 0])
    unmatched_rows = [(-1, None, "x", -1), (-1, "x", None, 1), (5, "5", None, 2)]
    assert collect_rows(diff_table.read()) == (unmatched_rows if differs else [])
    assert count_shuffled_rows(written["differences"]) < ROWS / 10


def test_upsert_latest_avoids_full_shuffle_and_accepts_late_rows(
    spark, warehouse, written
):
    df = spark.range(ROWS + 20).selectExpr(
        f"nullif(id % {ROWS}, 0) AS id", "timestamp_seconds(id) AS ingested_at"
    )
    table = warehouse.table("t", key=["id"])
    flows.upsert_latest(table, df.filter("id IS DISTINCT FROM 9"), ["ingested_at"])
    assert count_shuffled_rows(written["t"]) < ROWS / 10
    flows.upsert_latest(table, df, ["ingested_at"])
    assert_same_table(table.read(), get_latest_per_key(df, ["id"], ["ingested_at"]))


def test_stream_pipeline_uses_zstd_compression(spark, warehouse):
    raw_log = warehouse.raw(HOSTS)
    pipeline = StreamPipeline(warehouse)
    raw_log.append(
        make_raw_df(spark, HOSTS, [{"host_id": "1", "day": "2025-01-01"}] * 2)
    )
    pipeline.run({HOSTS: raw_log.read_stream()}, marts=[])
    assert collect_rows(pipeline.current(HOSTS), "host_id") == [(1,)]
    footers = map(pq.read_metadata, Path(warehouse.root).rglob("*.parquet"))
    assert {f.row_group(0).column(0).compression for f in footers if f.num_rows} == {
        "ZSTD"
    }


def test_stream_relists_only_large_files(warehouse, tmp_path, monkeypatch):
    listed_paths = []
    literal_path = csv_files.literal_path
    monkeypatch.setattr(
        csv_files, "literal_path", lambda p: listed_paths.append(p) or literal_path(p)
    )
    files = {"small.csv": "id\n1", "large.csv": "id\n" + ("2" * 999 + "\n") * 1100}
    ingest.ingest_files(
        warehouse.table("t"), write_files(tmp_path / "in", files), ["id"]
    )
    assert [Path(path).name for path in listed_paths] == ["large.csv"]
    counts_df = warehouse.table("t").read().groupBy("source_file").count()
    assert collect_rows(counts_df) == [("large.csv", 1100), ("small.csv", 1)]


def test_small_files_are_packed_into_few_partitions(
    spark, warehouse, tmp_path, settings
):
    cores = spark.sparkContext.defaultParallelism
    settings({"spark.sql.files.maxPartitionBytes": "4m"})
    files = {f"{i}.csv": f"id\n{i}" for i in range(8 * cores)}
    ingest.ingest_files(
        warehouse.table("t"), write_files(tmp_path / "in", files), ["id"]
    )
    stored_df = warehouse.table("t").read()
    assert stored_df.count() == len(files)
    assert len(stored_df.inputFiles()) <= 2 * cores
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None


@pytest.mark.parametrize(
    "setup", ["large files", "many headers", "store unknown to Arrow"]
)
def test_stream_rescued_data_is_consistent_across_read_strategies(
    warehouse, tmp_path, monkeypatch, setup
):
    # Synthetic files that are intentionally malformed.
    files = {
        "a [1] 5%+.csv": '\ufeff\r\n \nname,id,x\r\n\r\n"Lee, Bo",1,é\r\n\t\x01\n#,2,a\rb,c\n\\,"',
        "b/c.csv": "id\n\ufeff3\n\x004, \n\u00a0\n5\r\r\nid",
        "header.csv": "id,y",
        "empty.csv": "",
    }
    folder = write_files(tmp_path / "in", files)
    ingested_at = at("2025-01-01")
    Path(folder, "latin.csv").write_bytes(b"id,z\n6,caf\xe9\n7,\xff\xe2\x82\n")
    ingest.ingest_files(warehouse.table("usual"), folder, ["id", "name"], ingested_at)
    patches = {
        "large files": (csv_files, "SMALL_FILE_BYTES", 0),
        "many headers": (csv_files, "HEADER_BROADCAST_BYTES", 50),
        "store unknown to Arrow": (csv_headers, "ARROW_SCHEMES", {}),
    }
    monkeypatch.setattr(*patches[setup])
    ingest.ingest_files(warehouse.table("other"), folder, ["id", "name"], ingested_at)
    baseline_df = warehouse.table("usual").read()
    assert_same_table(baseline_df, warehouse.table("other").read())
    assert baseline_df.count() == 10
    assert collect_rows(baseline_df.filter("id = '1'"), "name", "_rescued_data") == [
        ("Lee, Bo", '{"x":"é"}')
    ]


def test_large_table_key_counts_are_exact_and_avoid_full_shuffle(spark, monkeypatch):
    # With this many keys in a single group, some fingerprints collide by chance.
    num_keys = 300_000
    monkeypatch.setattr(repeats, "GROUP_ROWS", 2 * num_keys)
    df = spark.range(num_keys + 10).selectExpr(
        f"string(nullif(id % {num_keys}, 0)) AS id",
        "timestamp '2025-01-01' AS ingested_at",
    )
    stats_df = compute_table_statistics({"full": df, "empty": df.filter("false")})
    assert collect_rows(stats_df) == [
        ("empty", "id", 0, 0, 0, 0, None),
        ("full", "id", num_keys + 10, 2, num_keys - 1, 9, at("2025-01-01")),
    ]
    assert count_shuffled_rows(stats_df) < num_keys / 10


def test_hidden_file_scan_runs_concurrently_with_ingestion(
    warehouse, tmp_path, monkeypatch
):
    barrier = threading.Barrier(2, timeout=30)

    def wrap_with_barrier(func):
        def wait_and_run(*args):
            barrier.wait()
            return func(*args)

        return wait_and_run

    for name in ("run_flow", "report_hidden"):
        monkeypatch.setattr(ingest, name, wrap_with_barrier(getattr(ingest, name)))
    folder = write_files(tmp_path / "in", {"a.csv": "id\n1", "_b.csv": "id\n2"})
    assert ingest.ingest_files(warehouse.table("t"), folder, ["id"]) == ["_b.csv"]
    assert collect_rows(warehouse.table("t").read(), "id") == [("1",)]


def test_wide_table_clusters_bookings_by_listing(spark):
    bookings_df = spark.range(ROWS).selectExpr(
        "id AS booking_id", "id % 200 AS listing_id"
    )
    listings_df = spark.range(200).selectExpr("id AS listing_id", "id % 7 AS host_id")
    hosts_df = spark.range(7).selectExpr("id AS host_id")
    wide_df = marts.with_listing_and_host(
        bookings_df, listings_df, hosts_df, joins.salted_lookup
    )
    listing_ids = [row.listing_id for row in wide_df.collect()]
    assert len(listing_ids) == ROWS
    assert sum(listing_ids[i] != listing_ids[i - 1] for i in range(ROWS)) == 200


def test_scd2_flow_shuffles_once_and_resolves_late_duplicates(
    spark, warehouse, written
):
    def make_changes_df(ids_df):
        return ids_df.selectExpr(
            "id % 500 AS key",
            f"timestamp_seconds(id % {ROWS} div 500) AS ingested_at",
            "id AS tie",
        )

    def append_and_run_flow(df):
        change_log.append(df)
        flows.scd2_flow(
            change_log.read_stream(), table, {"valid_to": "ingested_at"}, ["tie"]
        )

    change_log = warehouse.table("log")
    table = warehouse.table("t", key=["key", "ingested_at"])
    initial_df = make_changes_df(spark.range(ROWS + 20).filter("id != 1700"))
    append_and_run_flow(initial_df)
    assert count_shuffled_rows(written["t"]) < 1.1 * ROWS
    late_df = make_changes_df(
        create_small_df(spark, [(3,), (1700,), (ROWS + 900,)], "id long")
    )
    append_and_run_flow(late_df)
    versions_df = get_latest_per_key(
        initial_df.union(late_df), ["key", "ingested_at"], ["tie"]
    )
    assert_same_table(
        table.read(), with_validity(versions_df, "key").drop("valid_from")
    )


def test_stream_does_not_launch_parallel_listing_jobs(spark, warehouse, tmp_path):
    metrics = getattr(spark._jvm, "org.apache.spark.metrics.source.HiveCatalogMetrics")
    listing_jobs = metrics.METRIC_PARALLEL_LISTING_JOB_COUNT()
    count_before = listing_jobs.getCount()
    files = {f"{i}.csv": f"id,x\n{i},y" for i in range(100)}
    ingest.ingest_files(
        warehouse.table("t"), write_files(tmp_path / "in", files), ["id"]
    )
    assert listing_jobs.getCount() == count_before
    assert collect_rows(warehouse.table("t").read(), "_rescued_data") == [
        ('{"x":"y"}',)
    ] * len(files)
    assert spark.conf.get("spark.sql.sources.ignoreDataLocality", None) is None


def test_stream_uses_scratch_folder_from_session_config(spark, tmp_path):
    options = {"spark.checkpoint.dir": str(tmp_path / "scratch")}
    session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession(), options
    )
    table = Table(session, tmp_path / "t")
    ingest.ingest_files(table, write_files(tmp_path / "in", {"a.csv": "id\n1"}), ["id"])
    assert collect_rows(table.read(), "id") == [("1",)]
    assert any((tmp_path / "scratch").iterdir())
