"""Tables commit atomically, upsert by key and store commit metadata (``notes``) with their data."""

import random

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from lodgehouse.operators.frames import create_small_df
from lodgehouse.sources import tables
from lodgehouse.sources.storage import Storage
from lodgehouse.sources.warehouse import GOLD
from tests.support import at, sort_nulls_first, collect_rows


@pytest.fixture
def frame(spark):
    return lambda *rows: create_small_df(spark, rows, "id int, text string")


def reopen_table(table):
    """Reload the table from storage, as a new process would."""
    return tables.Table(table.spark, table.path)


def test_table_path_uses_given_layer_or_default(warehouse):
    assert warehouse.table("t", GOLD).path == f"{warehouse.root}/gold/t"
    assert warehouse.table("t").path == f"{warehouse.root}/default/t"


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(FileNotFoundError, match="has not been built"):
        warehouse.table("t").read()


def test_replace_overwrites_data_and_schema_without_affecting_existing_readers(
    warehouse, frame
):
    table = warehouse.table("t")
    table.replace(frame((1, "a")))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id + 1 AS other"))
    assert reopen_table(table).read().columns == ["other"]
    assert collect_rows(table.read()) == [(2,)]
    assert collect_rows(snapshot_df) == [(1, "a")]
    assert table.unused_folders() == [f"{table.path}/table_commit=1"]


def test_append_keeps_duplicates_and_rejects_schema_mismatch(warehouse, frame):
    table = warehouse.table("t")
    table.append(frame((1, "a")))
    table.append(frame((1, "a")).select("text", "id"))
    with pytest.raises(ValueError, match="id:bigint, id:int"):
        table.append(frame((2, "b")).withColumn("id", F.col("id").cast("bigint")))
    assert collect_rows(table.read()) == [(1, "a"), (1, "a")]


@pytest.mark.usefixtures("tiny_buckets")
@pytest.mark.parametrize("buckets", [0, 3])
def test_upserts_and_deletes_match_reference_dict(
    spark, tmp_path, monkeypatch, buckets
):
    monkeypatch.setattr(tables, "MAX_UNFOLDED_COMMITS", 3)
    table = tables.Table(spark, tmp_path / "it's 100% odd" / "t", ["id"], buckets)
    expected, rng = {}, random.Random(5)
    for step in range(9):
        keys = rng.sample([None, *range(12)], 13 if step == 0 else 3)
        batch = [(key, f"v{step}", rng.random() < 0.3) for key in keys]
        table.upsert(
            create_small_df(spark, batch, "id int, text string, _deleted boolean")
        )
        expected |= {key: None if deleted else text for key, text, deleted in batch}
        live_rows = sort_nulls_first(
            (key, text) for key, text in expected.items() if text
        )
        assert collect_rows(reopen_table(table).read()) == live_rows
        assert len(table.commits()) <= 4

    keys_df = create_small_df(spark, [(None,), (3,), (3,), (4,)], "id int")
    assert collect_rows(table.read(keys_df)) == [
        row for row in live_rows if row[0] in (None, 3, 4)
    ]
    table.upsert(create_small_df(spark, live_rows[:1], "id int, text string"))
    reopen_table(table).compact()
    assert [commit.buckets for commit in table.commits()] == [buckets]
    assert collect_rows(table.read()) == live_rows


def test_table_is_bucketed_after_reaching_size_threshold(spark, tmp_path):
    table = tables.Table(spark, tmp_path / "t", ["id"], buckets=2)
    for count, buckets in [(10, 0), (1_500_000, 2)]:
        table.upsert(spark.range(count).withColumn("value", F.xxhash64("id")))
        assert [(commit.rows, commit.buckets) for commit in table.commits()] == [
            (count, buckets)
        ]


@pytest.mark.usefixtures("tiny_buckets")
def test_bucketed_table_accepts_empty_first_upsert(spark, tmp_path, frame):
    table = tables.Table(spark, tmp_path / "t", ["id"], buckets=3)
    table.upsert(frame())
    assert table.read().isEmpty()
    assert table.read(frame((1, "a")).select("id")).isEmpty()
    table.upsert(frame((1, "a")))
    assert collect_rows(table.read()) == [(1, "a")]


def test_task_retry_does_not_duplicate_rows_or_metrics(spark, warehouse):
    if "," not in spark.sparkContext.master:
        pytest.skip("this session does not retry tasks")

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    table = warehouse.table("t")
    df = spark.range(0, 50_000, numPartitions=2).mapInArrow(
        fail_first_attempt, "id bigint"
    )
    assert table.append(df, {"even": F.count_if(F.col("id") % 2 == 0)}) == 50_000
    assert table.notes == {"even": 25_000}
    assert table.read().count() == 50_000


def test_upsert_writes_only_incoming_rows(warehouse, frame):
    table = warehouse.table("t", key=["id"])
    table.upsert(frame(*((key, "old") for key in range(100))))
    table.upsert(frame((5, "new")))
    table.upsert(frame())
    assert [commit.rows for commit in table.commits()] == [100, 1]


def test_merge_schema_fills_missing_columns_with_nulls(warehouse, frame):
    table = warehouse.table("t")
    table.append(frame((1, "a")))
    table.append(frame((2, "b")).withColumnRenamed("text", "note"), merge_schema=True)
    with pytest.raises(ValueError, match="id:int, id:string"):
        table.append(frame((3, "c")).selectExpr("text AS id"), merge_schema=True)
    assert collect_rows(table.read(), "id", "text", "note") == [
        (1, "a", None),
        (2, None, "b"),
    ]


def test_incremental_reads_skip_older_commit_folders(spark, warehouse):
    def upsert_batch(day, *keys):
        rows = [(key, at(f"2025-01-0{day}")) for key in keys]
        table.upsert(create_small_df(spark, rows, "id int, ingested_at timestamp"))
        return table.version, table.high_water_mark

    table = warehouse.table("t", key=["id"])
    version, watermark = upsert_batch(2, *range(10))
    upsert_batch(4, 1, 2)
    upsert_batch(3, 2)
    assert upsert_batch(1, 3)[1] == at("2025-01-04")

    newer_rows = [(1, at("2025-01-04")), (2, at("2025-01-03"))]
    assert collect_rows(table.read_after(watermark)) == newer_rows
    assert collect_rows(table.read_since(version)) == [
        *newer_rows,
        (3, at("2025-01-01")),
    ]
    assert not any(
        "table_commit=1" in path for path in table.read_after(watermark).inputFiles()
    )
    assert table.read_after(table.high_water_mark).isEmpty()
    assert table.read_since(table.version).isEmpty()

    table.compact()
    assert collect_rows(table.read_after(watermark)) == newer_rows
    assert table.read_since(version).count() == 10


def test_sql_reads_current_rows_by_table_name_and_binds_parameters(warehouse, frame):
    table = warehouse.table("stays", GOLD, ["id"])
    table.upsert(frame((1, "a"), (2, "b")))
    table.upsert(frame((2, "c")))
    warehouse.table("unrelated").append(frame())
    assert [table.name for table in warehouse.tables()] == ["unrelated", "stays"]
    result_df = warehouse.sql("SELECT text FROM Stays WHERE id >= :least", {"least": 2})
    assert collect_rows(result_df) == [("c",)]
    assert not warehouse.spark.catalog.dropTempView("unrelated")


def test_commit_metadata_is_computed_per_write_and_carried_forward(warehouse, frame):
    table = warehouse.table("t")
    table.append(frame((1, "a"), (7, "b")), {"top": F.max("id"), "owner": "ops"})
    table.append(frame((3, "c")), {"top": F.max("id")})
    assert reopen_table(table).notes == {"top": 3, "owner": "ops"}


def test_failed_write_leaves_table_unchanged(warehouse, frame, stop_before):
    table = warehouse.table("t", key=["id"])
    table.upsert(frame((1, "a")), {"mark": 1})
    with pytest.raises(Exception, match="broken row"):
        table.upsert(
            frame((1, "b")).withColumn(
                "text", F.raise_error("broken row").cast("string")
            )
        )
    stop_before("t")
    with pytest.raises(OSError, match="stopped"):
        table.upsert(frame((1, "c")), {"mark": 2})
    assert collect_rows(table.read()) == [(1, "a")]
    assert table.notes == {"mark": 1}


def test_two_writers_cannot_commit_the_same_version(spark, tmp_path):
    storage = Storage(spark, str(tmp_path))
    for name in ("first", "second"):
        storage.make_folder(f"{tmp_path}/{name}")
    storage.rename_folder(f"{tmp_path}/first", f"{tmp_path}/taken")
    with pytest.raises(FileExistsError):
        storage.rename_folder(f"{tmp_path}/second", f"{tmp_path}/taken")


def test_keyed_and_append_only_tables_reject_incompatible_operations(warehouse, frame):
    keyed = warehouse.table("keyed", key=["id"])
    append_only = warehouse.table("plain")
    keyed.upsert(frame((1, "a")))
    with pytest.raises(ValueError, match="has a key"):
        warehouse.table("keyed").append(frame((1, "b")))
    with pytest.raises(ValueError, match="updated in place"):
        keyed.read_stream()
    with pytest.raises(ValueError, match="has no key"):
        append_only.upsert(frame((1, "b")))
    with pytest.raises(ValueError, match="another key"):
        warehouse.table("keyed", key=["text"]).upsert(frame((1, "b")))
