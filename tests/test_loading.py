"""Tests for batch and streaming CSV ingestion. The malformed files are synthetic."""

import json
import os

import pytest

from lodgehouse.entities import HOSTS
from lodgehouse.plans import loads
from lodgehouse.plans.batch import BatchPipeline
from lodgehouse.quality.profiles import extract_rescued_values
from lodgehouse.sources import csv_files, csv_headers
from lodgehouse.sources.warehouse import SOURCE
from lodgehouse.streaming.ingest import ingest_files, get_ingest_progress, ingest_tables
from tests.support import at, write_files, collect_rows

FIELDS = ["id", "name"]
MONDAY = at("2025-03-03")
TUESDAY = at("2025-03-04")
WEDNESDAY = at("2025-03-05")


@pytest.mark.parametrize("setup", ["usual", "many headers", "store unknown to Arrow"])
def test_columns_are_matched_by_name_and_read_as_strings(
    spark, tmp_path, monkeypatch, setup
):
    if setup == "many headers":
        monkeypatch.setattr(csv_files, "HEADER_BROADCAST_BYTES", 150)
    if setup == "store unknown to Arrow":
        monkeypatch.setattr(csv_headers, "ARROW_SCHEMES", {})
    files = {
        "plain.csv": 'id,name\n007, Ann \n2,"Lee, Bo"\n3,""\n4\nid,name',
        "swapped [1] (a+b) 5%.csv": "\ufeff\r\nname,id\r\n\r\nCy,5\r\n  \r\n",
        "lacking.csv": "id\n6\n6\n",
        "header only.csv": "id,name\n",
        "empty.csv": "",
        "stray.csv.tmp": "id,name\n9,x\n",
    }
    df = csv_files.read_csv(spark, write_files(tmp_path, files), FIELDS)
    assert collect_rows(df) == [
        ("007", " Ann ", None, "plain.csv"),
        ("2", "Lee, Bo", None, "plain.csv"),
        ("3", None, None, "plain.csv"),
        ("4", None, None, "plain.csv"),
        ("5", "Cy", None, "swapped [1] (a+b) 5%.csv"),
        ("6", None, None, "lacking.csv"),
        ("6", None, None, "lacking.csv"),
        ("id", "name", None, "plain.csv"),
    ]


def test_header_applies_to_every_split_of_a_large_file(spark, tmp_path, settings):
    content = "name,id\n" + "".join(f"n{i},{i:05}\r\n" for i in range(5000))
    folder = write_files(tmp_path, {"large.csv": content})
    df = csv_files.read_csv(spark, folder, FIELDS)
    # Headers have already been read; the result must not depend on how the file is split.
    settings({"spark.sql.files.maxPartitionBytes": "4096"})
    assert df.selectExpr("spark_partition_id()").distinct().count() > 10
    assert collect_rows(df, *FIELDS) == [(f"{i:05}", f"n{i}") for i in range(5000)]


def test_unknown_columns_and_extra_values_are_rescued(spark, tmp_path):
    content = "host_id,Host_Name,note,note\n1,Ann,x,y,,z\n2,,,\n"
    folder = write_files(tmp_path, {"a.csv": content})
    df = csv_files.read_csv(spark, folder, list(HOSTS.fields))
    (_, first_rescued), (_, second_rescued) = collect_rows(
        df, "host_id", "_rescued_data"
    )
    expected = [("Host_Name", "Ann"), ("note", "x"), ("note", "y"), ("_c5", "z")]
    assert json.loads(first_rescued, object_pairs_hook=list) == expected
    assert second_rescued is None
    rescued_df = extract_rescued_values({HOSTS: df})
    assert collect_rows(rescued_df, "field_name", "field_value") == sorted(expected)


def test_load_exports_overwrites_data_and_schema(warehouse, tmp_path):
    first_export = {
        "hosts/a.csv": "id,name\n1,Ann\n",
        "hosts/b.csv": "id,age\n2,30\n",
        "tags.csv": "tag\nx",
    }
    loads.load_exports(warehouse, write_files(tmp_path / "first", first_export), MONDAY)
    hosts = warehouse.table("hosts", SOURCE)
    assert collect_rows(hosts.read(), "id", "name", "age") == [
        ("1", "Ann", None),
        ("2", None, "30"),
    ]

    second_export = {"hosts/c.csv": "key\n3"}
    loads.load_exports(
        warehouse, write_files(tmp_path / "second", second_export), TUESDAY
    )
    assert hosts.read().columns == ["key", "ingested_at", "source_file"]
    assert collect_rows(hosts.read()) == [("3", TUESDAY, "c.csv")]
    assert collect_rows(warehouse.table("tags", SOURCE).read()) == [
        ("x", MONDAY, "tags.csv")
    ]


def test_load_exports_preserves_ambiguous_and_special_header_names(warehouse, tmp_path):
    content = "city,City,a.b `c`,source_file,\nOslo,Bø,1,f,😀\nOslo\n"
    files = {"odd/a.csv": content, "none/x.bak": ""}
    tables = loads.load_exports(warehouse, write_files(tmp_path / "in", files))
    assert collect_rows(loads.summarize_exports(tables)) == [
        ("odd", "", 2, 1, 1, 1),
        ("odd", "City", 2, 1, 1, 2),
        ("odd", "a.b `c`", 2, 1, 1, 1),
        ("odd", "city", 2, 2, 1, 8),
        ("odd", "source_file", 2, 1, 1, 1),
    ]


def test_files_without_headers_are_rejected(warehouse, tmp_path):
    folder = write_files(tmp_path / "in", {"t/a.csv": "1,2\n", "t/b.csv": "3,4\n"})
    with pytest.raises(ValueError, match="do they have headers"):
        loads.load_exports(warehouse, folder, max_columns=3)


def test_append_rejects_files_with_unknown_columns_and_keeps_existing_rows(
    warehouse, tmp_path
):
    files = {
        "good.csv": "host_name,host_id\nAnn,1,surplus\n",
        "bad.csv": "host_id,mood\n2,\n",
    }
    folder = write_files(tmp_path / "in", files)
    loads.append_increments(warehouse, HOSTS, folder, MONDAY)
    rejected_df = loads.append_increments(warehouse, HOSTS, folder, TUESDAY)
    assert collect_rows(rejected_df, "source_file", "unknown_columns") == [
        ("bad.csv", ["mood"])
    ]
    stored_df = warehouse.table("hosts", SOURCE).read()
    assert collect_rows(stored_df, "host_id", "ingested_at") == [
        ("1", MONDAY),
        ("1", TUESDAY),
    ]


def test_ingest_reads_each_path_once_regardless_of_file_age(warehouse, tmp_path):
    table = warehouse.table("t")
    landing = tmp_path / "in"
    ingest_files(
        table, write_files(landing, {"a.csv": "id\n1", "b.csv": ""}), FIELDS, MONDAY
    )
    write_files(
        landing, {"a.csv": "id\n2", "b.csv": "id\n3", "late {copy}.csv": "id\n4"}
    )
    os.utime(landing / "late {copy}.csv", (10**9, 10**9))
    ingest_files(table, str(landing), FIELDS, TUESDAY)
    ingest_files(table, str(landing), FIELDS, WEDNESDAY)
    assert collect_rows(table.read(), "id", "ingested_at") == [
        ("1", MONDAY),
        ("4", TUESDAY),
    ]


def test_glob_characters_in_file_names_do_not_cause_duplicates(warehouse, tmp_path):
    table = warehouse.table("t")
    landing = tmp_path / "in"
    ingest_files(table, write_files(landing, {"a1.csv": "id\n1"}), FIELDS)
    files = {
        "a[1].csv": "id\n2",
        "{b}*.csv": "id\n3",
        "c.csv": "id\n4",
        "march/c.csv": "id\n5",
    }
    ingest_files(table, write_files(landing, files), FIELDS)
    assert collect_rows(table.read(), "id") == [(digit,) for digit in "12345"]


def test_ingest_reuses_schema_from_first_run(warehouse, tmp_path):
    table = warehouse.table("t")
    ingest_files(table, write_files(tmp_path / "in", {}), ["id"], MONDAY)
    ingest_files(
        table,
        write_files(tmp_path / "in", {"a.csv": "id,name\n1,Ann"}),
        FIELDS,
        TUESDAY,
    )
    assert collect_rows(table.read()) == [("1", '{"name":"Ann"}', TUESDAY, "a.csv")]


@pytest.mark.parametrize("stop", ["stop_before", "stop_after"])
def test_ingest_loads_each_file_exactly_once_after_failure(
    warehouse, tmp_path, request, stop
):
    folder = write_files(tmp_path / "in", {"a.csv": "id\n1"})
    request.getfixturevalue(stop)("t")
    with pytest.raises(Exception, match="stopped"):
        ingest_files(warehouse.table("t"), folder, FIELDS)
    ingest_files(
        warehouse.table("t"), write_files(tmp_path / "in", {"b.csv": "id\n2"}), FIELDS
    )
    assert collect_rows(warehouse.table("t").read(), "id") == [("1",), ("2",)]


def test_tables_are_ingested_independently_and_report_progress(warehouse, tmp_path):
    files = {
        "hosts/a.csv": "host_id\n1\n2,x",
        "hosts/b.csv": "host_id\n",
        "listings/a.bak": "x",
    }
    landing = write_files(tmp_path / "in", files)
    tables = ingest_tables(warehouse, landing, ["hosts", "listings"], MONDAY)
    progress_df = get_ingest_progress(tables, MONDAY)
    assert collect_rows(progress_df) == [
        ("hosts", 1, 2, 1, 0),
        ("listings", 0, 0, 0, None),
    ]


def test_raw_table_accepts_export_then_streaming_ingest_then_append(
    warehouse, tmp_path
):
    export = {"hosts.csv": "host_id,host_name\n1,Ann"}
    loads.load_exports(warehouse, write_files(tmp_path / "export", export), MONDAY)
    landing_files = {"hosts/a.csv": "host_id,mood\n2,calm"}
    ingest_tables(
        warehouse, write_files(tmp_path / "landing", landing_files), ["hosts"], TUESDAY
    )
    increment = write_files(
        tmp_path / "increment", {"b.csv": "host_id,response_rate\n3,90"}
    )
    loads.append_increments(warehouse, HOSTS, increment, WEDNESDAY)
    stored_df = warehouse.raw(HOSTS).read()
    assert collect_rows(
        stored_df, "host_id", "host_name", "response_rate", "_rescued_data"
    ) == [
        ("1", "Ann", None, None),
        ("2", None, None, '{"mood":"calm"}'),
        ("3", None, "90", None),
    ]


def test_new_source_schema_is_inferred_from_first_files(warehouse, tmp_path):
    file_batches = [
        {"guests/none.bak": ""},
        {"guests/a.csv": "id,ID\n1,x", "guests/b.csv": "id\n2"},
        {"guests/c.csv": "ID,mood,id\ny,calm,3"},
    ]
    for files in file_batches:
        (table,) = ingest_tables(
            warehouse, write_files(tmp_path / "in", files), ["guests"]
        )
    assert collect_rows(table.read(), "id", "ID_", "_rescued_data") == [
        ("1", "x", None),
        ("2", None, None),
        ("3", "y", '{"mood":"calm"}'),
    ]


def test_backdated_load_is_rejected(warehouse, tmp_path):
    landing = write_files(tmp_path / "in", {"hosts/a.csv": "host_id\n1"})
    ingest_tables(warehouse, landing, ["hosts"], TUESDAY)
    with pytest.raises(ValueError, match="already holds a load"):
        ingest_tables(warehouse, landing, ["hosts"], MONDAY)
    with pytest.raises(ValueError, match="already holds a load"):
        loads.append_increments(warehouse, HOSTS, f"{landing}/hosts", MONDAY)


def test_progress_is_reported_for_table_loaded_only_from_export(warehouse, tmp_path):
    export = write_files(tmp_path / "export", {"hosts.csv": "host_id\n1"})
    loads.load_exports(warehouse, export, MONDAY)
    landing = write_files(tmp_path / "in", {"hosts/a.bak": ""})
    tables = ingest_tables(warehouse, landing, ["hosts"], TUESDAY)
    assert collect_rows(get_ingest_progress(tables, TUESDAY)) == [
        ("hosts", 0, 0, 0, None)
    ]


def test_special_characters_and_long_lines_are_preserved(spark, tmp_path):
    names = [
        "# no comment",
        "back\\",
        "nul\0",
        "a\rb",
        "\uffff",
        " \x01a",
        'in"side',
        "x" * 2**21,
    ]
    content = (
        "\x01\n" * 9000 + "name," + "y" * 9000 + "\n" + "\n".join([*names, '"q""d"'])
    )
    df = csv_files.read_csv(spark, write_files(tmp_path, {"a.csv": content}), ["name"])
    assert collect_rows(df, "name") == sorted((name,) for name in (*names, 'q"d'))


def test_data_lines_are_scanned_once_and_never_shuffled(
    spark, tmp_path, settings, capsys
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    csv_files.read_csv(
        spark, write_files(tmp_path, {"a.csv": "id\n1"}), FIELDS
    ).explain()
    plan = capsys.readouterr().out
    assert [
        plan.count(node) for node in ("Scan csv", "BroadcastExchange", "Exchange")
    ] == [1, 1, 1]
    assert "BuildRight" in plan and "Sort" not in plan


def test_ingest_tracks_files_by_relative_path_and_reports_hidden_files(
    warehouse, tmp_path, caplog
):
    hidden = [".a.csv", "_drafts/a.csv", "d1/_a.csv", "d1/_x=1.csv"]
    files = dict.fromkeys(
        ["d1/a.csv", "d2/e [1]/a.csv", "d1/_SUCCESS", *hidden], "id\n1"
    )
    table = warehouse.table("t")
    skipped = ingest_files(table, write_files(tmp_path / "in", files), FIELDS, MONDAY)
    assert collect_rows(table.read(), "source_file") == [
        ("d1/a.csv",),
        ("d2/e [1]/a.csv",),
    ]
    assert collect_rows(get_ingest_progress([table], MONDAY), "files") == [(2,)]
    assert skipped == [".a.csv", "_drafts", "d1/_a.csv", "d1/_x=1.csv"]
    assert all(name in caplog.text for name in skipped)


@pytest.mark.parametrize("batch_bytes", [1, 10**6])
def test_inferred_schema_does_not_depend_on_batch_size(
    warehouse, tmp_path, batch_bytes
):
    folder = write_files(tmp_path / "in", {"a.csv": "id,x\n1,a", "b.csv": "id,y\n2,b"})
    ingest_files(warehouse.table("t"), folder, batch_bytes=batch_bytes)
    stored_df = warehouse.table("t").read()
    assert collect_rows(stored_df, "id", "x", "y") == [
        ("1", "a", None),
        ("2", None, "b"),
    ]


def test_rows_are_never_loaded_at_or_below_staging_watermark(warehouse, tmp_path):
    pipeline = BatchPipeline(warehouse)
    for host_id, ingested_at in enumerate([MONDAY, MONDAY, TUESDAY], start=1):
        landing = write_files(
            tmp_path / "in", {f"hosts/{host_id}.csv": f"host_id\n{host_id}"}
        )
        ingest_tables(warehouse, landing, ["hosts"], ingested_at)
        pipeline.update_staging(HOSTS, warehouse.raw(HOSTS))
    assert collect_rows(pipeline.staging(HOSTS).read(), "host_id") == [(1,), (2,), (3,)]
    with pytest.raises(ValueError, match="staged up to"):
        loads.append_increments(warehouse, HOSTS, f"{landing}/hosts", TUESDAY)
