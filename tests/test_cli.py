"""End-to-end CLI tests, from CSV landing files to marts."""

import re
import shutil

import pytest

from lodgehouse.cli import main
from lodgehouse.plans.end_to_end import run_pipeline
from lodgehouse.sources.warehouse import BRONZE, GOLD, SNAPSHOTS, SOURCE, Warehouse
from tests.support import at, write_files, collect_rows

INITIAL_FILES = {
    "hosts/1.csv": "host_id,host_name\n7,Ann Lee\n",
    "listings/1.csv": "listing_id,host_id,city\n1,7,Oslo\n",
    "bookings/1.csv": "booking_id,listing_id,nights_booked,booking_amount\nb1,1,3,90.5\n",
}
CITY_UPDATE_FILES = {"listings/2.csv": "city,listing_id,host_id,floor\nBergen,1,7,4\n"}


@pytest.fixture
def landing(tmp_path):
    write_files(tmp_path / "landing", INITIAL_FILES)
    return tmp_path / "landing"


def run(*args):
    return main([str(arg) for arg in args])


def read_obt_rows(warehouse):
    obt_df = warehouse.table("obt", GOLD).read()
    return collect_rows(obt_df, "booking_id", "total_amount", "city", "host_name")


def read_city_history(warehouse):
    return collect_rows(
        warehouse.table("listings_snapshot", SNAPSHOTS).read(), "city", "valid_to"
    )


def test_run_succeeds_despite_warnings_and_fails_on_errors(warehouse, landing, capsys):
    assert run("run", warehouse.root, landing) == 0
    assert "warn" in capsys.readouterr().out
    assert read_obt_rows(warehouse) == [("b1", 271.5, "Oslo", "Ann_Lee")]

    write_files(landing, {"hosts/2.csv": "host_id\nunknown\n"})
    assert run("run", warehouse.root, landing) == 1
    assert run("test", warehouse.root) == 1


def test_individual_pipeline_and_repair_commands(warehouse, landing, capsys):
    run("run", warehouse.root, landing, "--at", "2025-01-01")
    write_files(landing, CITY_UPDATE_FILES)
    run("ingest", warehouse.root, landing, "--tables", "listings", "--at", "2025-01-02")
    run("build", warehouse.root, "--start", "stg_listings")
    run("snapshot", warehouse.root, "--at", "2025-01-03")
    assert read_obt_rows(warehouse) == [("b1", 271.5, "Bergen", "Ann_Lee")]
    assert read_city_history(warehouse) == [
        ("Bergen", None),
        ("Oslo", at("2025-01-03")),
    ]
    assert run("test", warehouse.root, "--business-rules", "--snapshots") == 0
    assert {"relationship", "versions_adjoin"} <= set(
        re.findall(r"\w+", capsys.readouterr().out)
    )

    run("backfill", warehouse.root, "listings")
    assert read_city_history(warehouse) == [
        ("Bergen", None),
        ("Oslo", at("2025-01-02")),
    ]
    run("promote", warehouse.root, "listings", "floor", "int")
    assert collect_rows(warehouse.table("stg_listings", BRONZE).read(), "floor") == [
        (4,)
    ]

    run("withdraw", warehouse.root, "listings", "2025-01-02")
    run("build", warehouse.root)
    capsys.readouterr()
    run("show", warehouse.root, "gold.fact_bookings", "--where", "listing_id = 1")
    assert "Oslo" in capsys.readouterr().out


def test_batch_and_stream_results_match_for_loaded_exports(
    spark, warehouse, tmp_path, capsys
):
    exports = {"hosts.csv": "host_id,host_name\n7,Ann Lee"}
    run("load", warehouse.root, write_files(tmp_path / "exports", exports))
    write_files(tmp_path / "increments", INITIAL_FILES)
    for entity in ("listings", "bookings"):
        run("append", warehouse.root, entity, tmp_path / "increments" / entity)
    run("stream", warehouse.root, tmp_path / "streamed")
    assert read_obt_rows(Warehouse(spark, tmp_path / "streamed")) == [
        ("b1", 271.5, "Oslo", "Ann_Lee")
    ]

    run("build", warehouse.root)
    run("compare", warehouse.root, tmp_path / "streamed")
    assert "|obt|1|1|0|0|" in capsys.readouterr().out.replace(" ", "")


def test_exports_with_missing_columns_are_accepted(warehouse, tmp_path):
    exports = {
        f"{name}s.csv": f"{name}_id\n1" for name in ("host", "listing", "booking")
    }
    run("load", warehouse.root, write_files(tmp_path / "in", exports))
    run("build", warehouse.root)
    run("promote", warehouse.root, "listings", "floor", "int")
    assert run("test", warehouse.root) == 0
    assert run("query", "schema_drift_report", warehouse.root) == 0
    assert read_obt_rows(warehouse) == [("1", None, None, None)]


def test_build_fails_on_invalid_cast_only_in_strict_mode(warehouse, tmp_path):
    run(
        "load",
        warehouse.root,
        write_files(tmp_path / "in", {"hosts.csv": "host_id\nseven"}),
    )
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        run("build", warehouse.root, "--only", "stg_hosts", "--strict")
    run("build", warehouse.root, "--only", "stg_hosts", "--full-refresh")
    assert [table.name for table in warehouse.tables()] == ["stg_hosts", "hosts"]


def test_sql_and_named_queries_run_against_warehouse(
    spark, warehouse, landing, tmp_path
):
    def run_and_read_output(*args):
        output_path = str(tmp_path / args[0])
        run(*args, "--output", output_path)
        return spark.read.parquet(output_path)

    run("run", warehouse.root, landing, "--at", "2025-01-01")
    statement = "SELECT city FROM obt WHERE nights_booked >= :nights AND host_ingested_at < :day"
    parameters = '{"nights": 3, "day": "2025-01-02"}'
    cities_df = run_and_read_output(
        "sql", warehouse.root, statement, "--parameters", parameters
    )
    assert collect_rows(cities_df) == [("Oslo",)]
    multi_night_df = run_and_read_output(
        "query", "flag_filter", warehouse.root, "--parameters", '{"flag": 1}'
    )
    assert collect_rows(multi_night_df, "booking_id") == [("b1",)]


def test_folders_listed_by_compact_are_safe_to_delete(warehouse, landing, capsys):
    run("run", warehouse.root, landing)
    run("run", warehouse.root, write_files(landing, CITY_UPDATE_FILES))
    capsys.readouterr()
    run("compact", warehouse.root)
    unused_folders = capsys.readouterr().out.splitlines()
    assert f"{warehouse.root}/silver/silver_listings/table_commit=2" in unused_folders
    for folder in unused_folders:
        assert folder.startswith(f"{warehouse.root}/")
        shutil.rmtree(folder)

    run(
        "run",
        warehouse.root,
        write_files(landing, {"hosts/2.csv": "host_id,host_name\n7,Bo"}),
    )
    assert read_obt_rows(warehouse) == [("b1", 271.5, "Bergen", "Bo")]
    run("tables", warehouse.root)
    assert "|snapshots/hosts_snapshot|2|" in capsys.readouterr().out.replace(" ", "")


def test_files_arriving_during_interrupted_run_are_not_lost(
    warehouse, landing, stop_before
):
    stop_before("obt")
    with pytest.raises(OSError, match="stopped"):
        run_pipeline(warehouse, str(landing), at("2025-01-01"))
    run_pipeline(warehouse, write_files(landing, CITY_UPDATE_FILES), at("2025-01-01"))
    assert warehouse.table("listings", SOURCE).read().count() == 1
    run_pipeline(warehouse, str(landing), at("2025-01-02"))
    assert read_obt_rows(warehouse) == [("b1", 271.5, "Bergen", "Ann_Lee")]


def test_queries_are_listed_and_run(spark, folders, tmp_path, capsys):
    run("queries")
    assert "host_scorecard: Each host's listings" in capsys.readouterr().out
    run("query", "preview_rows", folders["sample"], "--output", tmp_path / "result")
    assert spark.read.parquet(str(tmp_path / "result")).count() == 7


@pytest.mark.parametrize(("flags", "versions"), [([], 1), (["--by-timestamp"], 2)])
def test_unchanged_record_creates_version_only_with_timestamp_strategy(
    warehouse, landing, flags, versions
):
    for day in ("2025-01-01", "2025-01-02"):
        write_files(landing, {f"listings/{day}.csv": INITIAL_FILES["listings/1.csv"]})
        run("ingest", warehouse.root, landing, "--at", day)
        run("build", warehouse.root)
        run("snapshot", warehouse.root, "--at", day, *flags)
    assert len(read_city_history(warehouse)) == versions
