"""Tests for onboarding user-defined sources. The guest and payout data is synthetic."""

import json

import pytest

from lodgehouse.cli import main
from lodgehouse.plans.onboarding import Source, SourcePipeline
from tests.support import at, write_files, collect_rows

GUESTS = Source(
    "guests", "id", {"name": "string", "id": "int", "age": "int"}, tracked=["name"]
)
MONDAY = at("2025-03-03")
TUESDAY = at("2025-03-04")


@pytest.mark.parametrize("table", ["guests", "stg_guests", "guests_snapshot"])
def test_source_history_is_written_exactly_once_after_failure(
    warehouse, tmp_path, stop_after, table
):
    pipeline = SourcePipeline(warehouse, GUESTS)
    landing = tmp_path / "in"
    pipeline.run(
        write_files(landing, {"01/a.csv": "id,name,age\n1,Ann,30\n2,Bo,x\n?,Cy"}),
        MONDAY,
    )
    folder = write_files(landing, {"02/a.csv": "age,name,id\n31,Ann,01\n40,Bob,2"})
    stop_after(table)
    with pytest.raises(Exception, match="stopped"):
        pipeline.run(folder, TUESDAY)
    for _ in range(2):
        report_df = pipeline.run(folder, TUESDAY)
        assert collect_rows(report_df, "test_name", "failures") == [
            ("not_null", 1),
            ("unique", 0),
        ]
    assert (pipeline.raw.read().count(), pipeline.test_results.read().count()) == (5, 4)
    assert collect_rows(pipeline.current.read(), "id", "age") == [
        (None, None),
        (1, 31),
        (2, 40),
    ]
    assert collect_rows(pipeline.history.read().drop("ingested_at")) == [
        (1, "Ann", 30, "01/a.csv", MONDAY, None),
        (2, "Bo", None, "01/a.csv", MONDAY, TUESDAY),
        (2, "Bob", 40, "02/a.csv", TUESDAY, None),
    ]


def test_cli_supports_special_column_names_and_timestamp_strategy(warehouse, tmp_path):
    source_config = {
        "name": "payouts",
        "key": "payout.id",
        "fields": {"payout.id": "int"},
    }
    for day in ("2025-03-03", "2025-03-04"):
        (tmp_path / "payouts.json").write_text(json.dumps(source_config))
        folder = write_files(
            tmp_path / "in", {f"{day}.csv": "payout.id,net (€)\n1,9.5"}
        )
        args = [warehouse.root, str(tmp_path / "payouts.json"), folder, "--at", day]
        assert main(["onboard", *args, "--by-timestamp"]) == 0
    history_df = SourcePipeline(warehouse, Source(**source_config)).history.read()
    assert collect_rows(history_df, "payout_id", "valid_from") == [
        (1, MONDAY),
        (1, TUESDAY),
    ]


def test_invalid_source_config_is_rejected():
    with pytest.raises(ValueError, match="no field 'mood'"):
        Source("guests", "id", {"id": "int"}, ["mood"])
    with pytest.raises(ValueError, match="built-in"):
        Source("hosts", "id", {"id": "int"})
