"""Data quality checks fail on invalid input and pass on valid input. Bad values are synthetic."""

import pytest
from pyspark.sql import functions as F

from lodgehouse.entities import BOOKINGS, ENTITIES, HOSTS, LISTINGS
from lodgehouse.operators.frames import create_small_df
from lodgehouse.plans import models
from lodgehouse.quality import (
    checks,
    load_monitor,
    quarantine,
    reconcile,
    rules,
    statistics,
)
from lodgehouse.queries import data_quality
from lodgehouse.sources.datasets import Dataset
from tests.support import assert_same_table, at, make_raw_df, collect_rows


def test_all_key_tests_run_and_all_errors_are_raised_together(spark):
    dirty_df = create_small_df(
        spark, [(1,), (1,), (1,), (2,), (None,), (None,)], "id int"
    )
    tables = {"dirty": dirty_df, "clean": dirty_df.filter("id = 2")}
    report = statistics.build_key_test_report(
        statistics.compute_table_statistics(tables)
    )
    assert collect_rows(report) == [
        ("clean", "not_null", "id", 0, "pass"),
        ("clean", "unique", "id", 0, "pass"),
        ("dirty", "not_null", "id", 2, "error"),
        ("dirty", "unique", "id", 1, "error"),
    ]
    expected_message = "not_null on dirty.id: 2; unique on dirty.id: 1"
    with pytest.raises(checks.DataTestError, match=expected_message):
        checks.raise_on_errors(report)

    key_tests = [
        check(name, "id")
        for name in tables
        for check in (checks.not_null, checks.unique)
    ]
    assert_same_table(checks.run_tests(key_tests, tables), report)


def test_accepted_values_and_relationship_tests_ignore_nulls(spark):
    child_rows = [(1, "ok"), (2, "OK"), (2, None), (None, "odd")]
    tables = {
        "child": create_small_df(spark, child_rows, "parent_id int, state string"),
        "parent": create_small_df(spark, [(1,), (1,), (None,)], "parent_id int"),
    }
    tests = [
        checks.accepted_values("child", "state", ["ok"], checks.WARN),
        checks.relationship("child", "parent_id", "parent"),
        checks.fail_where("parent", "negative", "parent_id", "parent_id < 0"),
    ]
    assert collect_rows(
        checks.run_tests(tests, tables), "test_name", "failures", "status"
    ) == [
        ("accepted_values", 2, "warn"),
        ("negative", 0, "pass"),
        ("relationship", 2, "error"),
    ]
    with pytest.raises(ValueError, match="severity"):
        checks.run_tests([checks.not_null("child", "state", "warning")], tables)


def test_snapshot_tests_detect_each_integrity_violation(spark):
    day1, day2, day3 = (at(f"2025-01-0{day}") for day in (1, 2, 3))
    versions = {
        "sound": [("a", day1, day2), (None, day2, None)],
        "open twice": [("a", day1, None), ("b", day2, None)],
        "never open": [("a", day1, day2)],
        "gap": [("a", day1, day2), ("b", day3, None)],
        "overlap": [("a", day1, day3), ("b", day2, None)],
        "repeat": [(None, day1, day2), (None, day2, None)],
        "stale": [("old", day1, None)],
    }
    current = {key: rows[-1][0] for key, rows in versions.items()} | {
        "stale": "new",
        None: "x",
    }
    null_columns = {name: F.lit(None) for name in HOSTS.tracked if name != "host_name"}
    snapshot_df = create_small_df(
        spark,
        [(key, *version) for key, rows in versions.items() for version in rows],
        "host_id string, host_name string, valid_from timestamp, valid_to timestamp",
    )
    silver_df = create_small_df(
        spark, current.items(), "host_id string, host_name string"
    )
    tables = {"hosts_snapshot": snapshot_df, "silver_hosts": silver_df}
    tables = {name: df.withColumns(null_columns) for name, df in tables.items()}

    failing_keys = {
        test.test_name: [
            key for (key,) in collect_rows(test.failing_rows(tables).select("host_id"))
        ]
        for test in rules.snapshot_tests(HOSTS)
    }
    assert failing_keys == {
        "one_open_version": ["never open", "open twice"],
        "versions_adjoin": ["gap", "open twice", "overlap"],
        "versions_differ": ["repeat"],
        "matches_silver": ["never open", "stale"],
    }


@pytest.mark.parametrize("data", ["awkward", "empty"])
def test_pipeline_snapshots_pass_integrity_checks(spark, folders, data):
    report = data_quality.snapshot_integrity(spark, folders[data])
    assert collect_rows(report, "failures", "status") == [(0, "pass")] * 8


def test_load_monitor_flags_prices_in_cents_but_not_one_expensive_listing(spark):
    prices = {day: ["50", "100", "200", "0", "$9", None] for day in range(1, 6)}
    prices |= {6: ["400"], 7: ["5000", "20000"], 8: ["100"]}
    records = [
        {"price_per_night": p, "day": f"2025-01-0{d}"}
        for d in prices
        for p in prices[d]
    ]
    flagged = load_monitor.detect_anomalous_loads(
        {LISTINGS: make_raw_df(spark, LISTINGS, records)}
    )
    assert collect_rows(
        flagged, "ingested_at", "column_name", "measured_rows", "typical_value"
    ) == [(at("2025-01-07"), "price_per_night", 2, pytest.approx(10_000))]


def test_low_amounts_warn_but_do_not_fail(spark, caplog):
    amounts = [" 199.99", "200", "x", None]
    records = [{"booking_amount": amount, "day": "2025-01-01"} for amount in amounts]
    raw_df = make_raw_df(spark, BOOKINGS, records)
    assert collect_rows(rules.warn_of_low_amounts(raw_df), "booking_amount") == [
        (" 199.99",)
    ]
    checks.raise_on_errors(
        checks.run_tests([rules.low_amount_test()], {"raw_bookings": raw_df})
    )
    assert caplog.messages == [
        "1 raw bookings have an amount below 200",
        "low_amount on raw_bookings.booking_amount: 1",
    ]


def test_every_row_is_either_clean_or_quarantined(spark, warehouse, folders):
    raw_df = Dataset(spark, folders["awkward"]).raw(HOSTS)
    clean, quarantined = quarantine.quarantine_invalid_rows(warehouse, HOSTS, raw_df)
    assert clean.read().count() > 0
    assert quarantined.read().schema == raw_df.schema
    combined_df = clean.read().union(models.cast_raw(quarantined.read(), HOSTS))
    assert_same_table(combined_df, models.cast_raw(raw_df, HOSTS))


def test_strict_validation_fails_before_writing_to_clean_table(spark, warehouse):
    good = make_raw_df(spark, HOSTS, [{"host_id": " 007 ", "day": "2025-01-01"}])
    bad = make_raw_df(
        spark, HOSTS, [{"host_id": "8", "response_rate": "85%", "day": "2025-01-02"}]
    )
    clean, quarantined = quarantine.quarantine_invalid_rows(
        warehouse, HOSTS, good, strict=True
    )
    with pytest.raises(quarantine.BadValueError):
        quarantine.quarantine_invalid_rows(warehouse, HOSTS, bad, strict=True)
    assert collect_rows(clean.read(), "host_id") == [(7,)]
    assert collect_rows(quarantined.read(), "host_id") == [("8",)]


def test_fan_out_matches_actual_join_row_counts(spark, folders):
    dataset = Dataset(spark, folders["awkward"])
    bookings, listings, hosts = (
        models.cast_raw(dataset.raw(entity), entity).filter(
            "ingested_at < '2025-02-01'"
        )
        for entity in ENTITIES.values()
    )
    facts = bookings.join(listings, "listing_id", "left")
    assert collect_rows(reconcile.compute_join_fan_out(bookings, listings, hosts)) == [
        ("fact_bookings", bookings.count(), facts.count(), True),
        ("obt", bookings.count(), facts.join(hosts, "host_id", "left").count(), True),
    ]


def test_compare_paths_counts_duplicates_and_persists_mismatched_rows(spark, warehouse):
    schema = "id int, text string"
    batch = create_small_df(
        spark, [(1, None), (2, "b"), (2, "b"), (3, "c"), (None, "x")], schema
    )
    stream = create_small_df(spark, [(1, None), (2, "b"), (3, "C")], schema)
    diff_table = warehouse.table("differences")
    reordered = stream.selectExpr("text", "id", "0 AS own")
    assert reconcile.compare_paths(batch, reordered, "id", diff_table) == [4, 3, 2, 1]
    assert collect_rows(diff_table.read()) == [(2, "b", 1), (3, "C", -1), (3, "c", 1)]
