"""Tests for incremental batch loads: watermarks, snapshots, reruns, model selection and repairs."""

from datetime import date

import pytest

from lodgehouse.entities import BOOKINGS, HOSTS, LISTINGS
from lodgehouse.operators.history import CheckColumnsRule
from lodgehouse.operators.incremental import DuplicateKeyError
from lodgehouse.plans import models, repairs
from lodgehouse.plans.batch import (
    BatchPipeline,
    merge_batch,
    with_ancestors,
    with_descendants,
)
from lodgehouse.plans.fact_refresh import IncrementalFacts
from lodgehouse.plans.marts import FACT_BOOKINGS
from lodgehouse.queries.inputs import SCHEDULE, before_cutoff
from lodgehouse.queries.statements import statement
from lodgehouse.sources.datasets import Dataset
from tests.support import assert_same_table, at, make_raw_df, collect_rows, run_sql


@pytest.fixture
def pipeline(warehouse):
    return BatchPipeline(warehouse)


@pytest.fixture
def raw(spark, folders):
    return Dataset(spark, folders["awkward"]).raw_logs()


@pytest.fixture
def load_listings(spark, pipeline):
    """Return a function that loads listing records into staging and silver and takes a snapshot."""

    def load(day, *records):
        raw_df = make_raw_df(
            spark, LISTINGS, [record | {"day": day} for record in records]
        )
        pipeline.update_staging(LISTINGS, raw_df)
        pipeline.update_silver(LISTINGS)
        pipeline.take_snapshot(LISTINGS, CheckColumnsRule(LISTINGS.tracked, at(day)))

    return load


def get_table_versions(pipeline):
    return {
        table.name: table.version
        for table in [*pipeline.models(), *pipeline.snapshots()]
    }


def test_city_change_keeps_one_current_row_and_full_history(pipeline, load_listings):
    load_listings("2025-01-01", {"listing_id": "1", "city": "Oslo"})
    load_listings(
        "2025-01-02", {"listing_id": "001", "city": "Bergen"}, {"listing_id": "501"}
    )
    load_listings(
        "2025-01-03",
        {"listing_id": "1", "city": "Tromsø", "created_at": "2024-06-01 10:15"},
        {"listing_id": "1", "city": "BERGEN", "created_at": "2024-06-01 10:16"},
        {"listing_id": "501"},
    )
    current_df = pipeline.silver(LISTINGS).read()
    history_df = pipeline.snapshot(LISTINGS).read()
    assert collect_rows(current_df, "listing_id", "city") == [
        (1, "BERGEN"),
        (501, None),
    ]
    assert collect_rows(history_df, "listing_id", "valid_from", "valid_to", "city") == [
        (1, at("2025-01-01"), at("2025-01-02"), "Oslo"),
        (1, at("2025-01-02"), at("2025-01-03"), "Bergen"),
        (1, at("2025-01-03"), None, "BERGEN"),
        (501, at("2025-01-02"), None, None),
    ]


def test_snapshot_ignores_untracked_columns_but_detects_change_to_null(
    pipeline, load_listings
):
    load_listings(
        "2025-01-01", {"listing_id": "1", "city": "Oslo", "property_type": "Flat"}
    )
    load_listings(
        "2025-01-02", {"listing_id": "1", "city": "Oslo", "property_type": "Loft"}
    )
    load_listings("2025-01-03", {"listing_id": "1", "property_type": "Loft"})
    assert collect_rows(
        pipeline.snapshot(LISTINGS).read(), "valid_from", "property_type", "city"
    ) == [
        (at("2025-01-01"), "Flat", "Oslo"),
        (at("2025-01-03"), "Loft", None),
    ]


def test_empty_table_loads_all_rows_then_only_rows_after_watermark(
    pipeline, load_listings
):
    load_listings("2025-01-01")
    load_listings("2025-01-02", {"listing_id": "1"})
    load_listings("2025-01-02", {"listing_id": "2"})
    assert collect_rows(pipeline.silver(LISTINGS).read(), "listing_id") == [(1,)]


def test_backdated_snapshot_is_rejected(spark, pipeline, load_listings):
    load_listings("2025-01-05", {"listing_id": "1", "city": "Oslo"})
    update_df = make_raw_df(
        spark, LISTINGS, [{"listing_id": "1", "city": "Molde", "day": "2025-01-06"}]
    )
    pipeline.build({LISTINGS: update_df}, with_ancestors("silver_listings"))
    with pytest.raises(Exception, match="cannot be dated before"):
        pipeline.take_snapshot(
            LISTINGS, CheckColumnsRule(LISTINGS.tracked, at("2025-01-04"))
        )
    assert collect_rows(pipeline.snapshot(LISTINGS).read(), "city", "valid_to") == [
        ("Oslo", None)
    ]


def test_adding_tracked_column_rechecks_unchanged_rows(pipeline, load_listings):
    load_listings("2025-01-01", {"listing_id": "1", "property_type": "Flat"})
    load_listings("2025-01-02", {"listing_id": "1", "property_type": "Loft"})
    extended_rule = CheckColumnsRule(
        [*LISTINGS.tracked, "property_type"], at("2025-01-03")
    )
    pipeline.take_snapshot(LISTINGS, extended_rule)
    assert collect_rows(
        pipeline.snapshot(LISTINGS).read(), "valid_from", "property_type"
    ) == [
        (at("2025-01-01"), "Flat"),
        (at("2025-01-03"), "Loft"),
    ]


def test_full_refresh_ignores_watermark_but_excludes_withdrawn_loads(spark, pipeline):
    days = {"1": "2025-01-03", "2": "2025-01-02", "3": "2025-01-01"}
    raw_df = make_raw_df(
        spark, LISTINGS, [{"listing_id": key, "day": day} for key, day in days.items()]
    )
    selected_models = with_ancestors("silver_listings")
    pipeline.build({LISTINGS: raw_df.filter("listing_id = '1'")}, selected_models)
    repairs.withdraw_load(pipeline, LISTINGS, raw_df, date(2025, 1, 2))
    pipeline.build({LISTINGS: raw_df}, selected_models)
    assert collect_rows(pipeline.silver(LISTINGS).read(), "listing_id") == [(1,)]
    pipeline.build({LISTINGS: raw_df}, selected_models, full_refresh=True)
    assert collect_rows(pipeline.silver(LISTINGS).read(), "listing_id") == [(1,), (3,)]


def test_strict_cast_fails_on_invalid_input(spark):
    raw_df = make_raw_df(
        spark, BOOKINGS, [{"nights_booked": "3.0", "day": "2025-01-01"}]
    )
    assert collect_rows(models.cast_raw(raw_df, BOOKINGS), "nights_booked") == [(None,)]
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        models.cast_raw(raw_df, BOOKINGS, strict=True).collect()


@pytest.mark.parametrize(
    "entity", [BOOKINGS, LISTINGS, HOSTS], ids=lambda entity: entity.name
)
def test_column_pruning_preserves_results(raw, entity):
    full_table = models.current(raw[entity], entity).toArrow()
    for name in entity.silver_columns[1:]:
        pruned_df = models.current(raw[entity], entity, [entity.key, name])
        assert_same_table(pruned_df, full_table.select([entity.key, name]))


def test_build_refreshes_only_selected_model_and_descendants(pipeline, raw):
    pipeline.build({entity: before_cutoff(df) for entity, df in raw.items()})
    versions_before = get_table_versions(pipeline)
    pipeline.build(raw, with_descendants("stg_listings"))
    changed = {
        name
        for name, version in get_table_versions(pipeline).items()
        if version != versions_before[name]
    }
    assert changed == {"stg_listings", "silver_listings", "fact_bookings", "obt"}
    assert with_descendants("silver_hosts") == {"silver_hosts", "obt"}
    with pytest.raises(ValueError, match="unknown model"):
        with_descendants("listings")


def test_merge_rejects_batch_with_duplicate_keys(pipeline, raw):
    pipeline.update_staging(BOOKINGS, raw[BOOKINGS])
    batch_df = models.cast_raw(raw[BOOKINGS], BOOKINGS)
    with pytest.raises(DuplicateKeyError):
        merge_batch(pipeline.staging(BOOKINGS), batch_df, raw[BOOKINGS])
    assert len(pipeline.staging(BOOKINGS).commits()) == 1


def test_merge_result_matches_stored_rows(pipeline, raw):
    pipeline.update_staging(BOOKINGS, before_cutoff(raw[BOOKINGS]))
    batch_df = models.build_staging(raw[BOOKINGS], BOOKINGS)
    merged_df = merge_batch(
        pipeline.staging(BOOKINGS), batch_df, before_cutoff(raw[BOOKINGS])
    )
    assert_same_table(merged_df.drop("action"), pipeline.staging(BOOKINGS).read())


def test_merge_propagates_to_silver_without_skipping_raw_rows_or_being_reverted(
    spark, pipeline
):
    raw_log = pipeline.warehouse.raw(HOSTS)

    def make_hosts_df(day, names):
        records = [
            {"host_id": str(key), "host_name": names[key], "day": day} for key in names
        ]
        return make_raw_df(spark, HOSTS, records)

    def merge_hosts(day, names):
        merge_batch(
            pipeline.staging(HOSTS),
            models.cast_raw(make_hosts_df(day, names), HOSTS),
            raw_log,
        )

    def build_and_read_host_names():
        pipeline.build({HOSTS: raw_log}, with_ancestors("silver_hosts"))
        return dict(collect_rows(pipeline.silver(HOSTS).read(), "host_id", "host_name"))

    raw_log.append(make_hosts_df("2025-01-01", {1: "An", 2: "Bo"}))
    build_and_read_host_names()
    merge_hosts("2025-01-01", {1: "Ann"})
    assert build_and_read_host_names() == {1: "Ann", 2: "Bo"}

    raw_log.append(make_hosts_df("2025-01-02", {1: "Annie", 2: "Bob"}))
    with pytest.raises(ValueError, match="build first"):
        merge_hosts("2025-01-03", {1: "Anna"})
    assert build_and_read_host_names() == {1: "Annie", 2: "Bob"}
    merge_hosts("2025-01-03", {1: "Anna"})
    assert build_and_read_host_names() == {1: "Anna", 2: "Bob"}


def test_incremental_fact_refresh_matches_full_rebuild(pipeline, raw):
    facts = IncrementalFacts(pipeline)
    for run in SCHEDULE:
        pipeline.build({entity: run.sees(df) for entity, df in raw.items()})
        if run.number == 1:
            facts.rebuild()
        changes_df = facts.refresh()
        assert changes_df.isEmpty() == (run.number == 1)
        rebuilt_df = (
            pipeline.mart(FACT_BOOKINGS).read().filter("booking_id IS NOT NULL")
        )
        assert_same_table(facts.table.read(), rebuilt_df)


def test_withdrawing_loads_matches_rebuild_without_them(pipeline, raw):
    listings_df = raw[LISTINGS].filter("ingested_at < '2025-10-16'")
    pipeline.update_staging(LISTINGS, listings_df)
    pipeline.update_silver(LISTINGS)
    for day in (date(2025, 10, 14), date(2025, 10, 15)):
        repairs.withdraw_load(pipeline, LISTINGS, listings_df, day)
    versions_before_rerun = get_table_versions(pipeline)
    repairs.withdraw_load(pipeline, LISTINGS, listings_df, date(2025, 10, 15))
    pipeline.update_staging(LISTINGS, listings_df)

    assert get_table_versions(pipeline) == versions_before_rerun
    remaining_df = listings_df.filter("ingested_at < '2025-10-14'")
    assert_same_table(
        pipeline.staging(LISTINGS).read(), models.build_staging(remaining_df, LISTINGS)
    )
    assert_same_table(
        pipeline.silver(LISTINGS).read(), models.current(remaining_df, LISTINGS)
    )


def test_withdrawal_of_superseded_load_persists(spark, pipeline):
    days = ["2025-01-01", "2025-01-02", "2025-01-03"]
    listings_df = make_raw_df(
        spark, LISTINGS, [{"listing_id": "1", "city": d, "day": d} for d in days]
    )
    pipeline.update_staging(LISTINGS, listings_df)
    for day in days[1:]:
        repairs.withdraw_load(pipeline, LISTINGS, listings_df, date.fromisoformat(day))
    assert collect_rows(pipeline.staging(LISTINGS).read(), "city") == [(days[0],)]


def test_snapshot_reflects_withdrawal_and_backfill_excludes_load(
    spark, pipeline, load_listings
):
    records = [
        {"listing_id": "1", "city": day, "day": day}
        for day in ("2025-01-01", "2025-01-02")
    ]
    for record in records:
        load_listings(record["day"], record)
    raw_df = make_raw_df(spark, LISTINGS, records)
    snapshot_table = pipeline.snapshot(LISTINGS)
    repairs.withdraw_load(pipeline, LISTINGS, raw_df, date(2025, 1, 2))
    load_listings("2025-01-03")
    assert collect_rows(snapshot_table.read().filter("valid_to IS NULL"), "city") == [
        ("2025-01-01",)
    ]
    assert snapshot_table.read().count() == 3
    repairs.backfill_snapshot(pipeline, LISTINGS, raw_df)
    assert collect_rows(snapshot_table.read(), "city", "valid_to") == [
        ("2025-01-01", None)
    ]


def test_promoted_column_is_populated_in_later_runs(pipeline, raw, folders):
    pipeline.update_staging(LISTINGS, before_cutoff(raw[LISTINGS]))
    pipeline.update_silver(LISTINGS)
    repairs.promote_rescued_column(
        pipeline, LISTINGS, raw[LISTINGS], "minimum_nights", "int"
    )
    pipeline.update_staging(LISTINGS, raw[LISTINGS])
    pipeline.update_silver(LISTINGS)

    reference_sql = (
        f"FROM ({statement('promote_rescued_column')}) WHERE listing_id IS NOT NULL"
    )
    staged_df = pipeline.staging(LISTINGS).read().filter("listing_id IS NOT NULL")
    assert_same_table(staged_df, run_sql(folders["awkward"], reference_sql))
    assert pipeline.silver(LISTINGS).read().columns == LISTINGS.silver_columns
    with pytest.raises(ValueError, match="already have"):
        repairs.promote_rescued_column(
            pipeline, LISTINGS, raw[LISTINGS], "City", "string"
        )
