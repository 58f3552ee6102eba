"""Tests that compare the generic operators with brute-force reference results."""

import random
from datetime import timedelta
from itertools import accumulate, pairwise

import pytest

from lodgehouse.operators import history, incremental, joins, ordered
from lodgehouse.operators.components import find_connected_components
from lodgehouse.operators.frames import create_small_df
from tests.support import (
    at,
    sort_nulls_first,
    collect_rows,
    reference_connected_components,
)

START = at("2025-01-01")


@pytest.fixture
def many_partitions(settings):
    """Disable shuffle partition coalescing so small inputs are partitioned like large ones."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def groups():
    """Return sorted positions per group, including a hot key and a null key."""
    rng = random.Random(2)
    sizes = {"hot": 600, None: 150, "a": 1, "m": 40, "z": 9}
    return {
        name: sorted(rng.sample(range(-999, 999), size)) for name, size in sizes.items()
    }


def test_watermark_filter_is_exclusive_and_keeps_all_rows_for_empty_target(spark):
    days = [START + timedelta(days=offset) for offset in range(3)]
    source_df = create_small_df(
        spark, [(day,) for day in days], "ingested_at timestamp"
    )
    target_df = create_small_df(
        spark, [(day,) for day in days[:2]], "ingested_at timestamp"
    )
    assert collect_rows(incremental.filter_above_watermark(source_df, target_df)) == [
        (days[2],)
    ]
    assert (
        incremental.filter_above_watermark(source_df, target_df.filter("false")).count()
        == 3
    )


def test_latest_per_key_ranks_nulls_lowest_and_treats_null_as_a_key(spark):
    rows = [
        (1, 1, 9),
        (1, 2, None),
        (1, 2, 0),
        (1, None, 9),
        (None, 1, 1),
        (None, 1, 1),
    ]
    df = create_small_df(spark, rows, "id int, first int, second int")
    latest_df = incremental.get_latest_per_key(df, ["id"], ["first", "second"])
    assert collect_rows(latest_df) == [(None, 1, 1), (1, 2, 0)]


def test_merge_upsert_never_matches_null_keys(spark):
    target_df = create_small_df(
        spark, [(1, "a"), (2, "b"), (None, "c")], "id int, text string"
    )
    batch_df = create_small_df(
        spark, [(2, None), (3, "d"), (None, "e")], "id int, text string"
    )
    assert collect_rows(incremental.merge_upsert(target_df, batch_df, "id")) == [
        (None, "c", "kept"),
        (None, "e", "inserted"),
        (1, "a", "kept"),
        (2, None, "updated"),
        (3, "d", "inserted"),
    ]


def test_require_unique_ignores_null_keys(spark):
    incremental.require_unique(
        create_small_df(spark, [(1,), (None,), (None,)], "id int"), "id"
    )
    with pytest.raises(incremental.DuplicateKeyError, match="id 1 occurs 2 times"):
        incremental.require_unique(
            create_small_df(spark, [(1,), (1,), (2,)], "id int"), "id"
        )


def test_salted_lookup_matches_left_join(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
    df = spark.range(3000).selectExpr("id", key_expr)
    lookup_df = spark.range(1000).selectExpr("nullif(id, 2) AS key", "-id AS value")
    expected_df = df.join(lookup_df, "key", "left").select("id", "key", "value")
    assert collect_rows(joins.salted_lookup(df, lookup_df, ["key"])) == collect_rows(
        expected_df
    )


def test_as_of_join_finds_valid_version_in_short_and_long_histories(spark):
    rng = random.Random(4)
    timestamps = [START + timedelta(hours=6 * step) for step in range(400)]
    starts = {
        1: sorted(rng.sample(timestamps[5:], 150)),
        2: timestamps[8:200:60],
        3: timestamps[:1],
    }
    versions = [(key, start, start) for key in starts for start in starts[key]]
    events = [
        (key, event_time)
        for key in (1, 2, 3, 4, None)
        for event_time in (*timestamps, None)
    ]

    versions_df = create_small_df(
        spark, versions, "id int, ingested_at timestamp, found timestamp"
    )
    intervals_df = history.with_validity(versions_df, "id").drop("ingested_at")
    events_df = create_small_df(spark, events, "id int, moment timestamp")

    def find_valid_version(key, event_time):
        candidates = [
            start for start in starts.get(key, []) if event_time and start <= event_time
        ]
        return max(candidates, default=None)

    expected = sort_nulls_first(
        (key, event_time, find_valid_version(key, event_time))
        for key, event_time in events
    )
    assert (
        collect_rows(joins.as_of_join(events_df, intervals_df, "id", "moment"))
        == expected
    )


def test_as_of_join_returns_null_in_gaps_and_after_last_version_expires(spark):
    days = [START + timedelta(days=offset) for offset in range(5)]
    versions = [(1, days[0], days[1], "first"), (1, days[2], days[3], "second")]
    schema = "id int, valid_from timestamp, valid_to timestamp, found string"
    events_df = create_small_df(
        spark, [(1, event_time) for event_time in days], "id int, moment timestamp"
    )
    joined_df = joins.as_of_join(
        events_df, create_small_df(spark, versions, schema), "id", "moment"
    )
    assert [row[2] for row in collect_rows(joined_df)] == [
        "first",
        None,
        "second",
        None,
        None,
    ]


@pytest.mark.usefixtures("many_partitions")
def test_running_total_accumulates_across_partitions(spark, groups):
    rows = [
        (name, position, position % 5)
        for name, positions in groups.items()
        for position in positions
    ]
    df = create_small_df(spark, rows, "name string, place int, weight int")
    expected = [
        (name, position, total)
        for name, positions in groups.items()
        for position, total in zip(
            positions, accumulate(position % 5 for position in positions), strict=True
        )
    ]
    totals_df = ordered.running_total(df, ["name"], "place", "weight", "total")
    assert collect_rows(totals_df, "name", "place", "total") == sort_nulls_first(
        expected
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("max_window_rows", [50, 10_000])
def test_with_next_result_does_not_depend_on_max_window_rows(
    spark, groups, max_window_rows
):
    rows = [
        (name, position, None)
        for name, positions in groups.items()
        for position in positions
    ]
    df = create_small_df(spark, rows, "name string, place int, note string")
    result_df = ordered.with_next(df, ["name"], "place", ["note"], max_window_rows)
    expected = [
        (name, *pair) for name in groups for pair in pairwise([*groups[name], None])
    ]
    assert collect_rows(
        result_df.selectExpr("name", "place", "next.place AS after")
    ) == sort_nulls_first(expected)


def test_connected_components_handle_long_chains_hubs_and_cycles(spark):
    rng = random.Random(6)
    cycle_nodes = rng.sample(range(1000, 1300), 300)
    edges = [
        *pairwise(range(-50, 250)),
        *pairwise([*cycle_nodes, cycle_nodes[0]]),
        *((5000, spoke) for spoke in range(4800, 5200)),
        *((rng.randrange(7000, 7400), rng.randrange(7000, 7400)) for _ in range(250)),
        (9000, 9000),
    ]
    edges_df = create_small_df(
        spark, [*edges, *edges[:20], (1, None)], "a bigint, b bigint"
    )
    expected = [
        (node, root)
        for node, root in reference_connected_components(edges).items()
        if node != root
    ]
    assert collect_rows(
        find_connected_components(edges_df, "a", "b")
    ) == sort_nulls_first(expected)
