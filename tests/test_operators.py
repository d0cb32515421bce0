"""Test generic operators against brute-force results, below and above their size thresholds."""

import random
import re
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from ripplefeed.operators import key_set, timeline
from ripplefeed.operators.fold import (
    get_deleted_order_ids,
    latest_events,
    live_order_ids,
    live_rows,
    get_effective_deletes,
)
from ripplefeed.operators.interval_join import (
    aggregate_covering_intervals,
    join_intervals,
)
from ripplefeed.operators.key_set import KeySet, create_order_id_df
from ripplefeed.operators.observation import catch_up, sort_with_row_limit
from ripplefeed.operators.timeline import Timeline
from ripplefeed.plans import checks, reports, source
from ripplefeed.sources.tables import InputTables
from tests.support import (
    to_multiset,
    collect_sorted_column,
    make_event,
    get_latest_events,
    create_dataframe,
    get_physical_plan,
)

EVENT_KEYS = st.tuples(
    st.integers(1, 4),
    st.sampled_from(
        ["insert", "update_preimage", "update_postimage", "delete", "Delete", None]
    ),
    st.integers(0, 3),
)


@settings(max_examples=8, deadline=None, derandomize=True)
@given(st.lists(EVENT_KEYS, min_size=5, max_size=30))
def test_latest_events_match_brute_force(spark, keys):
    events = [make_event(*key, customer=str(key)) for key in keys]
    expected_events = get_latest_events(events).values()
    events_df = create_dataframe(spark, events)
    assert to_multiset(latest_events(events_df)) == to_multiset(
        e[:7] for e in expected_events
    )
    assert collect_sorted_column(live_order_ids(events_df), "order_id") == sorted(
        e[0] for e in expected_events if e.change_type != "delete"
    )
    assert collect_sorted_column(
        get_deleted_order_ids(events_df), "order_id"
    ) == sorted(e[0] for e in expected_events if e.change_type == "delete")


@pytest.mark.parametrize("stretch", [None, 1, 7])
def test_running_aggregates_are_independent_of_bucket_width(spark, stretch):
    rng = random.Random(1)
    rows = [
        (key, pos, rng.choice([None, None, *range(9)]))
        for key in "xy"
        for pos in rng.sample(range(-40, 40), 25)
    ]
    key_timeline = Timeline(["key"], "at", stretch)
    value_col = F.col("value")
    result_df = key_timeline.max_before(
        create_dataframe(spark, rows, "key string, at long, value long"),
        value_col,
        "before",
    )
    result_df = key_timeline.running_total(
        key_timeline.min_after(result_df, value_col, "after"), value_col, "total"
    )

    def get_values_in_range(key, low, high):
        return [
            v for k, pos, v in rows if k == key and low <= pos < high and v is not None
        ]

    assert to_multiset(result_df) == to_multiset(
        (
            *row,
            max(get_values_in_range(row[0], -99, row[1]), default=None),
            min(get_values_in_range(row[0], row[1] + 1, 99), default=None),
            sum(get_values_in_range(row[0], -99, row[1] + 1)),
        )
        for row in rows
    )


def test_only_large_version_ranges_are_bucketed():
    assert Timeline.spanning(720, ["order_id"], "version").stretch is None
    assert Timeline.spanning(10**12, ["order_id"], "version").stretch == 10**6


def test_only_skewed_keys_are_bucketed(spark, monkeypatch):
    monkeypatch.setattr(timeline, "MAX_WINDOW_ROWS", 4)
    versions = {1: range(0, 30, 10), 2: range(30), 3: range(4)}
    events_df = create_dataframe(
        spark,
        [make_event(n, "insert", version) for n in versions for version in versions[n]],
    )
    order_timeline = Timeline.per_order(events_df)
    assert collect_sorted_column(order_timeline.long_keys.rows, "order_id") == [2]
    result_df = order_timeline.running_total(events_df, F.lit(1), "place").select(
        "order_id", "place", "_commit_version"
    )
    assert to_multiset(result_df) == to_multiset(
        (n, *ranked_version)
        for n in versions
        for ranked_version in enumerate(versions[n], start=1)
    )


def test_large_bucket_summaries_are_also_bucketed(spark, monkeypatch):
    monkeypatch.setattr(timeline, "MAX_WINDOW_ROWS", 10)
    positions = range(-100, 100)
    df = create_dataframe(
        spark, [(1, pos, pos % 7) for pos in positions], "key long, at long, value long"
    )
    result_df = Timeline(["key"], "at", stretch=2).running_total(
        df, F.col("value"), "total"
    )
    assert get_physical_plan(result_df).count("Window [") == 3
    assert to_multiset(result_df.select("at", "total")) == to_multiset(
        zip(positions, accumulate(pos % 7 for pos in positions))
    )


def test_interval_join_matches_nested_loops(spark):
    rng = random.Random(2)
    starts = [rng.randint(-50, 50) for _ in range(40)]
    intervals = [
        (n, s, rng.choice([None, s - 2, s, s + 1, s + 3, s + 60]))
        for n, s in enumerate(starts)
    ]
    result_df = join_intervals(
        spark.range(-70, 150),
        F.col("id"),
        create_dataframe(spark, intervals, "n int, start long, end long"),
    )
    assert to_multiset(result_df) == to_multiset(
        (point, n)
        for point in range(-70, 150)
        for n, start, end in intervals
        if start <= point and (end is None or point < end)
    )


def test_covering_interval_aggregates_match_nested_loops(spark):
    rng = random.Random(3)
    starts = [-(2**57), *(rng.randint(-50, 50) for _ in range(40))]
    intervals = [
        (1, n, s, rng.choice([None, s - 2, s, s + 1, s + 3, s + 60]))
        for n, s in enumerate(starts)
    ]
    points = [-(2**57) - 1, -(2**57), *range(-70, 150), 2**57]
    intervals_df = create_dataframe(
        spark, intervals, "count int, n int, start long, end long"
    )
    result_df = aggregate_covering_intervals(
        create_dataframe(spark, zip(points), "at long"),
        "at",
        intervals_df,
        {"count": F.sum, "n": F.max},
    )
    interval_ids_by_point = {
        point: [
            n
            for _, n, start, end in intervals
            if start <= point and (end is None or point < end)
        ]
        for point in points
    }
    assert to_multiset(result_df) == to_multiset(
        (point, len(ids), max(ids))
        for point, ids in interval_ids_by_point.items()
        if ids
    )


def test_effective_deletes_are_exact_above_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr(key_set, "MAX_BROADCAST_KEYS", 1)
    deletes = [make_event(1, "delete", version) for version in range(0, 900, 2)]
    inserts = [make_event(1, "insert", version) for version in range(0, 900, 3)]
    result_df = get_effective_deletes(
        create_dataframe(spark, deletes * 2 + inserts), []
    )
    assert collect_sorted_column(result_df, "_commit_version") == [
        version for version in range(0, 900, 2) if version % 3
    ]


@pytest.mark.parametrize(("size", "narrowed"), [(30, 10), (10**6, 10), (10**9, 1000)])
def test_key_set_is_exact_at_any_size(spark, size, narrowed):
    df = spark.range(1000)
    keys = KeySet(spark.range(30).selectExpr("int(id % 10 * 7) AS id"), ["id"], size)
    assert collect_sorted_column(keys.filter(df), "id") == list(range(0, 70, 7))
    assert keys.exclude(df).count() == 990
    assert keys.narrow(df).count() == narrowed


def test_small_key_set_filter_is_pushed_down_before_aggregation(spark, sample_dir):
    keys = KeySet.measured(create_order_id_df(spark, [42, 45]))
    plan = get_physical_plan(
        keys.look_up(InputTables(spark, sample_dir).feed(), live_rows)
    )
    assert plan.index("partial_max") < plan.index("BroadcastHashJoin")
    assert "Or(EqualTo(order_id,42),EqualTo(order_id,45))" in plan


def test_focus_id_filter_is_pushed_down_to_all_three_table_scans(spark, sample_dir):
    assert (
        get_physical_plan(reports.observe_full_state(spark, sample_dir)).count(
            "In(order_id, ["
        )
        == 3
    )


def test_sample_ids_are_limited_before_shuffle(spark, sample_dir):
    assert "row_number(), 10, Partial" in get_physical_plan(
        reports.ledger_commit_history(spark, sample_dir)
    )


def test_state_report_rescans_only_latest_versions_of_each_ledger(spark, sample_dir):
    plan = get_physical_plan(reports.observe_full_state(spark, sample_dir))
    scans = re.findall(r"FileScan.*ledger_[ab]\.parquet.*", plan)
    assert len(scans) == 2
    assert all("GreaterThanOrEqual(_commit_version," in scan for scan in scans)


def test_sort_succeeds_within_row_limit_and_raises_above_it(spark):
    descending_df = spark.range(3, 0, -1)
    assert [row.id for row in sort_with_row_limit(descending_df, 3).collect()] == [
        1,
        2,
        3,
    ]
    with pytest.raises(SparkRuntimeException, match="more than 2 rows"):
        sort_with_row_limit(descending_df, 2).collect()


def test_late_snapshot_does_not_make_the_backlog_negative(spark):
    feed_df = create_dataframe(
        spark, [make_event(1, "insert", 1), make_event(2, "insert", 2)]
    )
    snapshot_df = create_dataframe(
        spark, [make_event(1, "insert", 2), make_event(2, "insert", 2)]
    )
    assert to_multiset(
        catch_up(feed_df, {"a": snapshot_df}, baseline=1)
    ) == to_multiset([("a", 1, 2, 0, "caught_up")])


def test_state_report_is_sorted_and_validates_focus_ids_before_reading(spark, odd_dir):
    rows = reports.observe_full_state(spark, odd_dir, focus="100, 20").collect()
    assert list(dict.fromkeys(row.section_name for row in rows)) == [
        "metrics",
        "records",
        "ledger_a",
        "ledger_b",
    ]
    assert [int(row.item) for row in rows if row.section_name == "records"] == [
        *range(1, 16),
        20,
        100,
    ]
    versions = [
        int(row.item.partition(":")[0])
        for row in rows
        if row.section_name == "ledger_a"
    ]
    assert versions == sorted(versions, reverse=True)
    with pytest.raises(ValueError, match="malformed"):
        reports.observe_full_state(spark, "no such folder", focus="x")


def test_record_presence_lists_focus_ids_first_and_can_exclude_samples(
    spark, sample_dir
):
    rows = reports.record_presence(spark, sample_dir).collect()
    assert rows == sorted(rows, key=lambda row: (not row.focused, row.order_id))
    assert not rows[-1].focused
    assert reports.record_presence(
        spark, sample_dir, include_samples=False
    ).collect() == [r for r in rows if r.focused]
