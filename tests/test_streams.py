"""Test that streaming jobs reach the same state regardless of batching, event order, duplicates and restarts."""

import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ripplefeed.operators.views import (
    ORDER_COPY,
    ORDER_LINES,
    VARIABLE_LINES,
    ViewDefinition,
)
from ripplefeed.plans import consumers, source, streams
from ripplefeed.schemas import BIGINT, TEXT, schema_of
from ripplefeed.sources.change_log import ChangeLog
from ripplefeed.sources.lease import BusyError
from ripplefeed.streaming.aggregates import RegionTotals
from ripplefeed.streaming.cascade import PARENT_CHANGE, CascadingJoin
from ripplefeed.streaming.extremes import CustomerExtremes
from ripplefeed.streaming.order_history import OrderHistory
from ripplefeed.streaming.quarantine import FeedValidator
from ripplefeed.streaming.target import Target
from tests.odd_tables import make_edge_case_feed
from tests.support import (
    to_multiset,
    collect_sorted_column,
    make_event,
    get_latest_events,
    create_dataframe,
)

STREAMED_TABLES = {
    "order_feed": [
        consumers.run_consumer_a,
        consumers.run_consumer_b,
        streams.quarantine_bad_events,
        streams.stream_customer_extremes,
        streams.stream_daily_change_volume,
        streams.stream_order_history,
        streams.stream_region_totals,
        streams.stream_update_diffs,
        streams.stream_variable_lines,
    ],
    "ledger_b": [streams.line_change_stream],
    "order_updates": [streams.apply_configured_changes],
    "key_requests": [source.stream_delete_requests],
}


def delete_last_checkpoint_commit(work_dir):
    """Delete the last checkpoint commit file to simulate a crash just before that batch was committed."""
    last_commit = max(Path(work_dir).glob("**/checkpoint/commits/[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink()


def test_target_handles_out_of_order_events_replays_and_compaction(spark, folder):
    events = make_edge_case_feed(random.Random(3))[::-1]
    batch_size = len(events) // 3
    target = Target(folder, ORDER_COPY)
    for batch_id, batch in enumerate(
        [
            events[:batch_size],
            events[batch_size:-batch_size],
            events[-batch_size:],
            events[batch_size:-batch_size],
        ]
    ):
        target.table.compact()
        target.apply(create_dataframe(spark, batch), f"batch-{batch_id}")
    assert target.table.log.find("batch-3").rows == 0
    assert to_multiset(target.keyed_state()) == to_multiset(
        (
            (e.order_id, *[None] * 4, e.version, True)
            if e.change_type == "delete"
            else (*e[:5], e.version, False)
        )
        for e in get_latest_events(events).values()
    )


def test_single_delete_appends_two_rows_without_rewriting_base(spark, folder):
    target = Target(folder, ORDER_LINES)
    target.apply(
        create_dataframe(spark, [make_event(n, "insert", 1) for n in range(50)]), "load"
    )
    target.apply(create_dataframe(spark, [make_event(42, "delete", 2)]), "delete")
    assert [layer.rows for layer in target.table.layers()] == [100, 2]
    assert target.rows().count() == 98


def test_stale_order_lines_are_deleted_without_preimage(spark, folder):
    target = Target(folder, VARIABLE_LINES)
    target.apply(
        create_dataframe(
            spark,
            [make_event(1, "insert", 1, "950"), make_event(2, "insert", 1, "950")],
        ),
        "load",
    )
    target.apply(
        create_dataframe(
            spark,
            [
                make_event(1, "update_postimage", 2, "150"),
                make_event(2, "delete", 2, "1"),
            ],
        ),
        "change",
    )
    assert to_multiset(
        target.rows().select("order_id", "line_number", "line_amount")
    ) == to_multiset([(1, 1, 75), (1, 2, 75)])


def test_region_totals_recover_from_failure_between_writes(spark, folder, monkeypatch):
    totals = RegionTotals(folder)
    totals.apply(
        create_dataframe(spark, [make_event(1, "insert", 1, region=None)]), "load"
    )
    region_update_df = create_dataframe(
        spark, [make_event(1, "update_postimage", 2, "7", region="South")]
    )
    monkeypatch.setattr(totals.table, "merge", lambda *args: None)
    totals.apply(region_update_df, "move")

    restarted = RegionTotals(folder)
    restarted.apply(region_update_df, "move")
    assert to_multiset(restarted.table.read()) == to_multiset([("South", 1, 7)])


def test_deletes_recompute_extremes_and_write_only_affected_customers(spark, folder):
    extremes = CustomerExtremes(folder)
    orders = [
        (1, "9", "Ada"),
        (2, "5", "Ada"),
        (3, "5", "Ada"),
        (4, "1", "Bo"),
        (5, "2", "Cy"),
    ]
    extremes.apply(
        create_dataframe(
            spark,
            [make_event(n, "insert", 1, amount, customer=c) for n, amount, c in orders],
        ),
        "load",
    )
    extremes.apply(
        create_dataframe(
            spark, [make_event(n, "delete", 2, customer="someone else") for n in (1, 4)]
        ),
        "deletes",
    )
    summary_df = extremes.table.read().select("customer", "max_amount", "top_order_id")
    assert to_multiset(summary_df) == to_multiset([("Ada", 5, 2), ("Cy", 2, 5)])
    assert extremes.table.log.find("deletes").rows == 2


def test_late_event_splits_one_interval_and_replay_writes_no_rows(spark, folder):
    history = OrderHistory(folder)
    on_time_events = [
        make_event(1, "insert", 1, "1"),
        make_event(1, "update_postimage", 2, "2"),
        make_event(1, "delete", 6),
    ]
    late_events = [make_event(1, "update_postimage", 4, "4")]
    for label, batch in {
        "on time": on_time_events,
        "late": late_events,
        "repeat": on_time_events + late_events,
    }.items():
        history.apply(create_dataframe(spark, batch), label)
    intervals_df = history.intervals().select(
        "from_version", "to_version", "ended_by_delete", "amount"
    )
    assert to_multiset(intervals_df) == to_multiset(
        [(1, 2, False, 1), (2, 4, False, 2), (4, 6, True, 4)]
    )
    assert [segment.rows for segment in history.table.log.segments()] == [3, 2, 0]


def test_active_stream_rejects_concurrent_run_and_later_run_resumes_from_checkpoint(
    spark, folder
):
    feed = ChangeLog(folder / "feed")
    totals = RegionTotals(folder / "totals")
    with totals.following(feed.stream(), "50 milliseconds"):
        feed.append(
            create_dataframe(
                spark, [make_event(1, "insert", 1), make_event(2, "insert", 1)]
            ),
            "load",
        )
        with pytest.raises(BusyError):
            RegionTotals(totals.folder).run(feed.stream())
    assert to_multiset(totals.table.read()) == to_multiset([("North", 2, 20)])
    feed.append(create_dataframe(spark, [make_event(1, "delete", 2)]), "delete")
    totals.run(feed.stream())
    assert (to_multiset(totals.table.read()), totals.table.log.next_number()) == (
        to_multiset([("North", 1, 10)]),
        2,
    )


def test_feed_validator_deduplicates_clean_and_quarantined_events(spark, folder):
    valid_events = [
        make_event(1, "insert", 1, None),
        make_event(2, "delete", 1, "9999999999.99"),
    ]
    null_type_event = make_event(3, None, 1)
    overflow_event = make_event(4, "insert", 1, "9999999999.99")
    validator = FeedValidator(folder)
    validator.apply(
        create_dataframe(spark, [valid_events[0], valid_events[0], null_type_event]),
        "first",
    )
    validator.apply(
        create_dataframe(spark, [*valid_events, null_type_event, overflow_event]),
        "second",
    )
    assert to_multiset(validator.clean.read()) == to_multiset(valid_events)
    assert to_multiset(validator.quarantine.read()) == to_multiset(
        [(*null_type_event, "bad_type"), (*overflow_event, "tax_overflow")]
    )


def test_deleting_either_parent_cascades_to_joined_rows(spark, folder):
    def make_customer_change(change_type, version, customer_id, name=None):
        return (change_type, version, "customer", None, customer_id, name)

    def make_order_change(change_type, version, order_id, customer_id=None):
        return (change_type, version, "order", order_id, customer_id, None)

    items_df = create_dataframe(
        spark,
        [(1, 1), (1, 1), (1, None), (2, 1), (3, 1), (4, 1)],
        "order_id long, line_number int",
    )
    join = CascadingJoin(folder, items_df)
    customer_id_by_order = {1: 10, 2: 10, 3: 20, 4: None, 5: 10}
    steps = [
        (
            [
                make_customer_change("insert", 1, 10, "Ada"),
                *(
                    make_order_change("insert", 1, *pair)
                    for pair in customer_id_by_order.items()
                ),
            ],
            [1, 1, 2],
        ),
        (
            [
                make_customer_change("insert", 2, 20),
                make_customer_change("delete", 3, 10),
                make_order_change("update_postimage", 3, 2, 20),
            ],
            [2, 3],
        ),
        (
            [
                make_customer_change("update_postimage", 2, 10, "late"),
                make_order_change("delete", 4, 3),
                make_order_change("insert", 4, 1, 10),
            ],
            [2],
        ),
        ([make_customer_change("insert", 5, 10, "Ada again")], [1, 1, 2]),
    ]
    for batch_id, (changes, expected_order_ids) in enumerate(steps):
        join.apply(create_dataframe(spark, changes, PARENT_CHANGE), f"batch-{batch_id}")
        assert (
            collect_sorted_column(join.table.read(), "order_id") == expected_order_ids
        )
    expected_rows = [
        (1, 1, 10, "Ada again", 2),
        (1, None, 10, "Ada again", 1),
        (2, 1, 20, None, 1),
    ]
    assert to_multiset(join.table.read()) == to_multiset(expected_rows)


def test_view_supports_any_source_with_integer_key(spark, folder):
    def explode_tags(articles_df):
        return articles_df.withColumn("tag", F.explode_outer(F.split("tags", " ")))

    target = Target(
        folder,
        ViewDefinition(
            schema_of(article_id=BIGINT, tag=TEXT),
            ("article_id",),
            ("tags",),
            explode_tags,
        ),
    )
    batches = [
        [(1, "red round", "insert", 1), (2, None, "delete", 3)],
        [(1, "red square", "update_postimage", 2), (2, "blue", "insert", 1)],
    ]
    for batch_id, batch in enumerate(batches):
        changes_df = create_dataframe(
            spark,
            batch,
            "article_id long, tags string, _change_type string, _commit_version long",
        )
        target.apply(changes_df, f"batch-{batch_id}")
    assert to_multiset(target.rows()) == to_multiset([(1, "red"), (1, "square")])
