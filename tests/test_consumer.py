from decimal import Decimal
from itertools import islice

import pytest
from pyspark.errors import StreamingQueryException

from ripplefeed.delete_check import CheckFailed, DeletePropagationCheck
from ripplefeed.installation import Installation
from ripplefeed.operators.backlog import Backlog
from ripplefeed.operators.observation import metrics
from ripplefeed.operators.views import ORDER_COPY
from ripplefeed.plans import checks, consumers, consumers_sql
from ripplefeed.plans.working_copies import load_stored_consumer
from ripplefeed.schemas import ORDER, VERSION
from ripplefeed.sources.change_log import ChangeLog
from ripplefeed.sources.lease import BusyError
from ripplefeed.sources.tables import InputTables
from ripplefeed.streaming.consumer import Consumer
from ripplefeed.streaming.monitor import LiveMonitor
from tests.support import (
    assert_matches_sql,
    to_multiset,
    collect_sorted_column,
    commit_time,
    make_event,
    create_dataframe,
    live_orders,
    made_up_fault,
    make_order,
    write_tables,
)


@pytest.fixture
def feed(folder):
    return ChangeLog(folder / "feed")


@pytest.fixture
def consumer(folder):
    return Consumer("copy", folder / "consumer", ORDER_COPY)


@pytest.fixture
def master(spark):
    return create_dataframe(spark, [make_order(1), make_order(42)], ORDER)


@pytest.fixture
def installation(folder, master):
    instance = Installation(folder)
    instance.source.create()
    instance.run("reset", master)
    return instance


def test_snapshot_loads_once_and_stream_resumes_from_snapshot_version(
    spark, feed, consumer
):
    feed.append(
        create_dataframe(
            spark,
            [
                make_event(1, "insert", 1),
                make_event(2, "insert", 2),
                make_event(1, "delete", 3),
            ],
        ),
        "history",
    )
    assert (
        consumer.start_from_snapshot(
            create_dataframe(spark, [make_order(1), make_order(2)], ORDER),
            2,
            commit_time(2),
        ).events_read
        == 2
    )
    assert (
        consumer.start_from_snapshot(
            create_dataframe(spark, [make_order(2)], ORDER), 3, commit_time(3)
        ).events_read
        == 0
    )
    assert [consumer.run(feed.stream()).events_read for _ in range(2)] == [1, 0]
    assert (consumer.start_version(), consumer.position()) == (2, 3)
    assert to_multiset(consumer.ledger.read()) == to_multiset(
        [
            make_event(1, "insert", 2),
            make_event(2, "insert", 2),
            make_event(1, "delete", 3),
        ]
    )
    assert to_multiset(consumer.target.rows()) == to_multiset([make_order(2)])


@pytest.mark.parametrize(
    "moment", ["before the ledger", "before the target", "before the checkpoint"]
)
def test_restart_recovers_from_failure_at_any_stage(
    spark, feed, consumer, monkeypatch, moment
):
    events = [
        make_event(1, "insert", 1),
        make_event(1, "insert", 1),
        make_event(2, "insert", 1),
        make_event(2, "delete", 2),
    ]
    feed.append(create_dataframe(spark, events), "history")
    original_write = consumer.target.write
    patch_target, method_name, replacement = {
        "before the ledger": (consumer.ledger, "append", made_up_fault),
        "before the target": (consumer.target, "write", made_up_fault),
        "before the checkpoint": (
            consumer.target,
            "write",
            lambda *args: made_up_fault(original_write(*args)),
        ),
    }[moment]
    monkeypatch.setattr(patch_target, method_name, replacement)
    with pytest.raises(StreamingQueryException):
        consumer.run(feed.stream())
    assert "made-up fault" in consumer.run_log.last()["message"]

    restarted = Consumer("copy", consumer.folder, ORDER_COPY)
    restarted.run(feed.stream())
    assert to_multiset(restarted.ledger.read()) == to_multiset(events)
    assert to_multiset(restarted.target.rows()) == to_multiset([make_order(1)])
    assert to_multiset(
        restarted.run_log.read().select("run_number", "outcome")
    ) == to_multiset([(1, "failed"), (2, "success")])


def test_restart_logs_events_read_by_killed_run(spark, feed, consumer, monkeypatch):
    feed.append(create_dataframe(spark, [make_event(1, "insert", 1)]), "first")
    consumer.run(feed.stream())
    feed.append(
        create_dataframe(
            spark, [make_event(2, "insert", 2), make_event(3, "insert", 3)]
        ),
        "second",
    )
    monkeypatch.setattr(consumer.run_log, "append", lambda entry: None)
    consumer.run(feed.stream())

    restarted = Consumer("copy", consumer.folder, ORDER_COPY)
    restarted.run(feed.stream())
    run_log_df = (
        restarted.run_log.read()
        .orderBy("run_number")
        .select("outcome", "from_version", "events_read")
    )
    assert run_log_df.collect() == [
        ("success", None, 1),
        ("killed", 1, 2),
        ("success", 3, 0),
    ]


def test_bounded_runs_resume_and_stream_skips_processed_events(spark, feed, consumer):
    initial_events = [make_event(1, "insert", 2)]
    commit_sizes = {3: 1, 4: 1, 6: 3, 7: 1}
    backlog_events = [
        make_event(n, "insert", version)
        for version, size in commit_sizes.items()
        for n in range(size)
    ]
    late_events = [make_event(8, "insert", 1), make_event(1, "delete", 8)]
    feed.append(create_dataframe(spark, initial_events), "early")
    consumer.run(feed.stream())
    feed.append(create_dataframe(spark, backlog_events), "backlog")

    backlog = Backlog(feed.read(), consumer.position())
    for end_version in islice(backlog.stops(consumer.position(), budget=2), 1):
        consumer.run_through(backlog.events, end_version)
    resumed = Consumer("copy", consumer.folder, ORDER_COPY)
    resumed.catch_up(backlog, budget=2)
    feed.append(create_dataframe(spark, late_events), "late")
    resumed.run(feed.stream())

    run_log_df = (
        resumed.run_log.read()
        .orderBy("run_number")
        .select("end_version", "events_read")
    )
    assert run_log_df.collect() == [(2, 1), (4, 2), (6, 3), (7, 1), (8, 2)]
    assert to_multiset(resumed.ledger.read()) == to_multiset(
        initial_events + backlog_events + late_events
    )
    assert to_multiset(resumed.target.rows()) == to_multiset(
        live_orders(initial_events + backlog_events + late_events)
    )


def test_run_through_earlier_version_does_not_reprocess_events(spark, feed, consumer):
    feed.append(
        create_dataframe(
            spark, [make_event(1, "insert", 1), make_event(2, "insert", 2)]
        ),
        "history",
    )
    assert [
        consumer.run_through(feed.read(), end_version).events_read
        for end_version in (2, 1)
    ] == [2, 0]
    assert consumer.run(feed.stream()).events_read == 0


def test_resync_records_only_the_differences(spark, consumer):
    consumer.start_from_snapshot(
        create_dataframe(spark, [make_order(1), make_order(2), make_order(3)], ORDER),
        1,
        commit_time(1),
    )
    current_orders = [make_order(1), make_order(2, None), make_order(4)]
    reports = [
        consumer.resync(
            create_dataframe(spark, current_orders, ORDER), 9, commit_time(9)
        )
        for _ in range(2)
    ]
    assert [(report.events_read, report.end_version) for report in reports] == [
        (4, 9),
        (0, 9),
    ]
    assert to_multiset(consumer.target.rows()) == to_multiset(current_orders)


def test_resume_is_idempotent(spark, odd_dir, folder):
    consumers.resume_consumer_b(spark, odd_dir, folder.path)
    rerun_df = consumers.resume_consumer_b(spark, odd_dir, folder.path)
    assert_matches_sql(rerun_df, consumers_sql.MERGED_TARGET_B, odd_dir)
    assert Installation(folder).consumers["b"].run_log.last()["events_read"] == 0


def test_caught_up_consumers_read_new_events(spark, tmp_path):
    initial_tables = dict.fromkeys(
        ["order_feed", "ledger_a", "ledger_b"], [make_event(1, "insert", 1)]
    )
    data_dir = write_tables(
        tmp_path / "input", {**initial_tables, "target_a": [], "target_b": []}
    )
    assert collect_sorted_column(
        consumers.run_both_consumers(spark, data_dir, str(tmp_path / "work")),
        "events_read",
    ) == [0, 0]
    write_tables(data_dir, {"order_feed": [make_event(2, "insert", 2)]})
    assert collect_sorted_column(
        consumers.run_both_consumers(spark, data_dir, str(tmp_path / "work")),
        "events_read",
    ) == [1, 1]


@pytest.mark.parametrize(
    ("name", "repair"), [("a", checks.repair_target_a), ("b", checks.repair_target_b)]
)
def test_repair_is_idempotent(spark, odd_dir, folder, name, repair):
    assert set(collect_sorted_column(repair(spark, odd_dir, folder.path), "fix")) == {
        "insert",
        "delete",
        "replace",
    }
    assert repair(spark, odd_dir, folder.path).isEmpty()
    assert len(Installation(folder).consumers[name].ledger.segments()) == 1


def test_backfill_applies_missing_events_without_overwriting_newer_ones(
    spark, tmp_path
):
    recorded_events = [
        make_event(1, "insert", 2),
        make_event(2, "insert", 2),
        make_event(2, "update_postimage", 4, "20.00"),
    ]
    missing_events = [
        make_event(1, "delete", 3),
        make_event(2, "update_postimage", 3, "5.00"),
        make_event(3, None, 4),
    ]
    out_of_range_events = [make_event(7, "insert", 2), make_event(8, "insert", 5)]
    target_rows = [
        (*make_order(1), Decimal("11.00")),
        (*make_order(2, "20.00"), Decimal("22.00")),
    ]
    tables = {
        "order_feed": recorded_events + missing_events * 2 + out_of_range_events,
        "ledger_a": recorded_events,
        "target_a": target_rows,
    }
    input_tables = InputTables(spark, write_tables(tmp_path / "input", tables))
    consumer = load_stored_consumer("a", input_tables, str(tmp_path / "work"))

    assert to_multiset(consumer.backfill(input_tables.feed())) == to_multiset(
        missing_events
    )
    assert (to_multiset(consumer.target.rows()), consumer.position()) == (
        to_multiset(target_rows[1:]),
        4,
    )
    assert consumer.lost_events(input_tables.feed()).isEmpty()


def test_audit_detects_corruption_and_ignores_lag(spark, installation):
    installation.delete("42")
    installation.consumers["b"].target.apply(
        create_dataframe(spark, [make_event(1, "delete", 9)]), "stray delete"
    )
    assert dict(installation.audit().collect()) == {
        "ledger_a": 0,
        "target_a": 0,
        "ledger_b": 0,
        "target_b": 2,
    }


def test_summary_metrics_match_table_counts(installation):
    assert installation.metrics()["b_rows"] == 4
    installation.delete("42")
    installation.run("b")
    assert installation.metrics() == metrics(installation.state()).first().asDict()


def test_monitor_tracks_running_consumer_progress(spark, folder, feed, consumer):
    monitor = LiveMonitor(folder / "monitor", feed, [consumer], interval_seconds=0.2)
    with monitor.running():
        feed.append(
            create_dataframe(
                spark,
                [
                    make_event(1, "insert", 1),
                    make_event(2, "insert", 1),
                    make_event(1, "delete", 2),
                ],
            ),
            "commits",
        )
        monitor.watch()
    samples_df = (
        monitor.series.read()
        .orderBy("sample_number")
        .select("run_state", "pending_events", "target_rows")
    )
    first, *_, caught_up, last = samples_df.collect()
    assert (first.run_state, caught_up, last) == (
        "catching_up",
        ("caught_up", 0, 1),
        ("stopped", 0, 1),
    )


def test_monitor_records_consumer_failure(spark, folder, feed, consumer, monkeypatch):
    feed.append(create_dataframe(spark, [make_event(1, "insert", 1)]), "commit")
    monkeypatch.setattr(consumer.ledger, "append", made_up_fault)
    monitor = LiveMonitor(folder / "monitor", feed, [consumer], interval_seconds=0.2)
    with pytest.raises(StreamingQueryException), monitor.running():
        monitor.watch()
    assert (monitor.series.last()["run_state"], consumer.run_log.last()["outcome"]) == (
        "failed",
        "failed",
    )


def test_consumer_failure_does_not_affect_other_consumer(installation, monkeypatch):
    installation.delete("42")
    monkeypatch.setattr(installation.consumers["a"].ledger, "append", made_up_fault)
    with pytest.raises(StreamingQueryException):
        installation.run("both")
    targets = installation.state().targets
    assert (
        collect_sorted_column(targets["a"], "order_id"),
        collect_sorted_column(targets["b"], "order_id"),
    ) == ([1, 42], [1, 1])


def test_active_run_blocks_concurrent_run_reset_and_delete(folder, master):
    installation = Installation(folder)
    with installation.consumers["a"].lease.held():
        for action in ("a", "both", "reset"):
            with pytest.raises(BusyError):
                installation.run(action, master)
        with pytest.raises(BusyError):
            installation.delete("42")


def test_unknown_action_is_rejected(folder):
    with pytest.raises(ValueError, match="a, b, both, reset"):
        Installation(folder).run("refresh")


def test_consumers_do_not_start_when_the_restore_fails(folder, master, monkeypatch):
    installation = Installation(folder)
    installation.source.create()
    monkeypatch.setattr(installation.source.feed, "append", made_up_fault)
    with pytest.raises(OSError, match="made-up fault"):
        installation.run("reset", master)
    assert all(consumer.is_new() for consumer in installation.consumers.values())


def test_failed_delete_check_still_resets(installation, master, monkeypatch):
    original_run = installation.run
    monkeypatch.setattr(
        installation,
        "run",
        lambda action, *args: original_run("both" if action == "a" else action, *args),
    )
    check = DeletePropagationCheck(installation, master)
    with pytest.raises(CheckFailed, match="a_run, b_rows is 2 instead of 4"):
        check.run()
    assert collect_sorted_column(check.observations.read(), "stage") == [
        "a_run",
        "baseline",
        "deleted",
    ]
    assert collect_sorted_column(
        installation.consumers["b"].target.rows(), "order_id"
    ) == [1, 1, 42, 42]
    assert collect_sorted_column(installation.source.changes(2), VERSION) == [2, 3]
