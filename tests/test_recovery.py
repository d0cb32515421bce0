"""Test job behavior on interruptions, retries and corrupt input."""

from decimal import Decimal
from pathlib import Path

import pytest

from ripplefeed.folder import Folder
from ripplefeed.installation import Installation
from ripplefeed.plans import consumers, propagation, source
from ripplefeed.sources.journal import Journal
from ripplefeed.sources.segments import SegmentLog
from ripplefeed.sources.tables import InputTables
from tests.support import (
    to_multiset,
    collect_sorted_column,
    commit_time,
    make_event,
    made_up_fault,
    make_order,
    get_physical_plan,
    write_tables,
)

INITIAL_LOAD = [make_event(1, "insert", 1)]
ORDER_WITH_TAX = (*make_order(1), Decimal("11.00"))


@pytest.mark.parametrize("failing_write", ["ledger", "target", "runs"])
def test_bounded_runs_report_same_results_after_write_failure(
    spark, tmp_path, monkeypatch, failing_write
):
    events = [make_event(n, "insert", n) for n in range(1, 5)]
    data_dir = write_tables(
        tmp_path / "input", {"order_feed": events, "ledger_b": INITIAL_LOAD}
    )
    work_dir = str(tmp_path / "work")
    original_segment_append = SegmentLog.append
    original_journal_append = Journal.append

    def failing_segment_append(segment_log, rows, label, **metadata):
        should_fail = (segment_log.folder.name, label) == (failing_write, "through-3")
        return (
            made_up_fault()
            if should_fail
            else original_segment_append(segment_log, rows, label, **metadata)
        )

    def failing_journal_append(journal, row):
        return (
            made_up_fault()
            if (journal.folder.name, row["run_number"]) == (failing_write, 2)
            else original_journal_append(journal, row)
        )

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up fault"):
        patch.setattr(SegmentLog, "append", failing_segment_append)
        patch.setattr(Journal, "append", failing_journal_append)
        consumers.catch_up_in_bounded_runs(spark, data_dir, work_dir)
    runs_df = consumers.catch_up_in_bounded_runs(spark, data_dir, work_dir)
    assert to_multiset(runs_df) == to_multiset(
        [(1, 2, 2, 1, 4), (2, 3, 3, 1, 6), (3, 4, 4, 1, 8)]
    )


def test_corrupt_target_b_does_not_block_consumer_a(spark, tmp_path):
    tables = {
        "order_feed": [*INITIAL_LOAD, make_event(2, "insert", 2)],
        "ledger_a": INITIAL_LOAD,
        "ledger_b": INITIAL_LOAD,
        "target_a": [ORDER_WITH_TAX],
    }
    data_dir = write_tables(tmp_path / "input", {**tables, "target_b": []})
    Path(data_dir, "target_b.parquet", "part-0.parquet").write_text(
        "damaged on purpose for the test"
    )
    with pytest.raises(Exception, match="target_b"):
        consumers.run_both_consumers(spark, data_dir, str(tmp_path / "work"))
    consumer_a = Installation(Folder(spark, str(tmp_path / "work"))).consumers["a"]
    assert (consumer_a.position(), consumer_a.ledger.row_count()) == (2, 2)
    assert collect_sorted_column(consumer_a.target.rows(), "order_id") == [1, 2]


def test_resync_leaves_no_mismatched_keys_or_missing_events(spark, sample_dir, folder):
    events = to_multiset(
        consumers.resync_expired_consumer(spark, sample_dir, folder.path)
    )
    consumer = Installation(folder).consumers["b"]
    feed_df = InputTables(spark, sample_dir).feed()
    assert (
        consumer.wrong_keys(feed_df).isEmpty()
        and consumer.lost_events(feed_df).isEmpty()
    )
    assert (
        to_multiset(consumers.resync_expired_consumer(spark, sample_dir, folder.path))
        == events
    )


def test_resume_rejects_replaced_table_of_same_size(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "input",
        {
            "order_feed": INITIAL_LOAD,
            "ledger_a": INITIAL_LOAD,
            "target_a": [ORDER_WITH_TAX],
        },
    )
    consumers.resume_consumer_a(spark, data_dir, str(tmp_path / "work"))
    Path(data_dir, "target_a.parquet", "part-0.parquet").unlink()
    write_tables(data_dir, {"target_a": [(7, *ORDER_WITH_TAX[1:])]})
    with pytest.raises(ValueError, match="has changed"):
        consumers.resume_consumer_a(spark, data_dir, str(tmp_path / "work"))


@pytest.mark.parametrize(
    "plan", [source.update_source_orders, propagation.upsert_and_propagate]
)
def test_update_retry_is_idempotent_and_new_updates_are_committed(
    spark, tmp_path, plan
):
    updates = [
        (*make_order(1, amount), sequence, commit_time(sequence))
        for sequence, amount in enumerate(["20.00", "30.00"])
    ]
    tables = {
        "order_feed": INITIAL_LOAD,
        "source_commits": [],
        "order_updates": updates[:1],
    }
    data_dir = write_tables(tmp_path / "input", tables)
    work_dir = Folder(spark, str(tmp_path / "work"))
    assert to_multiset(plan(spark, data_dir, work_dir.path)) == to_multiset(
        plan(spark, data_dir, work_dir.path)
    )
    assert Installation(work_dir).source.version() == 2
    plan(spark, write_tables(data_dir, {"order_updates": updates[1:]}), work_dir.path)
    assert to_multiset(Installation(work_dir).source.rows()) == to_multiset(
        [make_order(1, "30.00")]
    )


def test_resume_consumer_b_writes_merged_base_layer_once(spark, sample_dir, folder):
    first_run_rows = to_multiset(
        consumers.resume_consumer_b(spark, sample_dir, folder.path)
    )
    [base_layer] = Installation(folder).consumers["b"].target.table.layers()
    rerun_df = consumers.resume_consumer_b(spark, sample_dir, folder.path)
    assert Installation(folder).consumers["b"].target.table.layers() == [base_layer]
    assert to_multiset(rerun_df) == first_run_rows
    assert "Join" not in get_physical_plan(rerun_df)
