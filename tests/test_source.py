from datetime import date
from decimal import Decimal

import pytest

from ripplefeed.operators.views import ENRICHED_ORDERS, ORDER_LINES
from ripplefeed.plans import propagation
from ripplefeed.plans import source as source_plans
from ripplefeed.schemas import KEY_REQUEST, ORDER, VERSION
from ripplefeed.sources.change_log import ChangeLog
from ripplefeed.sources.order_source import OrderSource
from ripplefeed.sources.seed import generate_seed_orders
from ripplefeed.streaming.request_desk import DeleteRequestProcessor
from tests.support import (
    to_multiset,
    collect_sorted_column,
    commit_time,
    make_event,
    create_dataframe,
    made_up_fault,
    make_order,
    write_tables,
)


@pytest.fixture
def source(spark, folder):
    order_source = OrderSource(folder / "source")
    order_source.create()
    order_source.restore(create_dataframe(spark, [make_order(1), make_order(2)], ORDER))
    return order_source


def to_event_multiset(events_df):
    return to_multiset(
        events_df.selectExpr(
            "order_id", "_change_type", "_commit_version", "string(amount)"
        )
    )


def test_seed_has_expected_rows_and_totals(spark):
    seed_df = generate_seed_orders(spark, 1000)
    assert to_multiset(seed_df.filter("order_id IN (42, 1000)")) == to_multiset(
        [
            (42, "Customer 042", "VIC", Decimal("35.17"), date(2026, 1, 12)),
            (1000, "Customer 100", "WA", Decimal("95.63"), date(2026, 1, 10)),
        ]
    )
    assert ENRICHED_ORDERS.derive(seed_df).selectExpr(
        "sum(amount)", "sum(amount_with_tax)"
    ).first() == (66_635, 73_299)
    assert ORDER_LINES.derive(seed_df).selectExpr(
        "count(*)", "sum(line_amount)"
    ).first() == (2000, 66_640)


@pytest.mark.parametrize("size", [49, 100_001])
def test_seed_rejects_out_of_range_size(spark, size):
    with pytest.raises(ValueError, match="50 to 100000"):
        generate_seed_orders(spark, size)


@pytest.mark.parametrize("name", ["", "1st", "a-b", "../up", "ok\n"])
def test_invalid_schema_name_is_rejected_before_any_write(spark, odd_dir, folder, name):
    with pytest.raises(ValueError, match="does not match"):
        source_plans.initialize_source(spark, odd_dir, folder.path, schema=name)
    assert folder.names() == []


def test_initialize_source_is_idempotent(spark, odd_dir, folder):
    first_result = to_multiset(
        source_plans.initialize_source(spark, odd_dir, folder.path)
    )
    assert (
        to_multiset(source_plans.initialize_source(spark, odd_dir, folder.path))
        == first_result
    )
    source = OrderSource(folder / "main" / "orders" / "source")
    assert source.properties()["retention_days"] == 30
    assert to_multiset(source.baseline_table().drop("reset_at")) == to_multiset(
        [(1, 40)]
    )


def test_stale_working_copy_is_rejected_after_feed_changes(spark, tmp_path):
    tables = {
        "order_feed": [make_event(1, "insert", 1)],
        "master_orders": [make_order(2)],
        "source_commits": [],
    }
    data_dir = write_tables(tmp_path / "input", tables)
    source_plans.restore_missing_orders(spark, data_dir, str(tmp_path / "work"))
    write_tables(data_dir, {"order_feed": [make_event(2, "delete", 2)]})
    with pytest.raises(ValueError, match="has changed"):
        source_plans.restore_missing_orders(spark, data_dir, str(tmp_path / "work"))


def test_each_mutation_creates_one_commit_and_preserves_history(spark, source):
    upsert_events_df = source.upsert(
        create_dataframe(spark, [make_order(2, None), make_order(3, "3.00")], ORDER)
    )
    assert to_event_multiset(upsert_events_df) == to_multiset(
        [
            (2, "update_preimage", 2, "10.00"),
            (2, "update_postimage", 2, None),
            (3, "insert", 2, "3.00"),
        ]
    )
    delete_events_df = source.delete(
        create_dataframe(spark, [(1,), (1,), (3,), (9,)], "order_id long")
    )
    assert to_event_multiset(delete_events_df) == to_multiset(
        [(1, "delete", 3, "10.00"), (3, "delete", 3, "3.00")]
    )
    source.compact()
    assert to_event_multiset(
        source.restore(create_dataframe(spark, [make_order(1), make_order(2)], ORDER))
    ) == to_multiset([(1, "insert", 4, "10.00")])

    assert to_multiset(source.rows()) == to_multiset(
        [make_order(1), make_order(2, None)]
    )
    assert to_multiset(source.rows(as_of=1)) == to_multiset(
        [make_order(1), make_order(2)]
    )
    assert collect_sorted_column(source.changes(2, 3), VERSION) == [2, 2, 2, 3, 3]
    assert source.baseline()["baseline_version"] == 4


def test_rollback_reverts_inserts_updates_and_deletes_in_one_commit(spark, source):
    source.upsert(
        create_dataframe(
            spark, [make_order(2, None), make_order(3), make_order(4)], ORDER
        )
    )
    source.delete_where("order_id IN (1, 4)")
    update_images = [
        (2, "update_preimage", 4, None),
        (2, "update_postimage", 4, "10.00"),
    ]
    assert to_event_multiset(source.roll_back(1)) == to_multiset(
        [(1, "insert", 4, "10.00"), *update_images, (3, "delete", 4, "10.00")]
    )
    assert to_multiset(source.rows()) == to_multiset(source.rows(as_of=1))
    assert source.roll_back(1).isEmpty()


def test_noop_mutation_does_not_increment_version(spark, source):
    assert source.update(create_dataframe(spark, [make_order(9)], ORDER)).isEmpty()
    assert source.insert_missing(
        create_dataframe(spark, [make_order(1, "99.00")], ORDER)
    ).isEmpty()
    assert source.version() == 1


@pytest.mark.parametrize(
    "bad_row",
    [make_order(1, "6.00"), make_order(None)],
    ids=["contradiction", "null id"],
)
def test_upsert_accepts_exact_duplicates_but_rejects_conflicts_and_null_keys(
    spark, source, bad_row
):
    duplicates = [make_order(1, "5.00")] * 2
    with pytest.raises(Exception, match="no id or contradicting rows"):
        source.upsert(create_dataframe(spark, [*duplicates, bad_row], ORDER))
    assert collect_sorted_column(
        source.upsert(create_dataframe(spark, duplicates, ORDER)), VERSION
    ) == [2, 2]


def test_materialized_live_ids_are_invalidated_when_another_writer_commits(
    spark, source
):
    assert to_multiset(source.live_ids()) == to_multiset([(1,), (2,)])
    OrderSource(source.folder).delete_where("order_id = 2")
    restored_df = source.insert_missing(
        create_dataframe(spark, [make_order(1), make_order(2), make_order(3)], ORDER)
    )
    assert to_multiset(restored_df.select("order_id")) == to_multiset([(2,), (3,)])
    assert to_multiset(source.live_ids()) == to_multiset([(1,), (2,), (3,)])


def test_reset_condenses_change_log_once(spark, odd_dir, monkeypatch):
    calls = []
    original_condensed = ChangeLog.condensed
    monkeypatch.setattr(
        ChangeLog, "condensed", lambda log: calls.append(log) or original_condensed(log)
    )
    report_df = propagation.reset_and_catch_up(spark, odd_dir)
    assert len(calls) == 1
    assert not any("order_feed" in path for path in report_df.inputFiles())


def test_labelled_mutation_is_idempotent(spark, source):
    for _ in range(2):
        assert (
            source.update(
                create_dataframe(spark, [make_order(1, "5.00")], ORDER),
                label="price change",
            ).count()
            == 2
        )
    assert source.version() == 2


def test_malformed_key_list_is_rejected_and_deletes_nothing(spark, folder, source):
    requests = [
        (1, commit_time(1), "delete", "1,x"),
        (2, commit_time(1), "delete", "2,2"),
    ]
    processor = DeleteRequestProcessor(folder / "requests", source)
    assert collect_sorted_column(
        processor.delete(create_dataframe(spark, requests * 2, KEY_REQUEST)), "order_id"
    ) == [2]
    assert to_multiset(processor.register.rejected.read()) == to_multiset(
        [(*requests[0], "malformed")]
    )
    assert to_multiset(processor.register.accepted.read()) == to_multiset(
        [(2, commit_time(1), 2)]
    )


def test_late_retry_does_not_delete_a_restored_order(spark, folder, source):
    requests_df = create_dataframe(
        spark,
        [(1, commit_time(1), "delete", "2"), (2, commit_time(1), "delete", "")],
        KEY_REQUEST,
    )
    processor = DeleteRequestProcessor(folder / "requests", source)
    processor.delete(requests_df)
    source.insert_missing(create_dataframe(spark, [make_order(2)], ORDER))
    assert processor.delete(requests_df).isEmpty()
    assert (
        collect_sorted_column(source.rows(), "order_id"),
        processor.register.rejected.row_count(),
    ) == ([1, 2], 1)


def test_request_recorded_before_crash_is_applied_on_retry(
    spark, folder, source, monkeypatch
):
    requests_df = create_dataframe(
        spark, [(1, commit_time(1), "delete", "2")], KEY_REQUEST
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up fault"):
        patch.setattr(source.feed, "append", made_up_fault)
        DeleteRequestProcessor(folder / "requests", source).delete(requests_df)
    assert collect_sorted_column(
        DeleteRequestProcessor(folder / "requests", source).delete(requests_df),
        "order_id",
    ) == [2]


def test_delete_where_uses_current_values_and_can_be_undone(spark, source):
    source.update(create_dataframe(spark, [make_order(1, "99.00")], ORDER))
    assert to_event_multiset(source.delete_where("amount < 50")) == to_multiset(
        [(2, "delete", 3, "10.00")]
    )
    source.delete_where("order_id = 1")
    assert to_event_multiset(
        source.undelete(create_dataframe(spark, [(4,)], "commit_version long"))
    ) == to_multiset([(1, "insert", 5, "99.00")])
