import socket
import subprocess
import sys
from datetime import datetime
from glob import glob
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from ripplefeed.operators.fold import live_order_ids
from ripplefeed.operators.key_set import KeySet, create_order_id_df
from ripplefeed.schemas import BIGINT, TEXT, UTC_TIME, schema_of
from ripplefeed.sources.change_log import ChangeLog
from ripplefeed.sources.journal import Journal
from ripplefeed.sources.keyed_table import KeyedTable
from ripplefeed.sources.lease import BusyError, Lease
from ripplefeed.sources.segments import ROWS_PER_PAGE, SegmentLog
from ripplefeed.workspace import get_shared_folder
from tests.support import (
    to_multiset,
    collect_sorted_column,
    make_event,
    create_dataframe,
    live_orders,
    write_tables,
)

KEY_VALUE_SCHEMA = schema_of(key=TEXT, value=BIGINT)


def changes(spark, *pairs):
    """Build a keyed-table change DataFrame from (key, value) pairs. A None value deletes the key."""
    return create_dataframe(
        spark,
        [(*pair, pair[1] is None) for pair in pairs],
        "key string, value long, _removed boolean",
    )


def test_append_with_same_label_is_idempotent(spark, folder):
    log = SegmentLog(folder, schema_of(id=BIGINT))
    first_segment = log.append(spark.range(3), "batch")
    assert (
        SegmentLog(folder, log.schema).append(spark.range(5), "batch") == first_segment
    )
    assert collect_sorted_column(log.read(), "id") == [0, 1, 2]


def test_failed_append_leaves_no_partial_output(spark, folder):
    log = SegmentLog(folder, schema_of(id=BIGINT))
    failing_df = spark.range(4, numPartitions=1).selectExpr(
        "if(id < 3, id, raise_error('made-up fault')) AS id"
    )
    with pytest.raises(Exception, match="made-up fault"):
        log.append(failing_df, "batch")
    assert folder.names() == []
    assert log.append(spark.range(4), "batch").rows == 4


def test_conflicting_concurrent_write_fails_without_publishing_rows(
    spark, folder, monkeypatch
):
    log = SegmentLog(folder, schema_of(id=BIGINT))
    log.append(spark.range(1), "winner")
    committed_folder = folder / folder.names()[0]
    monkeypatch.setattr(committed_folder, "exists", lambda: False)
    with folder.draft() as staging_folder, pytest.raises(FileExistsError):
        spark.range(5).write.parquet(staging_folder.path)
        staging_folder.publish_as(committed_folder)
    assert collect_sorted_column(log.read(), "id") == [0]


def test_task_retry_does_not_duplicate_rows_or_inflate_counts(spark, folder):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    log = SegmentLog(folder, schema_of(id=BIGINT))
    assert (
        log.append(
            spark.range(30_000, numPartitions=2).mapInArrow(
                fail_first_attempt, "id long"
            ),
            "batch",
        ).rows
        == 30_000
    )
    assert log.read().count() == 30_000


def test_read_snapshot_is_isolated_from_later_appends(spark, folder):
    log = SegmentLog(folder, schema_of(id=BIGINT))
    log.append(spark.range(1), "first")
    snapshot_df = log.read()
    log.append(spark.range(1), "second")
    assert (snapshot_df.count(), log.row_count()) == (1, 2)


def test_adopted_table_is_read_in_place_and_not_modified(spark, folder, tmp_path):
    table_path = (
        Path(
            write_tables(tmp_path / "input", {"ledger_a": [make_event(1, "insert", 3)]})
        )
        / "ledger_a.parquet"
    )
    original_files = {path: path.read_bytes() for path in table_path.iterdir()}
    log = ChangeLog(folder / "log")
    assert log.adopt(str(table_path)) == log.adopt(str(table_path))
    log.append(
        create_dataframe(
            spark, [make_event(1, "delete", 4), make_event(2, "insert", 5)]
        ),
        "next",
    )
    assert (log.read().count(), log.last_version(), log.count_since(4)) == (3, 5, 1)
    assert {path: path.read_bytes() for path in table_path.iterdir()} == original_files
    with pytest.raises(ValueError, match="not started from"):
        log.adopt(str(tmp_path / "other"))


def test_compacted_log_retains_late_events_without_overriding_newer_state(
    spark, folder
):
    log = ChangeLog(folder)
    log.append(
        create_dataframe(
            spark,
            [
                make_event(1, "insert", 1),
                make_event(1, "delete", 3),
                make_event(2, "insert", 5),
            ],
        ),
        "on time",
    )
    log.compact(4)
    base_files = log.base_and_tail()[0].inputFiles()
    log.append(
        create_dataframe(
            spark, [make_event(1, "update_postimage", 2), make_event(3, "insert", 2)]
        ),
        "late",
    )
    log.compact(4)
    assert log.base_and_tail()[0].inputFiles() == base_files
    assert collect_sorted_column(live_order_ids(log.condensed()), "order_id") == [2, 3]
    assert collect_sorted_column(
        live_order_ids(log.condensed(as_of=2)), "order_id"
    ) == [1, 3]
    log.compact(5)
    assert [df.count() for df in log.base_and_tail()] == [3, 0]


def test_live_rows_combine_base_and_tail(spark, folder):
    early_events = [make_event(n, "insert", 1) for n in (1, 2, 3)] + [
        make_event(3, "delete", 3),
        make_event(4, "insert", 5),
    ]
    late_events = [
        make_event(1, "delete", 6),
        make_event(3, "update_postimage", 2),
        make_event(5, "insert", 2, "5.00"),
    ]
    log = ChangeLog(folder)
    log.append(create_dataframe(spark, early_events), "early")
    log.compact(4)
    log.append(create_dataframe(spark, late_events), "late")
    for as_of in (2, 5, None):
        expected = live_orders(
            e for e in early_events + late_events if as_of is None or e.version <= as_of
        )
        assert to_multiset(log.live_rows(as_of=as_of)) == to_multiset(expected)


def test_merge_replaces_all_rows_of_a_key(spark, folder):
    table = KeyedTable(folder, KEY_VALUE_SCHEMA, ["key"])
    table.merge(
        changes(spark, ("x", 1), ("x", 1), ("y", 2), ("y", 2), (None, 3), ("z", 4)),
        "first",
    )
    table.merge(
        changes(spark, ("x", 5), (None, 6), (None, 7), ("z", None), ("unknown", None)),
        "second",
    )
    assert to_multiset(table.read()) == to_multiset(
        [("x", 5), ("y", 2), ("y", 2), (None, 6), (None, 7)]
    )
    assert to_multiset(
        table.read(only=lambda df: df.filter("value < 3"))
    ) == to_multiset([("y", 2), ("y", 2)])


def test_only_compaction_rewrites_base_layer(spark, folder):
    table = KeyedTable(folder, KEY_VALUE_SCHEMA, ["key"])
    expected = {str(n): n for n in range(40)}
    base_layer = table.merge(changes(spark, *expected.items()), "base")
    for step, (key, value) in enumerate(
        [("1", None), ("2", 20), ("1", 10), ("3", None), ("new", 1)]
    ):
        table.merge(changes(spark, (key, value)), f"step-{step}")
        expected[key] = value
    expected_rows = to_multiset(
        pair for pair in expected.items() if pair[1] is not None
    )

    assert len(table.layers()) == 6 and table.layers()[0] == base_layer
    assert to_multiset(table.read()) == expected_rows
    table.compact(keep_removals=False)
    assert [layer.rows for layer in table.layers()] == [len(expected_rows)]
    assert to_multiset(table.read()) == expected_rows
    assert table.growth().agg(F.sum("growth")).first()[0] == len(expected_rows)


def test_row_count_is_maintained_across_merges_and_compaction(spark, folder):
    table = KeyedTable(folder, schema_of(key=BIGINT, value=BIGINT), ["key"])
    assert table.row_count() == 0
    batches = [
        [(1, 1), (1, 2), (2, 1), (3, 1)],
        [(1, 5), (9, None)],
        [],
        [(2, None), (4, 1), (4, 1)],
        [(3, None)],
    ]
    for batch_id, (pairs, expected_count) in enumerate(
        zip(batches, [4, 3, 3, 4, 3], strict=True)
    ):
        rows = [(*pair, pair[1] is None) for pair in pairs]
        table.merge(
            create_dataframe(spark, rows, "key long, value long, _removed boolean"),
            str(batch_id),
        )
        if batch_id == 3:
            table.compact()
        assert table.row_count() == expected_count


def test_lookup_of_two_distant_keys_scans_only_two_pages(spark, folder):
    table = KeyedTable(folder, schema_of(order_id=BIGINT), ["order_id"])
    table.merge(
        spark.range(50_000, 0, -1, 1).selectExpr("id AS order_id", "false AS _removed"),
        "load",
    )
    matched_df = table.read(
        by_key=KeySet.measured(create_order_id_df(spark, [7, 49_000])).narrow
    )
    assert sorted(matched_df.collect()) == [(7,), (49_000,)]
    scan = (
        matched_df._jdf.queryExecution()
        .executedPlan()
        .executedPlan()
        .plan()
        .collectLeaves()
        .head()
    )
    assert scan.metrics().apply("numOutputRows").value() == 2 * ROWS_PER_PAGE


def test_table_works_after_deleting_files_replaced_by_compaction(spark, folder):
    table = KeyedTable(folder, KEY_VALUE_SCHEMA, ["key"])
    table.merge(changes(spark, ("x", 1), ("y", 2)), "first")
    table.merge(changes(spark, ("x", None)), "second")
    assert table.replaced_files() == []
    table.compact()
    first_pattern, second_pattern = table.replaced_files()
    for file in glob(first_pattern) + glob(second_pattern):
        Path(file).unlink()

    reopened = KeyedTable(folder, KEY_VALUE_SCHEMA, ["key"])
    reopened.merge(changes(spark, ("x", 1), ("y", 2)), "first")
    reopened.merge(changes(spark, ("z", 3)), "third")
    assert to_multiset(reopened.read()) == to_multiset([("y", 2), ("z", 3)])


def test_new_and_stale_journal_readers_find_latest_entry(folder):
    schema = schema_of(n=BIGINT)
    writer = Journal(folder, schema)
    reader = Journal(folder, schema)
    for n in range(1, 19):
        writer.append({"n": n})
        assert Journal(folder, schema).count() == n
        if n % 6 == 0:
            assert reader.last() == {"n": n}


def test_journal_entries_persist_after_reopening(folder):
    schema = schema_of(n=BIGINT, at=UTC_TIME)
    timestamp = datetime(2025, 10, 5, 2, 30, 0, 123_456)
    assert Journal(folder, schema).last() is None
    Journal(folder, schema).append({"n": 1, "at": None})
    Journal(folder, schema).append({"n": 2, "at": timestamp})
    assert to_multiset(Journal(folder, schema).read()) == to_multiset(
        [(1, None), (2, timestamp)]
    )
    assert to_multiset(Journal(folder, schema).read_last()) == to_multiset(
        [(2, timestamp)]
    )


def test_lease_is_exclusive_and_released_on_exit(folder):
    lease = Lease(folder, "job")
    with lease.held(), pytest.raises(BusyError), lease.held():
        pass
    with lease.held():
        assert lease.is_held()
    assert not lease.is_held()


def test_stale_lease_is_ignored_only_on_same_host(folder):
    with subprocess.Popen([sys.executable, "-c", ""]) as exited_process:
        exited_process.wait()
    (folder / f"ticket@{socket.gethostname()}@{exited_process.pid}").write_json("job")
    Lease(folder, "job").require_free()
    (folder / f"ticket@elsewhere@{exited_process.pid}").write_json("job")
    with pytest.raises(BusyError, match="ticket@elsewhere"):
        Lease(folder, "job").require_free()


def test_cluster_requires_shared_checkpoint_dir():
    def make_mock_session(**conf):
        spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=spark_context)

    assert (
        get_shared_folder(
            make_mock_session(**{"spark.checkpoint.dir": "hdfs:///shared"})
        ).path
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_mock_session())
