"""Test published tables, chained consumers and configurable keyed upserts."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from ripplefeed.folder import Folder
from ripplefeed.operators.views import ENRICHED_ORDERS, ORDER_COPY, ORDER_LINES
from ripplefeed.plans.streams import apply_configured_changes
from ripplefeed.schemas import ORDER
from ripplefeed.sources.change_log import ChangeLog
from ripplefeed.sources.publication import PublishedTable
from ripplefeed.streaming.consumer import Consumer
from ripplefeed.streaming.keyed_apply import KeyedUpsertJob
from ripplefeed.streaming.target_feed import ConsumerChain, TargetFeed
from tests.support import (
    to_multiset,
    collect_sorted_column,
    make_event,
    create_dataframe,
    made_up_fault,
)

READINGS_SCHEMA = "`key` date, `a.b` double, place int, `row` string, _removed boolean"
DAY = date(2025, 1, 1)


def test_plain_parquet_reader_sees_only_current_rows(spark, folder):
    feed = ChangeLog(folder / "feed")
    consumer = Consumer("copy", folder / "copy", ORDER_COPY, publish=True)
    for batch_id, events in enumerate(
        [
            [make_event(1, "insert", 1), make_event(2, "insert", 1)],
            [make_event(1, "delete", 2)],
            [],
        ]
    ):
        feed.append(create_dataframe(spark, events), str(batch_id))
        consumer.run(feed.stream())
    published_table = pq.read_table(consumer.publication.current.path)
    assert (published_table.column_names, published_table["order_id"].to_pylist()) == (
        ORDER.names,
        [2],
    )
    assert (
        consumer.publication.notes()["source_version"],
        len(consumer.publication.folder.names()),
    ) == (2, 2)


def test_failed_publish_preserves_previous_version(spark, folder, monkeypatch):
    published_table = PublishedTable(folder)
    original_publish_as = Folder.publish_as
    published_table.replace(spark.range(1), {"edition": 1})
    with pytest.raises(Exception, match="made-up fault"):
        published_table.replace(
            spark.range(1).selectExpr("bigint(raise_error('made-up fault')) AS id"),
            {"edition": 2},
        )
    monkeypatch.setattr(
        Folder,
        "publish_as",
        lambda src, dst: (
            made_up_fault() if "draft" in src.name else original_publish_as(src, dst)
        ),
    )
    with pytest.raises(OSError, match="made-up fault"):
        published_table.replace(spark.range(5), {"edition": 2})
    assert (
        published_table.notes(),
        collect_sorted_column(spark.read.parquet(published_table.current.path), "id"),
    ) == ({"edition": 1}, [0])


def test_downstream_consumer_receives_each_net_change_exactly_once(
    spark, folder, monkeypatch
):
    def create_chain():
        return ConsumerChain(
            Consumer("a", folder / "a", ENRICHED_ORDERS), folder / "lines", ORDER_LINES
        )

    feed = ChangeLog(folder / "feed")
    feed.append(
        create_dataframe(spark, [make_event(n, "insert", 1) for n in (1, 2, 3)]), "load"
    )
    create_chain().run(feed.stream())
    changes = [
        make_event(1, "delete", 2, "99"),
        make_event(2, "insert", 2, "20"),
        make_event(3, "delete", 2),
        make_event(3, "insert", 3),
    ]
    feed.append(create_dataframe(spark, changes), "changes")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up fault"):
        patch.setattr(TargetFeed, "commit", made_up_fault)
        create_chain().run(feed.stream())
    assert [
        [report.events_read for report in create_chain().run(feed.stream())]
        for _ in range(2)
    ] == [[0, 3], [0, 0]]

    trace_df = (
        create_chain()
        .trace()
        .filter("target_version = 2")
        .select("change_type", "amount_with_tax", "downstream_lines")
    )
    assert to_multiset(trace_df) == to_multiset(
        [("delete", 11, 0), ("update_preimage", 11, 2), ("update_postimage", 22, 2)]
    )


def test_upsert_supports_arbitrary_key_and_sequence_columns(spark, folder):
    batches = [
        [
            (DAY, 0.5, 2, "gone", True),
            (None, None, None, "old", None),
            (DAY, 1.5, 1, "tie", True),
        ],
        [
            (DAY, 0.5, 1, "late", False),
            (None, None, -1, None, None),
            (DAY, 1.5, 1, "tie", False),
        ],
        [(DAY, 1.5, 1, "tie", True), (None, None, None, "old", None)],
    ]
    for batch_id, batch in enumerate(batches):
        changes_df = create_dataframe(spark, batch, READINGS_SCHEMA)
        job = KeyedUpsertJob(
            folder,
            changes_df.schema,
            ["key", "a.b"],
            ["place"],
            "_removed",
            leave_out=["_removed"],
        )
        job.compact()
        job.apply(changes_df, str(batch_id))
    assert job.rows().columns == ["key", "a.b", "place", "row"]
    assert to_multiset(job.rows()) == to_multiset(
        [(None, None, -1, None), (DAY, 1.5, 1, "tie")]
    )
    assert job.table.log.find("2").rows == 0
    with pytest.raises(ValueError, match="other rules"):
        KeyedUpsertJob(folder, changes_df.schema, ["key"], ["place"])


def test_apply_configured_changes_supports_custom_table(spark, tmp_path):
    rows = [("on", 1, "set"), ("off", 1, "set"), ("off", 2, "drop")]
    create_dataframe(spark, rows, "flag string, step int, action string").write.parquet(
        str(tmp_path / "flags.parquet")
    )
    rules = {
        "keys": ["flag"],
        "sequence_by": ["step"],
        "delete_when": "action = 'drop'",
    }
    flags_df = apply_configured_changes(
        spark, str(tmp_path), table="flags", leave_out=["step", "action"], **rules
    )
    assert flags_df.collect() == [("on",)]


@pytest.mark.parametrize(
    "rules",
    [
        (["nothing"], ["place"]),
        (["key"], ["nothing"]),
        (["key"], ["place"], "nothing > 0"),
        (["key"], ["place"], "place"),
        (["key"], ["place"], "false", ["nothing"]),
        (["key"], ["place"], "false", ["key"]),
        ([], ["place"]),
    ],
)
def test_invalid_upsert_rules_are_rejected_before_any_write(spark, folder, rules):
    with pytest.raises(ValueError):
        KeyedUpsertJob(
            folder, create_dataframe(spark, [], READINGS_SCHEMA).schema, *rules
        )
    assert folder.names() == []
