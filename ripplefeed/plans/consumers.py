"""Jobs that start consumers and bring them up to date.

Some jobs accept options that apply at the end of the run: `publish` writes the target as a plain table for downstream
readers, and `compact` merges the target's batches into a single base layer.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplefeed.functions.events import is_at_or_before_version
from ripplefeed.installation import Installation
from ripplefeed.operators.backlog import Backlog
from ripplefeed.operators.combine import union_with_tag
from ripplefeed.operators.fold import live_rows
from ripplefeed.plans.working_copies import (
    create_consumer,
    load_stored_consumer,
    take_over,
    create_installation_from_feed,
)
from ripplefeed.schemas import BIGINT, COMMIT_TIME
from ripplefeed.sources.tables import InputTables
from ripplefeed.streaming.consumer import Consumer
from ripplefeed.workspace import get_work_folder


def run_consumer_a(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    publish: bool = False,
    compact: bool = False,
) -> DataFrame:
    """Stream the feed into consumer A's ledger and return its target: one row per live order, with tax added.

    This is the entry point for scheduled runs. The ledger records every event as an audit trail, and the target is
    updated from the ledger. Later runs resume from the checkpoint and add nothing if there are no new events.
    """
    tables = InputTables(spark, data_dir)
    return _run(create_consumer("a", tables, work_dir, publish), tables, compact)


def run_consumer_b(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    publish: bool = False,
    compact: bool = False,
) -> DataFrame:
    """Stream the feed into consumer B's ledger and return its target: two lines per live order.

    Deletes are exploded into lines like all other events, so one delete removes both lines. Each line has half the
    amount, rounded to cents. B shares no checkpoint, ledger or target with A.
    """
    tables = InputTables(spark, data_dir)
    return _run(create_consumer("b", tables, work_dir, publish), tables, compact)


def start_consumer_from_snapshot(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Bootstrap a consumer from the source's baseline snapshot, stream later events, and return its ledger.

    The ledger contains one insert per order that was live at the baseline, followed by the later events unchanged.
    """
    tables = InputTables(spark, data_dir)
    consumer = create_consumer("a", tables, work_dir)
    version = tables.baseline_version()
    consumer.start_from_snapshot(
        live_rows(tables.feed().filter(is_at_or_before_version(version))),
        version,
        tables.commit_time(version),
    )
    consumer.run(tables.stream("order_feed"))
    return consumer.ledger.read()


def resume_consumer_a(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    publish: bool = False,
    compact: bool = False,
) -> DataFrame:
    """Merge the events after A's stored ledger position into its stored target and return the merged table.

    Resumes a consumer that ran elsewhere, without a full refresh. An order with a new event ends up with at most one
    row. All other stored rows are left unchanged, even if incorrect or duplicated; use `repair_target_a` to fix them.
    """
    tables = InputTables(spark, data_dir)
    return _run(load_stored_consumer("a", tables, work_dir, publish), tables, compact)


def resume_consumer_b(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    publish: bool = False,
    compact: bool = False,
) -> DataFrame:
    """Merge the events after B's stored ledger position into its stored target and return the merged table.

    Like `resume_consumer_a`, but the merge key is order ID and line number, so lines other than 1 and 2 are unchanged.
    A large backlog changes much of the table, so the first merge is compacted into a new base layer and later reads
    avoid a join with the stored rows.
    """
    tables = InputTables(spark, data_dir)
    consumer = load_stored_consumer("b", tables, work_dir, publish)
    reads_stored_rows = any(
        layer.adopted_path for layer in consumer.target.table.layers()
    )
    return _run(consumer, tables, compact or reads_stored_rows)


def run_both_consumers(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Resume both stored consumers concurrently and return each one's progress, ledger size and target size.

    Each runs independently from its own position. A failure in one does not roll back the other.
    """
    tables = InputTables(spark, data_dir)
    installation = Installation(get_work_folder(spark, work_dir))
    changes = tables.stream("order_feed")
    summaries = {}
    for report in installation.run(
        "both", changes=changes, prepare=lambda consumer: take_over(consumer, tables)
    ):
        consumer = installation.consumers[report.consumer]
        progress = {
            "from_version": report.from_version,
            "to_version": report.end_version,
            "events_read": report.events_read,
            "ledger_rows": consumer.ledger.row_count(),
        }
        rows_per_order = consumer.target.rows().groupBy("order_id").count()
        summaries[consumer.name] = rows_per_order.agg(
            *(
                F.lit(value).cast(BIGINT).alias(name)
                for name, value in progress.items()
            ),
            F.zeroifnull(F.sum("count")).alias("target_rows"),
            F.count("*").alias("target_orders"),
        )
    return union_with_tag("consumer", summaries)


def catch_up_in_bounded_runs(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, parts: int = 10
) -> DataFrame:
    """Process B's backlog in runs of whole commits, each with a budget of 1/`parts` of the backlog's events.

    The target is first rebuilt from the stored ledger. Returns each run's version range, event count and resulting
    target row count.
    """
    tables = InputTables(spark, data_dir)
    consumer = create_consumer("b", tables, work_dir)
    consumer.take_over(tables.path("ledger_b"))
    backlog = Backlog(tables.feed(), consumer.start_version())
    consumer.catch_up(backlog, budget=math.ceil(backlog.event_count() / parts))
    return consumer.bounded_runs()


def resync_expired_consumer(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Resync B from the current source snapshot alone, for when its lag exceeds the feed's retention period.

    Returns the events appended to its ledger: the net inserts, updates and deletes that it missed. Also repairs
    corrupt rows in the stored target, because the regular repair job requires the feed.
    """
    tables = InputTables(spark, data_dir)
    source = create_installation_from_feed(tables, work_dir).source
    consumer = load_stored_consumer("b", tables, work_dir)
    version = source.version()
    consumer.resync(source.rows(as_of=version), version, source.committed_at(version))
    return consumer.ledger.since(consumer.start_version()).drop(COMMIT_TIME)


def _run(consumer: Consumer, tables: InputTables, compact: bool) -> DataFrame:
    consumer.run(tables.stream("order_feed"))
    if compact:
        consumer.compact()
    return consumer.target.rows()
