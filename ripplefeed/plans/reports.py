"""Reports on the stored consumers' progress and lag relative to the source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplefeed.functions.key_lists import comma_separated, parse_key_list
from ripplefeed.operators import backlog, observation
from ripplefeed.operators.fold import live_order_ids
from ripplefeed.operators.key_requests import (
    INSPECT_REQUEST,
    validate_requests,
    explode_order_ids,
    filter_by_kind,
)
from ripplefeed.operators.saved_reports import decode_entries
from ripplefeed.operators.standing import count_orders_by_status, add_status_labels
from ripplefeed.sources.tables import RETENTION_DAYS, InputTables


def observe_full_state(
    spark: SparkSession, data_dir: str, focus: str = observation.DEFAULT_FOCUS
) -> DataFrame:
    """Return the full state as JSON sections: metrics, `focus` and sample orders, and both ledgers' latest entries.

    `focus` is a comma-separated list of order IDs. An invalid list raises `ValueError` before any data is read.
    """
    order_ids = parse_key_list(focus)
    return observation.build_state_report(
        _load_system_state(InputTables(spark, data_dir)), order_ids
    )


def state_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the source, target and ledger row counts, and the event counts since the baseline.

    When both consumers have caught up, A has as many rows as the source and B twice as many. Except for the source's
    live orders, rows are counted as stored, including duplicates.
    """
    return observation.metrics(_load_system_state(InputTables(spark, data_dir)))


def catch_up_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer's count of unread events since the baseline, and whether both have caught up.

    `pending_events` is a difference of two counts, which makes it cheap enough to poll. Use
    `check_ledger_completeness` to reconcile individual events.
    """
    tables = InputTables(spark, data_dir)
    return observation.catch_up(
        tables.feed(), tables.ledgers(), tables.baseline_version()
    )


def record_presence(
    spark: SparkSession, data_dir: str, include_samples: bool = True
) -> DataFrame:
    """Report whether the orders in inspect requests, and the sample orders, exist in the source and each target.

    Use it to check whether a delete has propagated. Returns one row per order, including unknown IDs. Orders deleted
    from the source show the values still stored in A. The sample orders are IDs 1 to 15 and are listed last.
    """
    tables = InputTables(spark, data_dir)
    requested_ids = explode_order_ids(
        validate_requests(filter_by_kind(tables.read("key_requests"), INSPECT_REQUEST))
    )
    return observation.get_order_presence(
        tables.feed(), tables.targets(), requested_ids, include_samples
    )


def record_status(
    spark: SparkSession, data_dir: str, include_samples: bool = True
) -> DataFrame:
    """Return `record_presence` with a status label per table, showing where a delete has not yet propagated."""
    return add_status_labels(record_presence(spark, data_dir, include_samples))


def record_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every known order in the source and both targets, and count the orders per combination of labels.

    Orders labeled 'Pending delete' in A or 'stale' in B exist in that target but not in the source.
    """
    tables = InputTables(spark, data_dir)
    return count_orders_by_status(tables.feed(), tables.targets())


def ledger_commit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each consumer's ledger by commit and change type, with the ten smallest order IDs per group.

    Shows that consumers read incrementally: one large entry for the snapshot, followed only by changes.
    """
    return _with_ids_as_text(
        observation.summarize_ledger_entries(InputTables(spark, data_dir).ledgers())
    )


def ledger_recent_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer's twelve latest `ledger_commit_history` entries, showing what its recent runs read."""
    return _with_ids_as_text(
        observation.get_recent_ledger_entries(InputTables(spark, data_dir).ledgers())
    )


def decode_state_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the saved JSON state reports into typed columns and flag malformed payloads.

    Each section populates its own columns. Types are not coerced: a field of the wrong JSON type is null, and a
    payload that is not exactly one JSON object is not `readable`.
    """
    return decode_entries(InputTables(spark, data_dir).read("observation_log"))


def preview_pending_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders that each consumer's next run will insert, update, delete or leave unchanged.

    This dry run writes nothing and lets an operator detect a mass delete before it reaches a target.
    """
    tables = InputTables(spark, data_dir)
    return backlog.summarize_pending_changes(
        tables.feed(), tables.targets(), tables.positions()
    )


def retention_exposure(
    spark: SparkSession, data_dir: str, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Count each consumer's unread events, including expired ones, by days of retention left as of the last commit.

    Shows how soon each consumer must run. A consumer with expired events needs `resync_expired_consumer`.
    """
    tables = InputTables(spark, data_dir)
    return backlog.build_expiry_schedule(
        tables.feed(), tables.positions(), tables.last_commit_time(), retention_days
    )


def _load_system_state(tables: InputTables) -> observation.SystemState:
    feed = tables.feed()
    return observation.SystemState(
        feed=feed,
        history=feed,
        live_orders=live_order_ids(feed),
        ledgers=tables.ledgers(),
        targets=tables.targets(),
        baseline=tables.baseline_version(),
    )


def _with_ids_as_text(entries: DataFrame) -> DataFrame:
    return entries.withColumn("sample_ids", comma_separated(F.col("sample_ids")))
