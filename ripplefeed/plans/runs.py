"""Reports on consumer run history."""

from pyspark.sql import DataFrame, SparkSession

from ripplefeed.operators import runs
from ripplefeed.operators.key_requests import DELETE_REQUEST, filter_by_kind
from ripplefeed.sources.tables import RETENTION_DAYS, InputTables


def consumer_health(
    spark: SparkSession, data_dir: str, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Return one row per consumer for alerting: backlog and lag as of the last commit, latest runs, and status.

    `verdict` is the first matching status among 'expired', 'failing', 'lagging' and 'caught_up'.
    """
    tables = InputTables(spark, data_dir)
    as_of = tables.last_commit_time()
    return runs.compute_consumer_health(
        tables.read("consumer_runs"),
        tables.feed(),
        tables.positions(),
        as_of,
        retention_days,
    )


def consumer_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer outage (consecutive failed runs): cause, recovery time, and delayed events and deletes."""
    tables = InputTables(spark, data_dir)
    return runs.find_outages(tables.read("consumer_runs"), tables.feed())


def delete_propagation_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the propagation delay of each order delete per consumer, or null if it has not been applied yet.

    Use this to monitor an SLA such as "deleted everywhere within a day". A delete counts as applied when the first
    successful run that covers its version ends.
    """
    tables = InputTables(spark, data_dir)
    return runs.compute_delete_delays(tables.read("consumer_runs"), tables.feed())


def consumer_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, successful and idle runs, and the events they read, per consumer and day.

    Many idle runs indicate that a consumer is scheduled too often. Its first successful run loads a snapshot and
    counts as reading zero events.
    """
    tables = InputTables(spark, data_dir)
    return runs.summarize_daily_runs(tables.read("consumer_runs"), tables.feed())


def deletes_during_active_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delete requests blocked by an active consumer run, and when each block ended.

    These requests must be resubmitted. `blocked_until` is null while a blocking run is still active.
    """
    tables = InputTables(spark, data_dir)
    return runs.find_blocked_requests(
        tables.read("consumer_runs"),
        filter_by_kind(tables.read("key_requests"), DELETE_REQUEST),
    )


def fit_run_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each consumer's startup time, time per event and backlog processing time from its run history.

    Uses least-squares linear regression. The estimates are null if all runs read the same number of events.
    """
    tables = InputTables(spark, data_dir)
    return runs.fit_duration_model(tables.read("consumer_runs"), tables.feed())
