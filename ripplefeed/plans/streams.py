"""Streaming jobs that maintain derived tables from a feed or ledger. Each processes the available data and stops.

Jobs with keyed tables accept `compact`, which compacts the accumulated batches at the end of the run.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ripplefeed.operators.views import ENRICHED_ORDERS, ORDER_LINES, VARIABLE_LINES
from ripplefeed.schemas import COMMIT_TIME, SEQUENCING
from ripplefeed.sources.tables import InputTables
from ripplefeed.streaming.aggregates import DailyChangeVolume, RegionTotals
from ripplefeed.streaming.extremes import CustomerExtremes
from ripplefeed.streaming.keyed_apply import KeyedUpsertJob
from ripplefeed.streaming.order_history import OrderHistory
from ripplefeed.streaming.quarantine import FeedValidator
from ripplefeed.streaming.runner import append_available_to_table
from ripplefeed.streaming.target import Target
from ripplefeed.streaming.update_audit import UpdateAudit
from ripplefeed.workspace import get_work_folder


def enriched_change_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream consumer A's ledger as tax-enriched change events, including deletes.

    This lets a downstream keyed table replicate A without access to the source. Preimages and events with a null
    change type are dropped.
    """
    changes_df = ENRICHED_ORDERS.changes(
        InputTables(spark, data_dir).stream("ledger_a")
    )
    return append_available_to_table(
        changes_df, get_work_folder(spark, work_dir) / "enriched_changes"
    )


def line_change_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream consumer B's ledger as line-level change events. Deletes are also exploded into one event per line.

    A downstream table keyed by order ID and line number can apply them directly.
    """
    changes_df = ORDER_LINES.changes(InputTables(spark, data_dir).stream("ledger_b"))
    changes_df = changes_df.select(
        *ORDER_LINES.schema.names, *SEQUENCING.names, COMMIT_TIME
    )
    return append_available_to_table(
        changes_df, get_work_folder(spark, work_dir) / "line_changes"
    )


def quarantine_bad_events(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate the feed, split it into valid and quarantined events, and count both per commit.

    An event is quarantined as 'bad_type' if its change type is invalid, or as 'tax_overflow' if its taxed amount
    would overflow. Deletes always pass, since quarantining one would leave the deleted order live downstream.
    """
    validator = FeedValidator(get_work_folder(spark, work_dir) / "screen")
    validator.run(InputTables(spark, data_dir).stream("order_feed"))
    return validator.tally()


def stream_region_totals(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    compact: bool = False,
) -> DataFrame:
    """Maintain live order counts and total amounts per region, with retractions for deletes, updates and region moves.

    Retractions use the job's own per-order state, so missing preimages and incorrect old values in the feed cannot
    make the totals drift.
    """
    totals = RegionTotals(get_work_folder(spark, work_dir) / "region_totals")
    totals.run(InputTables(spark, data_dir).stream("order_feed"), compact)
    return totals.table.read()


def stream_customer_extremes(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    compact: bool = False,
) -> DataFrame:
    """Maintain each customer's largest and most recent live order, falling back to the next when one is removed.

    Deleted and overwritten values do not affect the result, and a customer without live orders has no row.
    """
    extremes = CustomerExtremes(get_work_folder(spark, work_dir) / "customer_extremes")
    extremes.run(InputTables(spark, data_dir).stream("order_feed"), compact)
    return extremes.table.read()


def stream_variable_lines(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    compact: bool = False,
) -> DataFrame:
    """Maintain a table with one line per 100 of an order's amount, deleting stale lines when the order changes.

    An order has 1 to 12 lines. They are replaced as a set, so the job needs neither preimages nor the old amount.
    """
    target = Target(get_work_folder(spark, work_dir) / "variable_lines", VARIABLE_LINES)
    target.run(InputTables(spark, data_dir).stream("order_feed"), compact)
    return target.rows()


def stream_update_diffs(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain an audit table with the old and new value of every column changed by an update.

    The preimage and postimage may arrive in any order and in different runs; each is buffered until it is matched.
    """
    audit = UpdateAudit(get_work_folder(spark, work_dir) / "update_audit")
    audit.run(InputTables(spark, data_dir).stream("order_feed"))
    return audit.table.read()


def stream_daily_change_volume(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    compact: bool = False,
) -> DataFrame:
    """Maintain daily counts of inserts, updates and deletes per region, with the net change in amount.

    Duplicate events are counted once, and late-arriving events are attributed to their commit date.
    """
    daily_volume = DailyChangeVolume(get_work_folder(spark, work_dir) / "daily_volume")
    daily_volume.run(InputTables(spark, data_dir).stream("order_feed"), compact)
    return daily_volume.table.read()


def stream_order_history(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    compact: bool = False,
) -> DataFrame:
    """Maintain an SCD Type 2 order history table for consumers that must retain overwritten values.

    The result matches `order_history_intervals`, but each run writes only the intervals its events open or close.
    """
    history = OrderHistory(get_work_folder(spark, work_dir) / "order_history")
    history.run(InputTables(spark, data_dir).stream("order_feed"), compact)
    return history.intervals()


def apply_configured_changes(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    table: str = "order_updates",
    keys: Sequence[str] = ("customer", "region"),
    sequence_by: Sequence[str] = ("submitted_at", "update_id"),
    delete_when: str = "amount <= 0",
    leave_out: Sequence[str] = ("submitted_at", "update_id"),
    compact: bool = False,
) -> DataFrame:
    """Upsert the latest row per key from any change table; by default, the last submitted order per customer and region.

    A key is deleted if its latest row matches `delete_when`, and a late-arriving older row does not reinsert it.
    """
    changes_df = InputTables(spark, data_dir).stream(table)
    output_dir = get_work_folder(spark, work_dir) / f"latest_{table}"
    upsert_job = KeyedUpsertJob(
        output_dir, changes_df.schema, keys, sequence_by, delete_when, leave_out
    )
    upsert_job.run(changes_df, compact)
    return upsert_job.rows()
