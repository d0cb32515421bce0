"""Data quality checks for the stored feed, ledgers and targets, and the related repair jobs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ripplefeed.operators import audits
from ripplefeed.operators.combine import union_with_tag
from ripplefeed.operators.saved_reports import evaluate_checks
from ripplefeed.operators.views import CONSUMER_VIEWS
from ripplefeed.plans.working_copies import load_stored_consumer
from ripplefeed.session import run_concurrently
from ripplefeed.sources.tables import InputTables


def check_target_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that A has one row and B two per live order, at both the latest version and each consumer's position.

    A consumer that fails 'caught_up' may just be lagging. One that fails 'at_position' has a corrupt target.
    """
    tables = InputTables(spark, data_dir)
    return audits.reconcile_row_counts(
        tables.feed(), tables.targets(), tables.positions(), CONSUMER_VIEWS
    )


def check_target_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned target rows and live orders missing from a target, flagging those that lag may explain.

    An 'orphan' or 'missing' order with `has_pending` has an unread event, which the next run will apply. The others
    need a repair.
    """
    tables = InputTables(spark, data_dir)
    return audits.find_orphan_and_missing_orders(
        tables.feed(), tables.targets(), tables.positions()
    )


def check_target_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in each target and report whether their rows differ. A's keys use line number 0.

    Duplicate keys cause double counting downstream. One variant means the rows are exact duplicates; more than one
    means they conflict.
    """
    targets = InputTables(spark, data_dir).targets()
    duplicates = {
        name: audits.find_duplicate_keys(target, CONSUMER_VIEWS[name])
        for name, target in targets.items()
    }
    return (
        union_with_tag("consumer", duplicates)
        .fillna({"line_number": 0})
        .select("consumer", "order_id", "line_number", "row_count", "variants")
    )


def check_lines_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose stored lines are not exactly one line 1 and one line 2 with matching values.

    Detects missing, duplicate and unexpected lines, and updates applied to only one line, using only B's target.
    """
    return audits.find_orders_with_invalid_lines(
        InputTables(spark, data_dir).read("target_b")
    )


def check_taxed_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows in A's target whose taxed amount is inconsistent with their amount, in one scan without the feed."""
    return audits.find_tax_mismatches(InputTables(spark, data_dir).read("target_a"))


def check_logged_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each stage of every saved delete check against the rules for catch-up, isolation, idle runs and reset.

    Returns six rows per check. A stage is 'unknown' if a required metric was not logged or cannot be
    parsed.
    """
    return evaluate_checks(InputTables(spark, data_dir).read("observation_log"))


def check_feed_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing events: unpaired images, inserts of live orders, changes to absent orders and wrong pre-images.

    Gaps in the feed propagate to every consumer, so run this check first when the targets look wrong.
    Returns one row per order, version and violation, and no rows for a valid feed.
    """
    return audits.find_sequence_violations(InputTables(spark, data_dir).feed())


def check_ledger_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, per commit, that each consumer recorded every feed event exactly once.

    Covers the commits between a ledger's snapshot and its position, and counts missing, unexpected and duplicate
    events. Use `backfill_ledgers` to add the missing ones.
    """
    tables = InputTables(spark, data_dir)
    return audits.ledger_completeness(tables.feed(), tables.ledgers())


def check_consumer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that differ between the two ledgers at their latest common version, without reading the feed.

    The consumers started at different versions, but their ledgers must yield the same state. The check still works
    after those feed versions have expired.
    """
    tables = InputTables(spark, data_dir)
    common_version = min(
        (version for version in tables.positions().values() if version is not None),
        default=None,
    )
    return audits.find_ledger_mismatches(
        tables.read("ledger_a"), tables.read("ledger_b"), common_version
    )


def repair_target_a(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Repair incorrect orders in a working copy of A's target and return the fixes. A second run is a no-op.

    The target is compared with the feed up to the consumer's position, so lag is not mistaken for corruption. Only
    incorrect orders are rewritten; the ledger and position are unchanged.
    """
    tables = InputTables(spark, data_dir)
    return load_stored_consumer("a", tables, work_dir).repair(tables.feed())


def repair_target_b(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Repair missing, duplicate, unexpected and incorrect lines in a working copy of B's target and return the fixes.

    Like `repair_target_a`, with one fix per order and line number.
    """
    tables = InputTables(spark, data_dir)
    return load_stored_consumer("b", tables, work_dir).repair(tables.feed())


def backfill_ledgers(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill missing events into a working copy of each stored ledger and return them.

    The affected orders are also corrected in the working copies of the targets. Consumer positions are unchanged.
    """
    tables = InputTables(spark, data_dir)

    def backfill(name: str) -> tuple[str, DataFrame]:
        return name, load_stored_consumer(name, tables, work_dir).backfill(
            tables.feed()
        )

    return union_with_tag(
        "consumer",
        dict(
            run_concurrently(
                spark, [partial(backfill, name) for name in CONSUMER_VIEWS]
            )
        ),
    )
