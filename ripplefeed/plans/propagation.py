"""Jobs that modify the source and propagate the changes to the consumers' tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplefeed.delete_check import DeletePropagationCheck
from ripplefeed.functions.events import INSERT, has_change_type, is_effective
from ripplefeed.operators.combine import union_all
from ripplefeed.operators.key_set import KeySet
from ripplefeed.operators.mutations import get_latest_updates
from ripplefeed.operators.standing import compute_order_status
from ripplefeed.order_trace import OrderTrace
from ripplefeed.plans.working_copies import (
    create_installation_from_tables,
    create_installation_from_feed,
)
from ripplefeed.schemas import CHANGE_TYPE, VERSION
from ripplefeed.sources.tables import InputTables


def upsert_and_propagate(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Catch up consumer A, upsert the pending updates into the source, and run A on that commit only.

    Returns A's target with the commit's `effect` on each row. The upsert is idempotent: a retry commits nothing new.
    """
    tables = InputTables(spark, data_dir)
    installation = create_installation_from_feed(tables, work_dir)
    installation.run("a")
    commit_events = installation.source.upsert(
        get_latest_updates(tables.read("order_updates")),
        tables.edition("order_updates"),
    )
    installation.run("a")

    effect = F.when(has_change_type(INSERT), "inserted").otherwise("updated")
    effects = commit_events.filter(is_effective()).select(
        "order_id", effect.alias("effect")
    )
    return (
        installation.consumers["a"]
        .target.rows()
        .join(effects, "order_id", "left")
        .fillna({"effect": "untouched"})
    )


def delete_and_propagate(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Catch up both consumers, delete the requested orders from the source, then run A followed by B.

    Returns each requested order's target row counts and new ledger event counts after the delete and after each run.
    """
    tables = InputTables(spark, data_dir)
    installation = create_installation_from_feed(tables, work_dir)
    installation.run("both")
    version_before = installation.source.version()
    installation.desk.delete(tables.read("key_requests"))

    accepted_table = installation.desk.register.accepted
    requested_keys = KeySet(
        accepted_table.read(), ["order_id"], accepted_table.row_count()
    )
    trace = OrderTrace(
        installation.source.feed,
        installation.consumers.values(),
        requested_keys,
        since=version_before,
    )
    trace.observe("deleted")
    for name in ("a", "b"):
        installation.run(name)
        trace.observe(f"{name}_run")
    return trace.counts().select(
        "stage",
        "order_id",
        (F.col("source_new_events") > 0).alias("was_live"),
        "a_rows",
        F.col("b_rows").alias("b_lines"),
        "a_new_events",
        "b_new_events",
    )


def reset_and_catch_up(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Restore the missing master orders, then bring both stored consumers up to date without a full refresh.

    Returns each order that is live or in a target after the reset, with a `restored` flag and its target row counts.
    """
    tables = InputTables(spark, data_dir)
    installation = create_installation_from_tables(tables, work_dir)
    version_before = installation.source.version()
    snapshot = installation.source.live_ids().withColumns(
        {CHANGE_TYPE: F.lit(INSERT), VERSION: F.lit(version_before)}
    )
    installation.run("reset", master=tables.read("master_orders"))

    targets = {
        name: consumer.target.rows()
        for name, consumer in installation.consumers.items()
    }
    restore_events = installation.source.changes(first_version=version_before + 1)
    return (
        compute_order_status(
            union_all([snapshot, restore_events]),
            {**targets, "restored": restore_events},
        )
        .filter("live OR a_rows > 0 OR b_rows > 0")
        .select(
            "order_id",
            (F.col("restored_rows") > 0).alias("restored"),
            F.col("live").alias("source_present"),
            "a_rows",
            F.col("b_rows").alias("b_lines"),
        )
    )


def verify_delete_propagation(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the delete propagation check on the full source and return the counts per stage. Raises on a count mismatch.

    The stages are: reset, delete one order, run A, run B, a no-op run of both, and a second reset, which runs even
    after a failure. Together they verify that a delete appends one event to each ledger and that the consumers are
    independent. The counts are also saved as JSON under `checks` in the work folder.
    """
    tables = InputTables(spark, data_dir)
    return DeletePropagationCheck(
        create_installation_from_feed(tables, work_dir), tables.read("master_orders")
    ).run()
