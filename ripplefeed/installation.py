"""Orchestration and maintenance operations for a source and its two consumers."""

import re
from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripplefeed.folder import Folder
from ripplefeed.functions.key_lists import MAX_ORDER_ID, parse_key_list
from ripplefeed.operators.combine import union_with_tag, union_all
from ripplefeed.operators.observation import SystemState
from ripplefeed.operators.views import CONSUMER_VIEWS
from ripplefeed.session import run_concurrently
from ripplefeed.sources.order_source import OrderSource
from ripplefeed.streaming.consumer import Consumer, RunReport
from ripplefeed.streaming.request_desk import DeleteRequestProcessor

ACTIONS = ("a", "b", "both", "reset")
NAME_PATTERN = "[A-Za-z_][A-Za-z0-9_]*"


def resolve_namespace_path(root: Folder, catalog: str, schema: str) -> Folder:
    """Return the installation directory for `catalog.schema`, validating both names to prevent path traversal."""
    for name in (catalog, schema):
        if not re.fullmatch(NAME_PATTERN, name):
            raise ValueError(f"the name {name!r} does not match {NAME_PATTERN}")
    return root / catalog / schema


class Installation:
    """A source and its consumers 'a' (enriched orders) and 'b' (order lines), stored in one directory.

    With `publish`, every consumer run ends by publishing its target as a plain table.
    """

    def __init__(self, folder: Folder, publish: bool = False):
        self.folder = folder
        self.source = OrderSource(folder / "source")
        self.desk = DeleteRequestProcessor(folder / "delete_requests", self.source)
        self.consumers = {
            name: Consumer(name, folder / f"consumer_{name}", view, publish=publish)
            for name, view in CONSUMER_VIEWS.items()
        }

    def run(
        self,
        action: str,
        master: DataFrame | None = None,
        changes: DataFrame | None = None,
        prepare: Callable[[Consumer], object] | None = None,
    ) -> list[RunReport]:
        """Run consumer 'a', 'b' or 'both'. The 'reset' action restores the `master` orders and then runs both.

        A new consumer bootstraps from a snapshot; no action triggers a full refresh. Consumers run concurrently and
        independently, so a failure in one does not roll back the other. Raises `BusyError` if a selected consumer
        is already running. For an external source, pass its `changes` stream on every run. `prepare` is a pre-run
        hook, e.g. for importing existing tables, and also runs independently for each consumer.
        """
        if action not in ACTIONS:
            raise ValueError(
                f"the action must be one of {', '.join(ACTIONS)}, not {action!r}"
            )
        if action == "reset" and master is None:
            raise ValueError("a reset needs the master orders")
        if action == "reset" and changes is not None:
            raise ValueError("a source that is kept elsewhere cannot be reset")
        consumers = (
            [self.consumers[action]]
            if action in self.consumers
            else list(self.consumers.values())
        )
        _require_no_active_leases(consumers)
        if action == "reset":
            self.source.restore(master)
        if changes is None and any(consumer.is_new() for consumer in consumers):
            self.source.compact()

        def prepare_and_run(consumer: Consumer) -> RunReport:
            if prepare:
                prepare(consumer)
            return (
                self._run_consumer(consumer)
                if changes is None
                else consumer.run(changes)
            )

        return run_concurrently(
            self.folder.spark,
            [partial(prepare_and_run, consumer) for consumer in consumers],
        )

    def delete(self, id_list: str, max_id: int = MAX_ORDER_ID) -> DataFrame:
        """Delete the orders in a comma-separated ID list from the source only. Fails if a consumer is running."""
        order_ids = parse_key_list(id_list, max_id)
        _require_no_active_leases(self.consumers.values())
        return self.source.delete_where(F.col("order_id").isin(order_ids))

    def roll_back(self, version: int) -> DataFrame:
        """Roll back only the source to an earlier version. Fails if a consumer is running."""
        if not 0 <= version <= self.source.version():
            raise ValueError(
                f"the source has versions 0 to {self.source.version()}, not {version}"
            )
        _require_no_active_leases(self.consumers.values())
        return self.source.roll_back(version)

    def compact(self) -> list[str]:
        """Compact the source history and both targets' layers to make later reads cheaper.

        No files are deleted. Returns glob patterns for obsolete target files, safe to delete once active reads finish.
        """
        self.source.compact()
        return [
            pattern
            for consumer in self.consumers.values()
            for pattern in consumer.compact()
        ]

    def state(self) -> SystemState:
        """Return a snapshot of all tables, unaffected by later commits and runs."""
        return SystemState(
            feed=self.source.feed.read(),
            history=self.source.feed.condensed(),
            live_orders=self.source.feed.live_rows(values=()),
            ledgers={
                name: consumer.ledger.read()
                for name, consumer in self.consumers.items()
            },
            targets={
                name: consumer.target.rows()
                for name, consumer in self.consumers.items()
            },
            baseline=self.source.baseline()["baseline_version"],
        )

    def metrics(self) -> dict[str, int]:
        """Return table row counts and event counts since the baseline. Log counts come from the log summaries."""
        baseline = self.source.baseline()["baseline_version"]
        tables = {
            "source": self.source,
            **{name: consumer.target for name, consumer in self.consumers.items()},
        }
        row_counts = run_concurrently(
            self.folder.spark, [table.row_count for table in tables.values()]
        )
        counts = {
            f"{name}_rows": row_count
            for name, row_count in zip(tables, row_counts, strict=True)
        }
        for name, consumer in self.consumers.items():
            counts[f"{name}_total_events"] = consumer.ledger.row_count()
            counts[f"{name}_round_events"] = consumer.ledger.count_since(baseline)
        return {**counts, "source_round_events": self.source.feed.count_since(baseline)}

    def run_log(self) -> DataFrame:
        """Return the union of both consumers' run logs."""
        return union_all(
            consumer.run_log.read() for consumer in self.consumers.values()
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return all tables keyed by name, for ad hoc queries."""
        return {
            "live_orders": self.source.rows(),
            "order_feed": self.source.feed.read(),
            "reset_baseline": self.source.baseline_table(),
            **{
                f"ledger_{name}": consumer.ledger.read()
                for name, consumer in self.consumers.items()
            },
            **{
                f"target_{name}": consumer.target.rows()
                for name, consumer in self.consumers.items()
            },
            "run_log": self.run_log(),
        }

    def audit(self) -> DataFrame:
        """Count `findings` per table: missing ledger events and mismatched target keys. Consumer lag is not counted."""
        feed, findings = self.source.feed.read(), {}
        for name, consumer in self.consumers.items():
            findings[f"ledger_{name}"] = consumer.lost_events(feed)
            findings[f"target_{name}"] = consumer.wrong_keys(feed)
        counts = {
            table: df.agg(F.count("*").alias("findings"))
            for table, df in findings.items()
        }
        return union_with_tag("table_name", counts)

    def _run_consumer(self, consumer: Consumer) -> RunReport:
        if not consumer.is_new():
            return consumer.run(self.source.feed.stream(consumer.start_version()))
        version = self.source.version()
        return consumer.start_from_snapshot(
            self.source.rows(as_of=version), version, self.source.committed_at(version)
        )


def _require_no_active_leases(consumers: Iterable[Consumer]) -> None:
    for consumer in consumers:
        consumer.lease.require_free()
