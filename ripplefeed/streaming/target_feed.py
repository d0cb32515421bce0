"""A change feed for a derived table, so downstream consumers can read that table's changes instead of the source's."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripplefeed.folder import Folder
from ripplefeed.functions.times import utc_now
from ripplefeed.operators.mutations import diff_to_change_events, with_commit_metadata
from ripplefeed.operators.views import ViewDefinition
from ripplefeed.schemas import CHANGE_TYPE, SEQUENCING, UTC_TIME, VERSION, schema_of
from ripplefeed.sources.change_log import ChangeLog
from ripplefeed.streaming.consumer import Consumer
from ripplefeed.streaming.run_log import RunReport


class TargetFeed:
    """Publishes the net changes to a consumer's target as commits numbered from 1. Requires one row per order."""

    def __init__(self, consumer: Consumer):
        if consumer.target.view.rows_per_order != 1:
            raise ValueError(
                f"the target of consumer {consumer.name} does not have one row per order"
            )
        self.consumer = consumer
        event_schema = schema_of(
            *consumer.target.view.schema, *SEQUENCING, _commit_timestamp=UTC_TIME
        )
        self.log = ChangeLog(consumer.folder / "target_feed", event_schema)

    def commit(self) -> None:
        """Append the changes since the last commit. Do nothing if the target has no new batches.

        Only orders in the new batches are compared, and an order with no net change produces no event.
        """
        with self.consumer.lease.held():
            table = self.consumer.target.table
            commits = self.log.segments()
            start = commits[-1].notes["target_segments"] if commits else 0
            end = table.log.next_number()
            if end > start:
                before_df, after_df = (
                    df.drop(*SEQUENCING.names)
                    for df in table.changed_between(start, end)
                )
                events = with_commit_metadata(
                    diff_to_change_events(before_df, after_df),
                    len(commits) + 1,
                    utc_now(),
                )
                self.log.append(events, f"target-{end}", target_segments=end)


class ConsumerChain:
    """Connects an upstream consumer to a `downstream` consumer that reads only the upstream target's change feed."""

    def __init__(self, upstream: Consumer, folder: Folder, view: ViewDefinition):
        self.feed = TargetFeed(upstream)
        self.downstream = Consumer(
            "downstream", folder, view, events=self.feed.log.schema
        )

    def run(self, changes: DataFrame) -> list[RunReport]:
        """Propagate new events in `changes` through both consumers. An interrupted run is completed by the next one."""
        upstream_report = self.feed.consumer.run(changes)
        self.feed.commit()
        return [upstream_report, self.downstream.run(self.feed.log.stream())]

    def trace(self) -> DataFrame:
        """Return each downstream ledger event with its order's current line count as `downstream_lines`."""
        line_counts = self.downstream.target.rows().groupBy("order_id").count()
        events = self.downstream.ledger.read().join(line_counts, "order_id", "left")
        return events.select(
            F.col(VERSION).alias("target_version"),
            F.col(CHANGE_TYPE).alias("change_type"),
            *self.feed.consumer.target.view.schema.names,
            F.zeroifnull("count").alias("downstream_lines"),
        )
