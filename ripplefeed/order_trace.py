"""Trace a set of orders through the consumers' output tables as a change propagates."""

from collections.abc import Callable, Iterable, Mapping
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripplefeed.operators.combine import explode_cases, union_with_tag
from ripplefeed.operators.key_set import KeySet
from ripplefeed.schemas import VERSION
from ripplefeed.sources.change_log import ChangeLog
from ripplefeed.sources.segments import SegmentLog
from ripplefeed.streaming.consumer import Consumer
from ripplefeed.streaming.run_log import RunReport

_TRACED = "traced"


class OrderTrace:
    """Row counts for `orders` in each table at each observed stage. Events after version `since` count as new.

    Tables retain their earlier snapshots, so observing a stage reads no rows. All counts are computed in one final
    aggregation, which scans a table only once if it is unchanged between two stages.
    """

    def __init__(
        self, feed: ChangeLog, consumers: Iterable[Consumer], orders: KeySet, since: int
    ):
        self.feed = feed
        self.consumers = list(consumers)
        self.orders = orders
        self.since = since
        self._states = {_TRACED: orders.rows.select("order_id")}
        self._stages: dict[str, dict[str, Column]] = {}

    def observe(self, stage: str) -> None:
        """Record the current snapshot of every table under `stage`."""
        counts = {"source_new_events": self._new_events("feed", self.feed)}
        for consumer in self.consumers:
            name, target = consumer.name, consumer.target
            read_traced_rows = partial(target.rows, only=self.orders.narrow)
            counts[f"{name}_rows"] = self._count(
                f"target_{name}", target.table.log, read_traced_rows
            )
            counts[f"{name}_new_events"] = self._new_events(
                f"ledger_{name}", consumer.ledger
            )
        self._stages[stage] = counts

    def counts(self) -> DataFrame:
        """Return `source_new_events` and each consumer's `<name>_rows` and `<name>_new_events` per order and stage."""
        return (
            union_with_tag("state", self._states)
            .groupBy("order_id")
            .agg(
                *(
                    F.count_if(F.col("state") == snapshot_id).alias(snapshot_id)
                    for snapshot_id in self._states
                )
            )
            .filter(F.col(_TRACED) > 0)
            .select("order_id", explode_cases("stage", self._stages))
        )

    def _new_events(self, table_name: str, log: ChangeLog) -> Column:
        return self._count(table_name, log, partial(log.since, self.since))

    def _count(
        self, table_name: str, log: SegmentLog, read_rows: Callable[[], DataFrame]
    ) -> Column:
        snapshot_id = f"{table_name}_{log.next_number()}"
        if snapshot_id not in self._states:
            self._states[snapshot_id] = read_rows().select("order_id")
        return F.col(snapshot_id)


def trace_orders_by_run(
    consumer: Consumer, runs: Mapping[str, RunReport], amount_col: str
) -> DataFrame:
    """Return the number of ledger rows each run added per order, along with the order's current state.

    `runs` must hold all of the consumer's runs, oldest first. `target_amount` is the target's maximum `amount_col`.
    """
    segments = consumer.ledger.segments()
    boundaries = [0, *(report.ledger_segments for report in runs.values())]
    dfs_by_tag = {
        name: consumer.ledger.read(segments[start:end])
        for name, (start, end) in zip(runs, pairwise(boundaries))
    }
    dfs_by_tag["target"] = consumer.target.rows().select(
        "order_id", F.col(amount_col).alias("target_amount")
    )
    *run_counts, target_count = (
        F.count_if(F.col("part") == name).alias(f"{name}_rows") for name in dfs_by_tag
    )
    state_aggregations = [
        F.max(VERSION).alias("last_version"),
        target_count,
        F.max("target_amount").alias("target_amount"),
    ]
    return (
        union_with_tag("part", dfs_by_tag)
        .groupBy("order_id")
        .agg(*run_counts, *state_aggregations)
    )
