"""Summaries and batch planning for each consumer's backlog: the feed events after its position."""

from collections.abc import Iterator, Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripplefeed.functions.events import (
    is_after_version,
    is_after_any_version,
    is_delete,
    is_at_or_before_version,
)
from ripplefeed.functions.times import timestamp_ntz_literal, whole_days_between
from ripplefeed.operators.combine import get_max_value, explode_cases
from ripplefeed.operators.history import count_events_by_version
from ripplefeed.operators.standing import compute_order_status
from ripplefeed.operators.timeline import Timeline
from ripplefeed.schemas import CHANGE_TYPE, COMMIT_TIME, EVENT_KEY, INT, VERSION
from ripplefeed.workspace import materialize


def summarize_pending_changes(
    feed: DataFrame,
    targets: Mapping[str, DataFrame],
    positions: Mapping[str, int | None],
) -> DataFrame:
    """Count each consumer's pending orders and events by net effect: insert, update, delete or none."""
    consumer_columns = {}
    for name in targets:
        is_live = F.col("live")
        in_target = F.col(f"{name}_rows") > 0
        consumer_columns[name] = {
            "effect": F.when(is_live & in_target, "update")
            .when(is_live, "insert")
            .when(in_target, "delete")
            .otherwise("none"),
            "pending": F.col(f"{name}_pending"),
            "events": F.col(f"{name}_unread"),
        }
    return (
        compute_order_status(
            feed.filter(is_after_any_version(positions.values())), targets, positions
        )
        .select(explode_cases("consumer", consumer_columns))
        .filter("pending")
        .groupBy("consumer", "effect")
        .agg(F.count("*").alias("order_count"), F.sum("events").alias("events"))
    )


def build_expiry_schedule(
    feed: DataFrame,
    positions: Mapping[str, int | None],
    now: datetime | None,
    retention_days: int,
) -> DataFrame:
    """Count each consumer's distinct pending events, grouped by days left in the feed's retention period."""
    pending_events = (
        feed.filter(is_after_any_version(positions.values()))
        .select(*EVENT_KEY, COMMIT_TIME)
        .distinct()
    )
    days_left = (
        retention_days
        - whole_days_between(F.col(COMMIT_TIME), timestamp_ntz_literal(now))
    ).cast(INT)
    consumer_columns = {
        name: {"unread": is_after_version(position)}
        for name, position in positions.items()
    }
    return (
        pending_events.select(
            CHANGE_TYPE,
            VERSION,
            days_left.alias("days_left"),
            explode_cases("consumer", consumer_columns),
        )
        .filter("unread")
        .groupBy("consumer", "days_left")
        .agg(
            (F.col("days_left") <= 0).alias("expired"),
            F.count("*").alias("pending_events"),
            F.count_if(is_delete()).alias("pending_deletes"),
            F.min(VERSION).alias("first_version"),
        )
    )


class Backlog:
    """The pending `events` after a position. Per-commit event counts are computed once and materialized."""

    def __init__(self, feed: DataFrame, position: int | None):
        events = self.events = feed.filter(is_after_version(position))
        timeline = Timeline.measured(events, keys=(), position=VERSION)
        self._commits = materialize(
            timeline.running_total(
                count_events_by_version(events), F.col("events"), "events_so_far"
            )
        )

    def event_count(self) -> int:
        """Return the total number of events in the backlog."""
        return get_max_value(self._commits, "events_so_far") or 0

    def stops(self, position: int | None, budget: int) -> Iterator[int]:
        """Yield the end version of each batch after `position`, greedily packing whole commits up to `budget` events.

        A commit with more than `budget` events forms its own batch.
        """
        processed_count = (
            get_max_value(
                self._commits.filter(is_at_or_before_version(position)), "events_so_far"
            )
            or 0
        )
        while True:
            batch_filter = f"events_so_far BETWEEN {processed_count + 1:d} AND {processed_count + budget:d} OR events_so_far - events = {processed_count:d}"
            last_commit = (
                self._commits.filter(batch_filter).orderBy(F.desc(VERSION)).first()
            )
            if last_commit is None:
                return
            yield last_commit[VERSION]
            processed_count = last_commit["events_so_far"]
