"""Validate an incoming feed and quarantine invalid events before they reach consumers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripplefeed.folder import Folder
from ripplefeed.functions.events import CHANGE_TYPES, INSERT, POSTIMAGE, has_change_type
from ripplefeed.functions.money import with_tax
from ripplefeed.operators.combine import union_all
from ripplefeed.schemas import (
    BIGINT,
    CHANGE_EVENT,
    CHANGE_TYPE,
    TEXT,
    VERSION,
    schema_of,
)
from ripplefeed.session import run_concurrently
from ripplefeed.sources.change_log import ChangeLog
from ripplefeed.sources.segments import SegmentLog
from ripplefeed.streaming.runner import StreamJob

ACCEPTED = "accepted"


def validate_event() -> Column:
    """Return a column with the event's rejection reason, or 'accepted'. Deletes are always accepted."""
    amount = F.col("amount")
    return (
        F.when(
            F.col(CHANGE_TYPE).isNull() | ~has_change_type(*CHANGE_TYPES), "bad_type"
        )
        .when(
            has_change_type(INSERT, POSTIMAGE)
            & amount.isNotNull()
            & with_tax(amount).isNull(),
            "tax_overflow",
        )
        .otherwise(ACCEPTED)
    )


class FeedValidator(StreamJob):
    """Deduplicates events and routes each to the `clean` feed, which consumers can stream, or to `quarantine`."""

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.clean = ChangeLog(folder / "clean")
        self.quarantine = SegmentLog(
            folder / "quarantine", schema_of(*CHANGE_EVENT, verdict=TEXT)
        )
        self._arrivals = SegmentLog(
            folder / "arrivals",
            schema_of(_commit_version=BIGINT, verdict=TEXT, count=BIGINT),
        )

    def apply(self, events: DataFrame, label: str) -> None:
        """Route previously unseen events and count all received events, including duplicates."""
        validated = events.withColumn("verdict", validate_event())
        is_accepted = F.col("verdict") == ACCEPTED
        writes = [
            lambda: self.clean.append_unseen(validated.filter(is_accepted), label),
            lambda: self.quarantine.append_unseen(
                validated.filter(~is_accepted), label
            ),
            lambda: self._arrivals.append(
                validated.groupBy(VERSION, "verdict").count(), label
            ),
        ]
        run_concurrently(events.sparkSession, writes)

    def tally(self) -> DataFrame:
        """Count written `events` and dropped duplicates (`dropped_repeats`) per commit and verdict."""
        written = union_all(
            [
                self.clean.read().withColumn("verdict", F.lit(ACCEPTED)),
                self.quarantine.read(),
            ]
        )
        event_count = F.count("order_id")
        return (
            union_all([written, self._arrivals.read()])
            .groupBy(F.col(VERSION).alias("commit_version"), "verdict")
            .agg(
                event_count.alias("events"),
                (F.sum("count") - event_count).alias("dropped_repeats"),
            )
        )
