"""Validate and record key requests, and execute delete requests."""

from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripplefeed.folder import Folder
from ripplefeed.functions.key_lists import OK
from ripplefeed.operators.combine import union_all
from ripplefeed.operators.key_requests import (
    DELETE_REQUEST,
    validate_requests,
    explode_order_ids,
    filter_by_kind,
)
from ripplefeed.operators.key_set import KeySet
from ripplefeed.schemas import BIGINT, KEY_REQUEST, TEXT, UTC_TIME, VERSION, schema_of
from ripplefeed.session import run_concurrently
from ripplefeed.sources.order_source import OrderSource
from ripplefeed.sources.segments import SegmentLog
from ripplefeed.streaming.runner import StreamJob


class RequestRegistry:
    """Stores the keys of `accepted` requests, and `rejected` requests with their raw key list and rejection reason.

    Each request is recorded once, regardless of how often or how late it is retried.
    """

    def __init__(self, folder: Folder):
        accepted_schema = schema_of(
            request_id=BIGINT, requested_at=UTC_TIME, order_id=BIGINT
        )
        self.accepted = SegmentLog(
            folder / "accepted", accepted_schema, sort_by=["request_id"]
        )
        self.rejected = SegmentLog(
            folder / "rejected",
            schema_of(*KEY_REQUEST, verdict=TEXT),
            sort_by=["request_id"],
        )

    def record(self, requests: DataFrame, label: str | None = None) -> None:
        """Validate a batch of requests and append the new ones to `accepted` or `rejected`."""
        label = label or f"requests-{uuid4().hex}"
        validated = validate_requests(requests.distinct())

        def append_new_requests(log: SegmentLog, df: DataFrame) -> None:
            if log.row_count():
                existing = KeySet.measured(requests, ["request_id"]).narrow(log.read())
                df = df.join(existing, "request_id", "left_anti")
            log.append(df, label)

        writes = [
            partial(append_new_requests, self.accepted, explode_order_ids(validated)),
            partial(
                append_new_requests,
                self.rejected,
                validated.filter(F.col("verdict") != OK),
            ),
        ]
        run_concurrently(requests.sparkSession, writes)


class DeleteRequestProcessor(StreamJob):
    """Executes each valid delete request exactly once, so a late retry cannot delete a restored order."""

    def __init__(self, folder: Folder, source: OrderSource):
        super().__init__(folder)
        self.source = source
        self.register = RequestRegistry(folder)

    def apply(self, requests: DataFrame, label: str) -> None:
        """Apply each batch as one commit. The first also compacts the source, so later ones avoid a history scan."""
        if not self.source.feed.has_base():
            self.source.compact()
        self.delete(requests, label)

    def delete(self, requests: DataFrame, label: str | None = None) -> DataFrame:
        """Record a batch's delete requests, delete their orders in one commit, and return the new events.

        Any batch that an interrupted call recorded but did not commit is processed first.
        """
        self.register.record(filter_by_kind(requests, DELETE_REQUEST), label)
        accepted = self.register.accepted
        pending_batches = accepted.missing_from(self.source.feed)
        for batch in pending_batches:
            self.source.delete(accepted.read([batch]), batch.label)
        return self._events_of({batch.label for batch in pending_batches})

    def outcomes(self) -> DataFrame:
        """Return the outcome for each order in an accepted request, based on this processor's commits."""
        accepted = self.register.accepted
        deletes = self._events_of({batch.label for batch in accepted.segments()})
        delete_count = F.count(VERSION)
        return (
            union_all([accepted.read(), deletes.select("order_id", VERSION)])
            .groupBy("order_id")
            .agg(
                F.when(delete_count > 0, "deleted")
                .otherwise("not_found")
                .alias("outcome"),
                F.count("request_id").alias("request_count"),
                F.min("requested_at").alias("first_requested_at"),
                delete_count.alias("delete_events"),
            )
        )

    def _events_of(self, labels: set[str]) -> DataFrame:
        feed = self.source.feed
        return feed.read(
            [commit for commit in feed.segments() if commit.label in labels]
        )
