"""Mutable orders table, stored as a change feed with one commit per mutation."""

from collections.abc import Callable
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripplefeed.folder import Folder
from ripplefeed.functions.events import DELETE
from ripplefeed.functions.times import utc_now
from ripplefeed.operators import mutations
from ripplefeed.operators.fold import live_order_ids, live_rows
from ripplefeed.operators.key_set import KeySet
from ripplefeed.schemas import BASELINE, VERSION
from ripplefeed.sources.change_log import ChangeLog
from ripplefeed.sources.journal import Journal
from ripplefeed.sources.lease import Lease
from ripplefeed.sources.tables import RETENTION_DAYS
from ripplefeed.workspace import materialize

_PROPERTIES_FILE = "properties.json"


class OrderSource:
    """Versioned orders table with a change feed and a single-row baseline.

    Mutations return their committed events, read back from the feed. A no-op mutation does not increment the
    version. The optional `label` is an idempotency key: repeated calls with the same label commit only once.
    """

    def __init__(self, path: Folder):
        self.folder = path
        self.feed = ChangeLog(path / "feed", sort_by=["order_id"])
        self._baselines = Journal(path / "baseline", BASELINE)
        self._lease = Lease(path / "lease", "the source")
        self._live_ids_by_commits: dict[int, DataFrame] = {}

    def exists(self) -> bool:
        """Return whether the source has been created."""
        return (self.folder / _PROPERTIES_FILE).exists()

    def create(
        self, history_path: str | None = None, version: int | None = None
    ) -> None:
        """Create the source if it does not exist, either empty or bootstrapped from the feed at `history_path`.

        `version` is the last committed version. It is needed when the latest commits have no events.
        """
        if history_path:
            self.feed.adopt(history_path)
        if not self.exists():
            properties = {
                "created_at_version": version or 0,
                "retention_days": RETENTION_DAYS,
            }
            self.folder.publish_json(_PROPERTIES_FILE, properties)

    def properties(self) -> dict[str, Any]:
        """Return the table properties set at creation: the initial version and the feed's retention period."""
        if not self.exists():
            raise FileNotFoundError(f"there is no source in {self.folder.path}")
        return (self.folder / _PROPERTIES_FILE).read_json()

    def version(self) -> int:
        """Return the latest version."""
        return max(
            self.properties()["created_at_version"], self.feed.last_version() or 0
        )

    def committed_at(self, version: int) -> datetime | None:
        """Return the timestamp of a commit made by this source or of the last adopted commit, otherwise None."""
        timestamps = [
            segment.last_commit_time
            for segment in self.feed.segments()
            if segment.last_version == version
        ]
        return datetime.fromisoformat(timestamps[0]) if timestamps else None

    def rows(self, as_of: int | None = None) -> DataFrame:
        """Return the live orders, optionally as of version `as_of`."""
        return self.feed.live_rows(as_of=as_of)

    def live_ids(self) -> DataFrame:
        """Return the materialized live order IDs, cached until the next commit and reused by `insert_missing`."""
        commit_count = self.feed.next_number()
        if commit_count not in self._live_ids_by_commits:
            self._live_ids_by_commits = {
                commit_count: materialize(live_order_ids(self.feed.condensed()))
            }
        return self._live_ids_by_commits[commit_count]

    def row_count(self) -> int:
        """Return the number of live orders."""
        return self.feed.live_rows(values=()).count()

    def changes(self, first_version: int, last_version: int | None = None) -> DataFrame:
        """Return the change events from `first_version` to `last_version` (default: latest), inclusive."""
        events = self.feed.since(first_version - 1)
        return (
            events
            if last_version is None
            else events.filter(F.col(VERSION) <= last_version)
        )

    def insert_missing(self, orders: DataFrame, label: str | None = None) -> DataFrame:
        """Insert the `orders` that are not currently live, leaving existing orders unchanged."""

        def build_events() -> DataFrame:
            cached_ids = self._live_ids_by_commits.get(self.feed.next_number())
            return mutations.build_restore_events(
                (
                    self.feed.look_up(orders, live_order_ids)
                    if cached_ids is None
                    else cached_ids
                ),
                orders,
            )

        return self._commit(build_events, label)

    def restore(self, master_orders: DataFrame) -> DataFrame:
        """Insert any missing master orders and advance the baseline to include that commit."""
        restore_events = self.insert_missing(master_orders)
        self.record_baseline(master_orders.count())
        return restore_events

    def delete(self, order_ids: DataFrame, label: str | None = None) -> DataFrame:
        """Delete the live orders matching `order_ids`."""
        return self._commit(
            lambda: mutations.to_change_events(
                self.feed.look_up(order_ids, live_rows), DELETE
            ),
            label,
        )

    def delete_where(
        self, condition: Column | str, label: str | None = None
    ) -> DataFrame:
        """Delete the live orders matching `condition`. Predicates on `order_id` are pushed down to the scan."""

        def build_events() -> DataFrame:
            return mutations.to_change_events(
                live_rows(self.feed.condensed()).filter(condition), DELETE
            )

        return self._commit(build_events, label)

    def undelete(self, commits: DataFrame, label: str | None = None) -> DataFrame:
        """Restore the orders deleted by `commits` (identified by `commit_version`) that are still deleted."""
        return self._commit(
            lambda: mutations.build_undelete_events(self.feed.condensed(), commits),
            label,
        )

    def update(self, orders: DataFrame, label: str | None = None) -> DataFrame:
        """Update live orders with the values in `orders`, skipping orders that are not live.

        Nothing is committed if the commit would contain a null ID or conflicting rows for the same order.
        """
        return self._commit(
            lambda: mutations.build_update_events(
                self.feed.look_up(orders, live_rows), orders
            ),
            label,
        )

    def upsert(self, orders: DataFrame, label: str | None = None) -> DataFrame:
        """Update live orders as in `update`, and insert the rest."""
        return self._commit(
            lambda: mutations.build_upsert_events(
                self.feed.look_up(orders, live_rows), orders
            ),
            label,
        )

    def roll_back(self, version: int, label: str | None = None) -> DataFrame:
        """Roll back to `version` with a compensating commit, which consumers process like any other."""

        def build_events() -> DataFrame:
            changed_keys = KeySet(
                self.feed.since(version), ["order_id"], self.feed.count_since(version)
            )
            return mutations.build_rollback_events(
                changed_keys.narrow(self.feed.read()), version
            )

        return self._commit(build_events, label)

    def compact(self) -> None:
        """Compact the feed so that subsequent reads and mutations start from one event per order."""
        with self._lease.held():
            self.feed.compact(self.feed.last_version())

    def record_baseline(self, master_row_count: int) -> None:
        """Record the latest version as the baseline from which new events are counted."""
        with self._lease.held():
            row = {
                "baseline_version": self.version(),
                "master_rows": master_row_count,
                "reset_at": utc_now(),
            }
            self._baselines.append(row)

    def baseline(self) -> dict[str, Any]:
        """Return the current baseline. All values are None if no baseline has been recorded."""
        return self._baselines.last() or dict.fromkeys(BASELINE.names)

    def baseline_table(self) -> DataFrame:
        """Return the baseline as a single-row DataFrame, or an empty one if no baseline has been recorded."""
        return self._baselines.read_last()

    def _commit(
        self, build_events: Callable[[], DataFrame], label: str | None
    ) -> DataFrame:
        """Build and commit events under the lease, so no other commit can occur between the read and the write."""
        with self._lease.held():
            label = label or f"commit-{self.feed.next_number()}"
            segment = self.feed.find(label)
            if segment is None:
                events = mutations.with_commit_metadata(
                    build_events(), self.version() + 1, utc_now()
                )
                segment = self.feed.append(events, label)
        return self.feed.read([segment])
