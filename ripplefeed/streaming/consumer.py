"""A change feed consumer with its own ledger, target table and run log."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ripplefeed.folder import Folder
from ripplefeed.functions.events import (
    DELETE,
    INSERT,
    is_after_version,
    is_at_or_before_version,
)
from ripplefeed.functions.times import utc_now
from ripplefeed.operators.backlog import Backlog
from ripplefeed.operators.combine import any_of, union_all
from ripplefeed.operators.fold import latest_events
from ripplefeed.operators.key_set import KeySet
from ripplefeed.operators.mutations import (
    to_change_events,
    diff_to_change_events,
    with_commit_metadata,
)
from ripplefeed.operators.repair import (
    find_fixes,
    build_fix_schema,
    find_missing_events,
)
from ripplefeed.operators.timeline import Timeline
from ripplefeed.operators.views import ViewDefinition
from ripplefeed.schemas import CHANGE_EVENT, CHANGE_TYPE, SEQUENCING, VERSION
from ripplefeed.sources.change_log import ChangeLog
from ripplefeed.sources.journal import Journal
from ripplefeed.sources.keyed_table import LAYER_COLUMN, TOMBSTONE_COLUMN
from ripplefeed.sources.lease import Lease
from ripplefeed.sources.publication import PublishedTable
from ripplefeed.sources.segments import ADOPTED, Segment, SegmentLog
from ripplefeed.streaming.run_log import RUN_LOG, RunReport
from ripplefeed.streaming.runner import process_available_batches, follow
from ripplefeed.streaming.target import Target

SNAPSHOT = "snapshot"
BACKFILL = "backfill"
THROUGH = "through"

logger = logging.getLogger(__name__)


class Consumer:
    """Appends every consumed event to a ledger and updates the target table solely from that ledger.

    Each consumer stores all state in its own folder, so consumers of the same feed progress and fail independently.
    Both writes for a batch are atomic and idempotent, so the next run can recover from an interruption at any point.

    `events` is the feed schema. If `publish` is set, each run ends by refreshing `publication`, a plain copy of the
    target for downstream readers.
    """

    def __init__(
        self,
        name: str,
        folder: Folder,
        view: ViewDefinition,
        events: StructType = CHANGE_EVENT,
        publish: bool = False,
    ):
        self.name = name
        self.folder = folder
        self.ledger = ChangeLog(folder / "ledger", events)
        self.target = Target(folder / "target", view)
        self.run_log = Journal(folder / "runs", RUN_LOG)
        self.lease = Lease(folder / "lease", f"consumer {name}")
        self.publication = PublishedTable(folder / "published")
        self._publishes = publish

    def is_new(self) -> bool:
        """Return whether the ledger has no segments, not even an empty snapshot."""
        return not self.ledger.segments()

    def position(self) -> int | None:
        """Return the highest consumed version, from segment metadata committed atomically with the ledger rows."""
        end_versions = [
            self.ledger.last_version(),
            *(stop for _, stop in self._loaded_ranges()),
        ]
        return max(
            (version for version in end_versions if version is not None), default=None
        )

    def start_version(self) -> int | None:
        """Return the version of the initial snapshot or adopted ledger, or None if there is neither."""
        if adopted := self.ledger.find(ADOPTED):
            return adopted.last_version
        snapshot = self.ledger.find(SNAPSHOT)
        return snapshot.notes["up_to"] if snapshot else None

    def take_over(self, ledger_path: str, target_path: str | None = None) -> None:
        """Resume from an existing ledger and target without modifying them. Rebuild the target if none is given."""
        with self.lease.held():
            # Both adopted segments share a label, so the adopted ledger counts as already applied to the adopted target.
            if target_path:
                self.target.table.log.adopt(target_path)
            self.ledger.adopt(ledger_path)
            self.update_target()

    def start_from_snapshot(
        self, orders: DataFrame, version: int | None, committed_at: datetime | None
    ) -> RunReport:
        """Load `orders`, the source snapshot at `version`, as inserts on the first run. Later calls load nothing."""
        with self._logged_run() as report:
            if self.is_new():
                inserts = with_commit_metadata(
                    to_change_events(orders, INSERT), version, committed_at
                )
                self.ledger.append(inserts, SNAPSHOT, above=None, up_to=version)
                self.update_target()
        return report

    def run(self, changes: DataFrame) -> RunReport:
        """Ingest all new events available in the change stream, then stop."""
        with self._logged_run() as report:
            process_available_batches(
                self._not_loaded(changes), self.folder, self._ingest
            )
        return report

    @contextmanager
    def following(self, changes: DataFrame, interval: str) -> Iterator[StreamingQuery]:
        """Ingest the stream until the context exits, logged as a single run."""
        with self._logged_run(), follow(
            self._not_loaded(changes), self.folder, self._ingest, interval
        ) as query:
            yield query

    def run_through(self, feed: DataFrame, end_version: int) -> RunReport:
        """Ingest commits from a batch feed, from the current position through `end_version`. Later streams skip them."""
        with self._logged_run() as report:
            self._load(feed, report.from_version, end_version)
        return report

    def catch_up(self, backlog: Backlog, budget: int) -> None:
        """Process `backlog` from the stored position, in runs of whole commits that fit within `budget` events."""
        for end_version in backlog.stops(self.position(), budget):
            self.run_through(backlog.events, end_version)

    def resync(
        self, orders: DataFrame, version: int, committed_at: datetime | None
    ) -> RunReport:
        """Advance to `version` from a snapshot when unconsumed commits have expired from the feed.

        `orders` is the source snapshot at `version`. This is not a full refresh: only the diff against the ledger's
        live rows is recorded, including deletes. Any target keys that still mismatch are repaired from `orders`,
        and events up to `version` are no longer reported as missing.
        """
        with self._logged_run() as report:
            events = diff_to_change_events(self.ledger.live_rows(), orders)
            self._load(
                with_commit_metadata(events, version, committed_at),
                report.from_version,
                version,
                resynced=True,
            )
            if self.position() == version:
                snapshot = with_commit_metadata(
                    to_change_events(orders, INSERT), version, committed_at
                )
                fixes = find_fixes(snapshot, self.target.rows(), self.target.view)
                self._fix(fixes.fillna({CHANGE_TYPE: DELETE, VERSION: version}))
        return report

    def compact(self) -> list[str]:
        """Compact the target's batches into a single base and return glob patterns for the obsolete files."""
        with self.lease.held():
            self.target.table.compact()
            return self.target.table.replaced_files()

    def bounded_runs(self) -> DataFrame:
        """Return the version range, event count and resulting `target_rows` for each `run_through`.

        Row counts are computed in a single pass rather than once per run. Runs are numbered in version order, and
        failed attempts that were completed later are not listed separately.
        """
        table = self.target.table
        loads = [
            s
            for s in self.ledger.segments()
            if s.rows and s.label.startswith(THROUGH) and table.has(s.label)
        ]
        columns = {
            "first_version": [load.first_version for load in loads],
            "last_version": [load.last_version for load in loads],
            "events_read": [load.rows for load in loads],
            LAYER_COLUMN: [table.log.find(load.label).number for load in loads],
        }
        arrays = {
            name: pa.array(values, pa.int64()) for name, values in columns.items()
        }
        run_numbers = pa.array(range(1, len(loads) + 1), pa.int32())
        runs = self.folder.spark.createDataFrame(
            pa.table({"run_number": run_numbers, **arrays})
        )
        row_deltas = (
            union_all([table.growth(), runs.select(LAYER_COLUMN)])
            .groupBy(LAYER_COLUMN)
            .agg(F.sum("growth").alias("growth"))
        )
        timeline = Timeline.spanning(
            table.log.next_number(), keys=(), position=LAYER_COLUMN
        )
        return runs.join(
            timeline.running_total(row_deltas, F.col("growth"), "target_rows"),
            LAYER_COLUMN,
        ).drop(LAYER_COLUMN, "growth")

    def trace_orders(self, *value_columns: str) -> DataFrame:
        """Return `ledger_rows`, `in_target` and the maximum of each of the target's `value_columns` per order."""
        target_rows = self.target.rows().select(
            "order_id", *value_columns, F.lit(True).alias("stored")
        )
        return (
            union_all(
                [
                    self.ledger.read().select("order_id", F.lit(False).alias("stored")),
                    target_rows,
                ]
            )
            .groupBy("order_id")
            .agg(
                F.count_if(~F.col("stored")).alias("ledger_rows"),
                F.bool_or("stored").alias("in_target"),
                *(F.max(name).alias(name) for name in value_columns),
            )
        )

    def unapplied_segments(self) -> list[Segment]:
        """Return the ledger segments not yet applied to the target."""
        return self.ledger.missing_from(self.target.table.log)

    def update_target(self) -> None:
        """Apply all pending ledger segments to the target."""
        for segment in self.unapplied_segments():
            events = self.ledger.read([segment])
            if segment.label == SNAPSHOT:
                self.target.write(events, segment.label)
            elif segment.label.startswith(BACKFILL):
                # An adopted target has no versions to compare old events with, so recompute their orders from the ledger.
                order_keys = KeySet(events, ["order_id"], segment.rows)
                self.target.write(
                    order_keys.look_up(self.ledger.condensed(), latest_events),
                    segment.label,
                )
            else:
                self.target.apply(events, segment.label, segment.first_version)

    def lost_events(self, feed: DataFrame) -> DataFrame:
        """Return `feed` events missing from the ledger between the last snapshot or resync and the current position."""
        in_range = is_after_version(self._snapshot_version()) & is_at_or_before_version(
            self.position()
        )
        return find_missing_events(
            feed.filter(in_range), self.ledger.read().filter(in_range)
        )

    def wrong_keys(self, feed: DataFrame) -> DataFrame:
        """Return the keys where the target differs from `feed` as of the current position, each with its fix."""
        return find_fixes(
            feed.filter(is_at_or_before_version(self.position())),
            self.target.rows(),
            self.target.view,
        )

    def backfill(self, feed: DataFrame) -> DataFrame:
        """Append `lost_events` to the ledger, correct the affected orders in the target, and return those events."""
        with self._logged_run():
            segment = self.ledger.append(
                self.lost_events(feed), f"{BACKFILL}-{self.ledger.next_number()}"
            )
            self.update_target()
        return self.ledger.read([segment])

    def repair(self, feed: DataFrame) -> DataFrame:
        """Repair the target's `wrong_keys` and return the fixes. The ledger and position are unchanged."""
        with self.lease.held():
            self.update_target()
            return self._fix(self.wrong_keys(feed)).drop(*SEQUENCING.names)

    def _fix(self, mismatches: DataFrame) -> DataFrame:
        repair_log = SegmentLog(
            self.folder / "repairs", build_fix_schema(self.target.view)
        )
        segment = repair_log.append(mismatches, f"repair-{repair_log.next_number()}")
        fixes = repair_log.read([segment])
        if segment.rows:
            self.target.table.merge(
                fixes.withColumn(TOMBSTONE_COLUMN, F.col("fix") == "delete"),
                segment.label,
            )
        return fixes

    def _snapshot_version(self) -> int | None:
        """Return the version of the last snapshot or resync. An adopted ledger's snapshot is its lowest version."""
        if resyncs := [
            segment for segment in self.ledger.segments() if "resynced" in segment.notes
        ]:
            return resyncs[-1].notes["up_to"]
        adopted = self.ledger.find(ADOPTED)
        return adopted.first_version if adopted else self.start_version()

    def _ingest(self, batch: DataFrame, label: str) -> None:
        self.ledger.append(batch, label)
        self.update_target()

    def _load(
        self, events: DataFrame, start: int | None, stop: int, **metadata: bool
    ) -> None:
        if start is not None and stop <= start:
            return
        events_in_range = events.filter(
            is_after_version(start) & is_at_or_before_version(stop)
        )
        self.ledger.append(
            events_in_range, f"{THROUGH}-{stop}", above=start, up_to=stop, **metadata
        )
        self.update_target()

    def _loaded_ranges(self) -> list[tuple[int | None, int | None]]:
        """Return the version ranges loaded outside the stream, as (exclusive start, inclusive stop) pairs."""
        ranges: list[tuple[int | None, int | None]] = []
        for segment in self.ledger.segments():
            if segment.adopted_path:
                ranges.append((None, segment.last_version))
            elif "up_to" in segment.notes:
                start = segment.notes["above"]
                stop = segment.notes["up_to"]
                is_contiguous = ranges and ranges[-1][1] == start
                ranges.append((ranges.pop()[0] if is_contiguous else start, stop))
        return ranges

    def _not_loaded(self, changes: DataFrame) -> DataFrame:
        return changes.filter(
            ~any_of(
                is_after_version(start) & is_at_or_before_version(stop)
                for start, stop in self._loaded_ranges()
            )
        )

    @contextmanager
    def _logged_run(self) -> Iterator[RunReport]:
        """Hold the lease, recover from any interrupted run, and log this run regardless of its outcome."""
        with self.lease.held():
            if self._unlogged_segments():
                last_run = self.run_log.last()
                from_version = last_run["end_version"] if last_run else None
                self._log(
                    RunReport(
                        self.name,
                        self.run_log.count() + 1,
                        utc_now(),
                        from_version,
                        outcome="killed",
                    )
                )
            report = RunReport(
                self.name, self.run_log.count() + 1, utc_now(), self.position()
            )
            start_time = time.monotonic()
            try:
                self.update_target()
                yield report
                if self._publishes:
                    self._publish()
                report.outcome = "success"
            except Exception as error:
                report.outcome, report.message = "failed", str(error)
                raise
            finally:
                report.duration_ms = int((time.monotonic() - start_time) * 1000)
                self._log(report)

    def _publish(self) -> None:
        metadata = {
            "source_version": self.position(),
            "target_segments": self.target.table.log.next_number(),
        }
        self.publication.replace(self.target.rows(), metadata)

    def _unlogged_segments(self) -> list[Segment]:
        """Return the non-empty, non-adopted ledger segments added since the last run log entry."""
        last_run = self.run_log.last()
        new_segments = self.ledger.segments()[
            last_run["ledger_segments"] if last_run else 0 :
        ]
        return [
            segment
            for segment in new_segments
            if segment.rows and not segment.adopted_path
        ]

    def _log(self, report: RunReport) -> None:
        new_segments = self._unlogged_segments()
        report.events_read = sum(segment.rows for segment in new_segments)
        report.first_version = min(
            (segment.first_version for segment in new_segments), default=None
        )
        report.end_version = self.position()
        report.ledger_segments = self.ledger.next_number()
        report.target_segments = self.target.table.log.next_number()
        self.run_log.append(asdict(report))
        logger.info(
            "consumer %s read %d events: %s",
            self.name,
            report.events_read,
            report.outcome,
        )
