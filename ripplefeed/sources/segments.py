"""Append-only Parquet tables with atomic, idempotent appends."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ripplefeed.folder import Folder
from ripplefeed.functions.events import is_at_or_before_version
from ripplefeed.operators.combine import (
    create_empty_df,
    null_safe_join_condition,
    union_all,
)
from ripplefeed.operators.key_set import KeySet
from ripplefeed.schemas import COMMIT_TIME, EVENT_KEY, VERSION
from ripplefeed.sources.tables import stream_files

ADOPTED = "adopted"
ROWS_PER_PAGE = 500
_SUMMARY_FILE = "_segment.json"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Segment:
    """Metadata for a single append, stored alongside its data files and committed atomically with them."""

    number: int
    label: str
    rows: int
    first_version: int | None = None
    last_version: int | None = None
    last_commit_time: str | None = None
    adopted_path: str | None = None
    notes: dict[str, Any] = field(default_factory=dict)


class SegmentLog:
    """Log of immutable segments, stored as one numbered subdirectory per append.

    Each append has a label that acts as an idempotency key, so retrying a batch does not create duplicates. A
    DataFrame read from the log is a snapshot, unaffected by later appends. Concurrent writers are not supported.

    With `sort_by`, files are sorted and use small Parquet pages, so filters on those columns can skip most rows.
    """

    def __init__(
        self, path: Folder, schema: StructType, sort_by: Sequence[str | Column] = ()
    ):
        self.folder = path
        self.schema = schema
        self.sort_by = sort_by
        self._by_label: dict[str, Segment] = {}

    def segments(self) -> list[Segment]:
        """Return all segments, oldest first."""
        return list(self._current().values())

    def find(self, label: str) -> Segment | None:
        """Return the segment with the given `label`, or None."""
        return self._current().get(label)

    def missing_from(self, downstream_log: "SegmentLog") -> list[Segment]:
        """Return the non-empty segments not yet in `downstream_log`, which must reuse this log's labels."""
        processed_labels = {segment.label for segment in downstream_log.segments()}
        return [
            segment
            for segment in self.segments()
            if segment.rows and segment.label not in processed_labels
        ]

    def next_number(self) -> int:
        """Return the sequence number of the next segment."""
        return len(self._current())

    def row_count(self) -> int:
        """Return the total row count from segment metadata."""
        return sum(segment.rows for segment in self.segments())

    def last_version(self) -> int | None:
        """Return the highest commit version in the log, or None."""
        return max(
            (s.last_version for s in self.segments() if s.last_version is not None),
            default=None,
        )

    def append(self, rows: DataFrame, label: str, **notes: Any) -> Segment:
        """Append `rows` as one segment, storing `notes` in its metadata. Idempotent per `label`."""
        if existing := self.find(label):
            return existing
        segment_number = self.next_number()
        with self.folder.draft() as staging_dir:
            stats = self._write(
                rows.select(*self.schema.names).to(self.schema), staging_dir.path
            )
            segment = Segment(segment_number, label, **stats, notes=notes)
            return (
                self._publish(staging_dir, segment)
                if segment.rows
                else self._publish_without_files(segment)
            )

    def append_unseen(self, events: DataFrame, label: str) -> Segment:
        """Deduplicate `events` and append those not already in the log."""
        if existing := self.find(label):
            return existing
        incoming_df = events.select(*self.schema.names).distinct()
        stored_df = self.overlap(events, ["order_id", VERSION])
        return self.append(
            incoming_df.join(
                stored_df,
                null_safe_join_condition(incoming_df, stored_df, EVENT_KEY),
                "left_anti",
            ),
            label,
        )

    def adopt(self, path: str) -> Segment:
        """Initialize the log as a shallow clone of an existing table, whose files are read in place and never modified.

        The table must not change afterwards. Repeated calls validate its file names, sizes and modification times.
        """
        table_path = Folder(self.folder.spark, path)
        if segments := self.segments():
            if segments[0].adopted_path != path:
                raise ValueError(f"{self.folder.path} was not started from {path}")
            if segments[0].notes["files"] != table_path.listing_digest():
                raise ValueError(
                    f"{path} has changed since {self.folder.path} was started from it"
                )
            return segments[0]
        stats = self._scan(path).agg(*self._summary_columns()).first().asDict()
        metadata = {"files": table_path.listing_digest()}
        return self._publish_without_files(
            Segment(0, ADOPTED, **stats, adopted_path=path, notes=metadata)
        )

    def read(self, segments: Sequence[Segment] | None = None) -> DataFrame:
        """Read the given segments, defaulting to all currently committed segments."""
        non_empty = [
            segment
            for segment in (self.segments() if segments is None else segments)
            if segment.rows
        ]
        scans = [
            self._scan(segment.adopted_path).to(self.schema)
            for segment in non_empty
            if segment.adopted_path
        ]
        if managed_paths := [
            self._folder_of(segment.number).path
            for segment in non_empty
            if not segment.adopted_path
        ]:
            scans.append(self._scan(*managed_paths))
        return (
            union_all(scans)
            if scans
            else create_empty_df(self.folder.spark, self.schema)
        )

    def files_outside(self, retained_segments: Sequence[Segment]) -> list[str]:
        """Return glob patterns for data files outside `retained_segments`, excluding adopted files."""
        retained_numbers = {segment.number for segment in retained_segments}
        other_segments = (
            s
            for s in self.segments()
            if s.rows and not s.adopted_path and s.number not in retained_numbers
        )
        return [
            f"{self._folder_of(segment.number).path}/*.parquet"
            for segment in other_segments
        ]

    def stream_appended(self, max_files: int | None = None) -> DataFrame:
        """Stream the rows from all existing and future appends."""
        return stream_files(
            self.folder.spark, f"{self.folder.pattern}/[0-9]*", self.schema, max_files
        )

    def overlap(
        self,
        events: DataFrame,
        join_keys: Sequence[str],
        segments: Sequence[Segment] | None = None,
    ) -> DataFrame:
        """Return stored rows that share a key with late or duplicate `events`, from the earliest late version onward.

        Events after the log's latest version cannot conflict, so an in-order batch does not scan any stored rows.
        """
        last_version = self.last_version()
        if last_version is None:
            return self.read([])
        late_keys = KeySet.measured(
            events.filter(is_at_or_before_version(last_version)),
            join_keys,
            also=[VERSION],
        )
        if late_keys.size == 0:
            return self.read([])
        min_version, _ = late_keys.bounds[VERSION]
        candidates = self.segments() if segments is None else segments
        recent_segments = [
            s
            for s in candidates
            if s.last_version is not None and s.last_version >= min_version
        ]
        return late_keys.filter(
            self.read(recent_segments).filter(F.col(VERSION) >= min_version)
        )

    def _current(self) -> dict[str, Segment]:
        """Refresh and return the segments by label. Numbers are contiguous, so no directory listing is needed."""
        segment_number = len(self._by_label)
        while (
            summary_file := self._folder_of(segment_number) / _SUMMARY_FILE
        ).exists():
            segment = Segment(**summary_file.read_json())
            self._by_label[segment.label] = segment
            segment_number += 1
        return self._by_label

    def _write(self, rows: DataFrame, path: str) -> dict[str, Any]:
        """Write `rows` and return their statistics, observed in the final stage so retried tasks count only once."""
        observation, options = Observation(), {}
        if self.sort_by:
            rows = rows.sortWithinPartitions(*self.sort_by)
            options = {"parquet.page.row.count.limit": ROWS_PER_PAGE}
        rows.observe(observation, *self._summary_columns()).write.options(
            **options
        ).parquet(path)
        return observation.get

    def _summary_columns(self) -> list[Column]:
        agg_exprs = ["count(*) AS rows"]
        if VERSION in self.schema.names:
            agg_exprs += [
                f"min({VERSION}) AS first_version",
                f"max({VERSION}) AS last_version",
            ]
        if COMMIT_TIME in self.schema.names:
            agg_exprs += [f"string(max({COMMIT_TIME})) AS last_commit_time"]
        return [F.expr(expr) for expr in agg_exprs]

    def _scan(self, *paths: str) -> DataFrame:
        return self.folder.spark.read.schema(self.schema).parquet(*paths)

    def _folder_of(self, segment_number: int) -> Folder:
        return self.folder / f"{segment_number:010d}"

    def _publish(self, staging_dir: Folder, segment: Segment) -> Segment:
        (staging_dir / _SUMMARY_FILE).write_json(asdict(segment))
        staging_dir.publish_as(self._folder_of(segment.number))
        self._by_label[segment.label] = segment
        logger.info(
            "added %d rows to %s as %s", segment.rows, self.folder.path, segment.label
        )
        return segment

    def _publish_without_files(self, segment: Segment) -> Segment:
        with self.folder.draft() as staging_dir:
            return self._publish(staging_dir, segment)
