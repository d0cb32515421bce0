"""Persisted change event log, used as a source's change feed or a consumer's ledger."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ripplefeed.folder import Folder
from ripplefeed.functions.events import (
    is_after_version,
    is_delete,
    is_at_or_before_version,
)
from ripplefeed.operators.combine import union_all
from ripplefeed.operators.fold import latest_events
from ripplefeed.operators.key_set import KeySet, RowFilter
from ripplefeed.schemas import CHANGE_EVENT, EVENT_KEY, ORDER_VALUE_COLUMNS
from ripplefeed.sources.segments import Segment, SegmentLog
from ripplefeed.sources.tables import stream_table


class ChangeLog(SegmentLog):
    """Change event log that supports versioned reads, streaming reads and compaction."""

    def __init__(
        self,
        path: Folder,
        schema: StructType = CHANGE_EVENT,
        sort_by: Sequence[str] = (),
    ):
        super().__init__(path, schema, sort_by)
        self._bases = SegmentLog(path / "bases", schema, sort_by=["order_id"])

    def since(self, version: int | None) -> DataFrame:
        """Return the events after `version`, pruning segments that contain no newer events."""
        return self.read(self._reaching_above(version)).filter(
            is_after_version(version)
        )

    def count_since(self, version: int | None) -> int:
        """Count the events after `version`, scanning only the segments that span it."""
        segments = self._reaching_above(version)
        boundary_segments = [
            s for s in segments if version is not None and s.first_version <= version
        ]
        excluded_count = (
            self.read(boundary_segments)
            .filter(is_at_or_before_version(version))
            .count()
            if boundary_segments
            else 0
        )
        return sum(segment.rows for segment in segments) - excluded_count

    def stream(
        self, start_version: int | None = None, max_files: int | None = None
    ) -> DataFrame:
        """Stream the events after `start_version`. A reader must pass the same version on every run."""
        adopted_streams = [
            stream_table(
                Folder(self.folder.spark, segment.adopted_path), self.schema, max_files
            )
            for segment in self._reaching_above(start_version)
            if segment.adopted_path
        ]
        return union_all([*adopted_streams, self.stream_appended(max_files)]).filter(
            is_after_version(start_version)
        )

    def live_rows(
        self, values: Sequence[str] = ORDER_VALUE_COLUMNS, as_of: int | None = None
    ) -> DataFrame:
        """Return `order_id` and the `values` columns for live orders, optionally as of version `as_of`."""
        return (
            self._latest(values, as_of).filter(~is_delete()).select("order_id", *values)
        )

    def look_up(self, order_ids: DataFrame, reducer: RowFilter) -> DataFrame:
        """Look up the events for `order_ids` and apply `reducer`, which must return at most one row per order."""
        return KeySet.measured(order_ids).look_up(self.condensed(), reducer)

    def compact(self, version: int | None) -> None:
        """Write a base snapshot of each order's latest event up to `version`, without modifying the log.

        Deletes are retained as tombstones so that an older, late-arriving event cannot restore a deleted order.
        """
        if version is None or any(
            base.notes["version"] >= version for base in self._bases.segments()
        ):
            return
        base_metadata = {"version": version, "segment_count": self.next_number()}
        events = self._latest(
            [name for name in self.schema.names if name not in EVENT_KEY], version
        )
        self._bases.append(events, f"through-{version}", **base_metadata)

    def has_base(self) -> bool:
        """Return whether the log has ever been compacted."""
        return bool(self._bases.segments())

    def base_and_tail(self, as_of: int | None = None) -> tuple[DataFrame, DataFrame]:
        """Return the latest base snapshot and the uncompacted tail, both limited to version `as_of` if given.

        The tail contains events after the base's version and any events appended since it was written. Before the
        first compaction, the base is empty and the tail is the entire log.
        """
        bases, tail = self._split(as_of)
        return self._bases.read(bases), tail.rows

    def condensed(self, as_of: int | None = None) -> DataFrame:
        """Return the union of base and tail, which has the same latest event per order as the full log."""
        return union_all(self.base_and_tail(as_of))

    def _latest(self, values: Sequence[str], as_of: int | None) -> DataFrame:
        """Return the latest event per order. With a base and a small tail, unchanged orders are not shuffled."""
        bases, tail = self._split(as_of)
        base_df = self._bases.read(bases)
        if not (bases and tail.is_small):
            return latest_events(union_all([base_df, tail.rows]), values)
        changed_df = latest_events(union_all([tail.filter(base_df), tail.rows]), values)
        return tail.exclude(base_df).select(*changed_df.columns).unionByName(changed_df)

    def _split(self, as_of: int | None) -> tuple[list[Segment], KeySet]:
        """Return the latest usable base (a list of at most one segment) and the tail."""
        bases = [
            base
            for base in self._bases.segments()
            if as_of is None or base.notes["version"] <= as_of
        ]
        base_metadata = (
            bases[-1].notes if bases else {"version": None, "segment_count": 0}
        )
        before_base = [
            s
            for s in self._reaching_above(base_metadata["version"])
            if s.number < base_metadata["segment_count"]
        ]
        after_base = self.segments()[base_metadata["segment_count"] :]
        tail_df = self.read(after_base)
        if before_base:
            tail_df = tail_df.unionByName(
                self.read(before_base).filter(
                    is_after_version(base_metadata["version"])
                )
            )
        if as_of is not None:
            tail_df = tail_df.filter(is_at_or_before_version(as_of))
        return bases[-1:], KeySet(
            tail_df, ["order_id"], sum(s.rows for s in (*before_base, *after_base))
        )

    def _reaching_above(self, version: int | None) -> list[Segment]:
        return [
            s
            for s in self.segments()
            if s.rows and (version is None or s.last_version > version)
        ]
