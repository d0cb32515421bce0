"""A derived table maintained from change events, which may be duplicated or arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripplefeed.folder import Folder
from ripplefeed.functions.events import is_delete, is_effective, ranked_event
from ripplefeed.operators.fold import latest_events
from ripplefeed.operators.key_set import RowFilter, all_rows
from ripplefeed.operators.views import ViewDefinition
from ripplefeed.schemas import SEQUENCING, VERSION, schema_of
from ripplefeed.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from ripplefeed.streaming.runner import StreamJob


class Target(StreamJob):
    """The materialized table for a `ViewDefinition`.

    Every key, including deleted ones, is stored with the change type and version of its latest event. An event is
    applied only if it ranks higher than the stored one, so a stale event never restores a deleted order.
    """

    def __init__(self, folder: Folder, view: ViewDefinition):
        super().__init__(folder)
        self.view = view
        self.table = KeyedTable(folder, schema_of(*view.schema, *SEQUENCING), view.keys)

    def needed(self, stream: DataFrame) -> DataFrame:
        return stream.filter(is_effective()).select(
            self.view.source_key, *self.view.inputs, *SEQUENCING.names
        )

    def apply(
        self, events: DataFrame, label: str, min_version: int | None = None
    ) -> None:
        """Merge a batch of events. Pass its `min_version` to let an in-order batch skip the stale event check."""
        if self.table.has(label):
            return
        key = self.view.source_key
        latest_df = latest_events(events, self.view.inputs, key)
        stored_version = self.table.log.last_version()
        if stored_version is not None and (
            min_version is None or min_version <= stored_version
        ):
            stored_df = self.table.log.overlap(events, [key], self.table.layers())
            stored_df = stored_df.select(
                F.col(key).alias("stored_id"), ranked_event().alias("stored_rank")
            )
            is_stale = (F.col("stored_id") == F.col(key)) & (
                F.col("stored_rank") >= ranked_event()
            )
            latest_df = latest_df.join(stored_df, is_stale, "left_anti")
        self.write(latest_df, label)

    def write(self, latest_df: DataFrame, label: str) -> None:
        """Merge events already known to be the latest, one per order. This needs no shuffle."""
        self.table.merge(
            self.view.derive(latest_df).withColumn(TOMBSTONE_COLUMN, is_delete()), label
        )

    def rows(self, only: RowFilter = all_rows) -> DataFrame:
        """Return the table's current rows. The `only` filter is applied before any join."""
        return self.table.read(only).select(*self.view.schema.names)

    def row_count(self) -> int:
        """Return the number of current rows."""
        return self.table.row_count()

    def keyed_state(self) -> DataFrame:
        """Return every key seen so far with its `last_version`. Values are null where `is_deleted` is true."""
        return self.table.entries().select(
            *self.view.keys,
            *(
                F.when(~F.col(TOMBSTONE_COLUMN), F.col(name)).alias(name)
                for name in self.view.values
            ),
            F.col(VERSION).alias("last_version"),
            F.col(TOMBSTONE_COLUMN).alias("is_deleted"),
        )

    def _compact(self) -> None:
        self.table.compact()
