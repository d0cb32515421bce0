"""Derive exact before and after images from unreliable change events."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ripplefeed.folder import Folder
from ripplefeed.functions.events import (
    is_delete,
    is_effective,
    is_live_event,
    ranked_event,
)
from ripplefeed.operators.fold import latest_events
from ripplefeed.operators.key_set import KeySet
from ripplefeed.schemas import SEQUENCING, schema_of
from ripplefeed.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable


@dataclass(frozen=True)
class RowChanges:
    """Changed `rows`, with `size` as an upper bound on their count.

    Each row holds the key and the `before` and `after` structs. A struct is null if the row is absent or deleted.
    """

    rows: DataFrame
    size: int

    def signed_images(self) -> DataFrame:
        """Return each key's before image with `sign` -1 and its after image with `sign` 1, skipping null images."""
        images = F.array(
            F.col("before").withField("sign", F.lit(-1)),
            F.col("after").withField("sign", F.lit(1)),
        )
        return self.rows.select(self.rows.columns[0], F.inline(images)).filter(
            F.col("sign").isNotNull()
        )


class RowTracker:
    """Tracks the current version of every row in a table, keyed by the first column of `schema`.

    Incremental aggregates and joins must retract a row's previous contribution. The old values in the feed are not
    reliable enough for that: preimages get lost, and deletes can be late, duplicated or incorrect. The tracker
    supplies them from its own state instead.

    If `parent` names an integer column, a second copy of the rows is kept sorted by it, for lookups by parent key.
    """

    def __init__(self, folder: Folder, schema: StructType, parent: str | None = None):
        self.key, *self.values = schema.names
        self._value_type = schema[1:]
        self._table = KeyedTable(
            folder, schema_of(*schema, *SEQUENCING, before=self._value_type), [self.key]
        )
        self._by_parent = (
            KeyedTable(folder / "by_parent", schema, [parent, self.key])
            if parent
            else None
        )

    def relevant(self, events: DataFrame) -> DataFrame:
        """Select the rows and columns of `events` that the tracker needs."""
        return events.filter(is_effective()).select(
            self.key, *self.values, *SEQUENCING.names
        )

    def advance(self, events: DataFrame, label: str) -> RowChanges:
        """Apply a batch and return the changed rows. Retrying with the same label returns the same result."""
        segment = self._table.log.find(label) or self._table.merge(
            self._winners(events), label
        )
        after_expr = f"CASE WHEN NOT {TOMBSTONE_COLUMN} THEN struct({', '.join(self.values)}) END AS after"
        images_df = self._table.log.read([segment]).selectExpr(
            self.key, "before", after_expr
        )
        changed_df = images_df.filter("before IS DISTINCT FROM after")
        if self._by_parent:
            self._by_parent.merge(self._parent_changes(changed_df), label)
        return RowChanges(changed_df, segment.rows)

    def rows_covering(self, keys: KeySet) -> DataFrame:
        """Return the live rows for `keys`, possibly along with other rows.

        Filtering is skipped when the key set is at least as large as the table, since it is not worth the cost.
        """
        df = (
            self._table.read(by_key=keys.narrow)
            if keys.size < self._table.log.row_count()
            else self._table.read()
        )
        return df.select(self.key, *self.values)

    def rows_of(self, parent_keys: KeySet) -> DataFrame:
        """Return the live rows for the given parent keys."""
        return self._by_parent.read(by_key=parent_keys.filter)

    def compact(self) -> None:
        """Compact the batches written so far."""
        self._table.compact()
        if self._by_parent:
            self._by_parent.compact(keep_removals=False)

    def _parent_changes(self, changed_df: DataFrame) -> DataFrame:
        before = F.col("before")
        after = F.col("after")
        parent = self._by_parent.keys[0]
        stale_entry = F.when(
            after.isNull() | ~before[parent].eqNullSafe(after[parent]), before
        )
        images = F.array(
            stale_entry.withField(TOMBSTONE_COLUMN, F.lit(True)),
            after.withField(TOMBSTONE_COLUMN, F.lit(False)),
        )
        return changed_df.select(self.key, F.inline(images)).filter(
            F.col(TOMBSTONE_COLUMN).isNotNull()
        )

    def _winners(self, events: DataFrame) -> DataFrame:
        latest_df = latest_events(events, self.values, self.key).withColumn(
            TOMBSTONE_COLUMN, is_delete()
        )
        if not self._table.layers():
            return latest_df.withColumn("before", F.lit(None).cast(self._value_type))
        stored_df = self._table.entries(
            KeySet.measured(events, [self.key]).narrow
        ).select(
            self.key,
            ranked_event().alias("known_rank"),
            F.struct(*self.values).alias("known_values"),
        )
        stored_rank = F.col("known_rank")
        return (
            latest_df.join(stored_df, self.key, "left")
            .filter(stored_rank.isNull() | (ranked_event() > stored_rank))
            .withColumn(
                "before", F.when(is_live_event("known_rank"), F.col("known_values"))
            )
        )
