"""Merge-on-read table with keyed upserts and deletes, whose write cost scales with the size of the change."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from ripplefeed.folder import Folder
from ripplefeed.operators.combine import null_safe_join_condition
from ripplefeed.operators.key_set import KeySet, RowFilter, all_rows
from ripplefeed.schemas import BIGINT, schema_of
from ripplefeed.sources.segments import Segment, SegmentLog

TOMBSTONE_COLUMN = "_removed"
LAYER_COLUMN = "_layer"


class KeyedTable:
    """Table stored as a base plus delta layers, where each key is read from the latest layer that contains it.

    A merge writes one new layer containing only the changed keys. It replaces all rows for each of those keys,
    regardless of the old or new row count. A row with `_removed` set is a tombstone for its key. Null is a valid key.
    Layers are sorted by key, or by `sort_by`, so selective lookups read only a few Parquet pages. Only `compact`
    rewrites rows.
    """

    def __init__(
        self,
        path: Folder,
        schema: StructType,
        keys: Sequence[str],
        sort_by: Sequence[str | Column] = (),
    ):
        self.schema = schema
        self.keys = list(keys)
        self.log = SegmentLog(
            path,
            schema_of(*schema, _removed=BooleanType(), _layer=BIGINT),
            sort_by or keys,
        )
        self._counted_segments = self._counted_rows = 0

    def has(self, label: str) -> bool:
        """Return whether a merge with this label has been committed."""
        return self.log.find(label) is not None

    def layers(self, segment_count: int | None = None) -> list[Segment]:
        """Return the table's active segments, oldest first, optionally as of the first `segment_count` segments."""
        segments = self.log.segments()[:segment_count]
        base_index = max(
            (segment.number for segment in segments if _is_base(segment)), default=0
        )
        return [segment for segment in segments[base_index:] if segment.rows]

    def merge(self, changes_df: DataFrame, label: str) -> Segment:
        """Write `changes_df` (the table's columns plus `_removed`) as a new layer. Idempotent per `label`."""
        return self.log.append(
            changes_df.withColumn(LAYER_COLUMN, F.lit(self.log.next_number())), label
        )

    def compact(self, keep_removals: bool = True) -> None:
        """Rewrite the table as a new base so reads need no join. Tombstones are needed to reject late events."""
        if len(layers := self.layers()) > 1:
            base_df = self._overlay(layers).filter(
                F.lit(keep_removals) | ~F.col(TOMBSTONE_COLUMN)
            )
            self.log.append(
                base_df.repartitionByRange(*self.keys),
                f"base-{self.log.next_number()}",
                is_base=True,
            )

    def replaced_files(self) -> list[str]:
        """Return glob patterns for files superseded by compaction. Only time travel reads still use them."""
        return self.log.files_outside(self.layers())

    def entries(self, by_key: RowFilter = all_rows) -> DataFrame:
        """Return current rows and tombstones. `by_key` is applied to every scan and must keep or drop whole keys."""
        return self._overlay(self.layers(), by_key=by_key).drop(LAYER_COLUMN)

    def read(
        self, only: RowFilter = all_rows, by_key: RowFilter = all_rows
    ) -> DataFrame:
        """Read the current rows. Unlike `by_key`, `only` may filter on value columns. Both run before any join."""
        return _drop_tombstones(self._overlay(self.layers(), only, by_key))

    def changed_between(self, start: int, end: int) -> tuple[DataFrame, DataFrame]:
        """Return the snapshots after `start` and `end` segments, pruning unchanged rows where a key lookup allows.

        The table's first key column must be a non-null integer.
        """
        merges = [
            segment
            for segment in self.log.segments()[start:end]
            if not _is_base(segment)
        ]
        changed_keys = KeySet(
            self._scan(merges), self.keys[:1], sum(segment.rows for segment in merges)
        )
        by_key = changed_keys.narrow if self.layers(start) else all_rows
        before_df, after_df = (
            _drop_tombstones(self._overlay(self.layers(count), by_key=by_key))
            for count in (start, end)
        )
        return before_df, after_df

    def row_count(self) -> int:
        """Return the current row count, updated incrementally from the keys merged since the previous call."""
        segment_count = self.log.next_number()
        if segment_count > self._counted_segments:
            if any(
                map(
                    _is_base,
                    self.log.segments()[self._counted_segments : segment_count],
                )
            ):
                self._counted_segments = self._counted_rows = 0
            before_df, after_df = self.changed_between(
                self._counted_segments, segment_count
            )
            signs_df = after_df.selectExpr("1 AS sign").union(
                before_df.selectExpr("-1 AS sign")
            )
            self._counted_rows += signs_df.selectExpr("zeroifnull(sum(sign))").first()[
                0
            ]
            self._counted_segments = segment_count
        return self._counted_rows

    def growth(self) -> DataFrame:
        """Compute the net row count change (`growth`) for each merge (`_layer`) in a single pass over the keys."""
        merges = [segment for segment in self.log.segments() if not _is_base(segment)]
        counts_df = (
            self._scan(merges)
            .groupBy(*self.keys, LAYER_COLUMN)
            .agg(F.count_if(~F.col(TOMBSTONE_COLUMN)).alias("rows"))
        )
        delta = F.col("rows") - F.lag("rows", default=0).over(
            Window.partitionBy(*self.keys).orderBy(LAYER_COLUMN)
        )
        return (
            counts_df.select(LAYER_COLUMN, delta.alias("change"))
            .groupBy(LAYER_COLUMN)
            .agg(F.sum("change").alias("growth"))
        )

    def _scan(self, layers: Sequence[Segment]) -> DataFrame:
        df = self.log.read(layers)
        if any(layer.adopted_path for layer in layers):
            # Files from an adopted table are missing both metadata columns.
            return df.fillna({TOMBSTONE_COLUMN: False, LAYER_COLUMN: 0})
        return df

    def _overlay(
        self,
        layers: Sequence[Segment],
        only: RowFilter = all_rows,
        by_key: RowFilter = all_rows,
    ) -> DataFrame:
        """Resolve each key to its latest layer. Rows filtered out by `only` still supersede their key's older rows."""
        base_df = only(by_key(self._scan(layers[:1]))).select(*self.log.schema.names)
        if len(layers) < 2:
            return base_df
        changes_df = by_key(self._scan(layers[1:]))
        changed_keys = changes_df.select(*self.keys)
        if len(layers) > 2:
            rank = F.rank().over(
                Window.partitionBy(*self.keys).orderBy(F.desc(LAYER_COLUMN))
            )
            changes_df = (
                changes_df.withColumn("_rank", rank)
                .filter(F.col("_rank") == 1)
                .drop("_rank")
            )
        unchanged_df = base_df.join(
            changed_keys,
            null_safe_join_condition(base_df, changed_keys, self.keys),
            "left_anti",
        )
        return unchanged_df.unionByName(only(changes_df))


def _is_base(segment: Segment) -> bool:
    return "is_base" in segment.notes


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(f"NOT {TOMBSTONE_COLUMN}").drop(TOMBSTONE_COLUMN, LAYER_COLUMN)
