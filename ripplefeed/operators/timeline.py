"""Skew-resistant running aggregates that avoid processing a hot key's entire history in one task."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ripplefeed.operators.key_set import KeySet
from ripplefeed.schemas import VERSION
from ripplefeed.workspace import materialize

MAX_WINDOW_ROWS = 50_000


@dataclass(frozen=True)
class Timeline:
    """Window aggregates partitioned by non-null `keys` and ordered by an integer `position`.

    Rows must be unique by `keys`, `position` and, if positions can repeat, the tie-breaker columns in `ties`.

    If `stretch` is set, positions are split into buckets of that size and a window runs within each bucket. The
    aggregate of preceding buckets comes from a timeline with one summary row per bucket, which is bucketed recursively
    if needed. This bounds each window partition by the bucket size. If `long_keys` is set, only those hot keys are
    bucketed.
    """

    keys: Sequence[str]
    position: str
    stretch: int | None
    ties: Sequence[str] = ()
    long_keys: KeySet | None = None

    @classmethod
    def per_order(cls, events: DataFrame, position: str = VERSION) -> "Timeline":
        """Create a timeline over `events`, partitioned by order and ordered by version by default."""
        return cls.measured(events, ["order_id"], position).cut_only_where_long(events)

    @classmethod
    def measured(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        position: str,
        ties: Sequence[str] = (),
    ) -> "Timeline":
        """Create a timeline sized to the position range of `rows`, skipping bucketing if the row count is small."""
        row_count, min_position, max_position = rows.selectExpr(
            "count(*)", f"min({position})", f"max({position})"
        ).first()
        return cls.spanning(
            (
                max_position - min_position + 1
                if row_count > MAX_WINDOW_ROWS
                else row_count
            ),
            keys,
            position,
            ties,
        )

    @classmethod
    def spanning(
        cls,
        num_positions: int,
        keys: Sequence[str],
        position: str,
        ties: Sequence[str] = (),
    ) -> "Timeline":
        """Create a timeline for `num_positions` consecutive positions, skipping bucketing if they fit in one window."""
        return cls(
            keys,
            position,
            (
                None
                if num_positions <= MAX_WINDOW_ROWS
                else max(MAX_WINDOW_ROWS, math.isqrt(num_positions))
            ),
            ties,
        )

    def cut_only_where_long(self, rows: DataFrame) -> "Timeline":
        """Reduce overhead by bucketing only the keys with too many `rows` for one window. Keys must be integers."""
        if self.stretch is None:
            return self
        hot_keys = (
            rows.groupBy(*self.keys).count().filter(F.col("count") > MAX_WINDOW_ROWS)
        )
        return replace(
            self, long_keys=KeySet.measured(materialize(hot_keys), self.keys)
        )

    def max_before(self, rows: DataFrame, value: Column, name: str) -> DataFrame:
        """Add column `name` with the maximum `value` over the key's preceding rows, or null if there is none."""
        return self._scan(rows, value, name, F.max, F.greatest, F.asc)

    def min_after(self, rows: DataFrame, value: Column, name: str) -> DataFrame:
        """Add column `name` with the minimum `value` over the key's following rows, or null if there is none."""
        return self._scan(rows, value, name, F.min, F.least, F.desc)

    def running_total(self, rows: DataFrame, value: Column, name: str) -> DataFrame:
        """Add column `name` with the cumulative sum of `value` per key, including the current row."""
        return self._scan(rows, value, name, F.sum, _null_safe_add, F.asc).withColumn(
            name, _null_safe_add(F.col(name), value)
        )

    def _scan(
        self,
        rows: DataFrame,
        value: Column,
        name: str,
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
        sort_order: Callable[[str], Column],
    ) -> DataFrame:
        def build_preceding_window(
            partition_cols: Sequence[str], *order_cols: str
        ) -> WindowSpec:
            window = Window.partitionBy(*partition_cols).orderBy(
                *map(sort_order, order_cols)
            )
            return window.rowsBetween(Window.unboundedPreceding, -1)

        def scan_unbucketed(df: DataFrame) -> DataFrame:
            return df.withColumn(
                name,
                aggregate(value).over(
                    build_preceding_window(self.keys, self.position, *self.ties)
                ),
            )

        def scan_bucketed(df: DataFrame) -> DataFrame:
            bucket_col = f"_{self.position}_stretch"
            summary_col = f"_{name}_summary"
            prefix_col = f"_{name}_carried"
            bucket_keys = [*self.keys, bucket_col]
            bucket_id = F.call_function(
                "div", F.col(self.position), F.lit(self.stretch)
            )
            bucketed_df = materialize(df).withColumn(bucket_col, bucket_id)
            summaries = bucketed_df.groupBy(*bucket_keys).agg(
                aggregate(value).alias(summary_col)
            )
            bucket_timeline = Timeline.measured(bucketed_df, self.keys, bucket_col)
            prefix_aggregates = bucket_timeline._scan(
                summaries,
                F.col(summary_col),
                prefix_col,
                aggregate,
                combine,
                sort_order,
            )
            within_bucket = aggregate(value).over(
                build_preceding_window(bucket_keys, self.position, *self.ties)
            )
            return (
                bucketed_df.join(prefix_aggregates.drop(summary_col), bucket_keys)
                .withColumn(name, combine(F.col(prefix_col), within_bucket))
                .select(*rows.columns, name)
            )

        if self.stretch is None or (self.long_keys and self.long_keys.size == 0):
            return scan_unbucketed(rows)
        if self.long_keys is None:
            return scan_bucketed(rows)
        return scan_bucketed(self.long_keys.filter(rows)).unionByName(
            scan_unbucketed(self.long_keys.exclude(rows))
        )


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.zeroifnull(left) + F.zeroifnull(right)
