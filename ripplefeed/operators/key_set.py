"""Filter a large table by a key set of known size."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplefeed.operators.combine import all_of
from ripplefeed.workspace import materialize

# Keys are integers, so a broadcast of this size uses at most about 100 MB of executor memory.
MAX_BROADCAST_KEYS = 2_000_000
MAX_LISTED_KEYS = 256

RowFilter = Callable[[DataFrame], DataFrame]


def all_rows(rows: DataFrame) -> DataFrame:
    """Return `rows` unchanged (a no-op `RowFilter`)."""
    return rows


def create_order_id_df(spark: SparkSession, order_ids: Iterable[int]) -> DataFrame:
    """Create a DataFrame with an `order_id` column from a short list of ids, such as user input."""
    id_literals = ", ".join(f"{order_id:d}" for order_id in order_ids)
    return spark.sql(
        f"SELECT explode(CAST(array({id_literals}) AS array<bigint>)) AS order_id"
    )


@dataclass(frozen=True)
class KeySet:
    """The set of keys in the integer columns `on` of `rows`, a DataFrame with at most `size` rows.

    Small sets use a broadcast join and larger ones a shuffle join. A predicate on `bounds`, or on the keys themselves
    if there are few, is pushed down to the scan, which can then skip most of a table that is sorted by key.
    """

    rows: DataFrame
    on: Sequence[str]
    size: int
    bounds: Mapping[str, Sequence[int | None]] = field(default_factory=dict)

    @classmethod
    def measured(
        cls,
        rows: DataFrame,
        key_columns: Sequence[str] = ("order_id",),
        also: Sequence[str] = (),
    ) -> "KeySet":
        """Build a key set, computing the row count and the min/max of `key_columns` and `also` in one aggregation."""
        columns = list(dict.fromkeys([*key_columns, *also]))
        size, *ranges = rows.selectExpr(
            "count(*)", *(f"array(min({name}), max({name}))" for name in columns)
        ).first()
        return cls(rows, key_columns, size, dict(zip(columns, ranges, strict=True)))

    @property
    def is_small(self) -> bool:
        """Whether the set is small enough to broadcast."""
        return self.size <= MAX_BROADCAST_KEYS

    def narrow(self, table: DataFrame) -> DataFrame:
        """Prefilter `table` by key without a shuffle. Unmatched rows may remain if the set is too big to broadcast."""
        if self.size == 0:
            return table.limit(0)
        table = table.filter(self._scan_filter)
        return self._join(table, "left_semi") if self.is_small else table

    def filter(self, table: DataFrame) -> DataFrame:
        """Return exactly the rows of `table` whose key is in the set, with the key columns first."""
        return self.look_up(table, all_rows)

    def exclude(self, table: DataFrame) -> DataFrame:
        """Return the rows of `table` whose key is not in the set."""
        return self._join(table, "left_anti") if self.size else table

    def look_up(self, table: DataFrame, reduce_by_key: RowFilter) -> DataFrame:
        """Reduce `table` to one row per key with `reduce_by_key`, keeping only the keys in the set.

        If a shuffle join is needed, it runs after the reduction, which has removed any key skew.
        """
        reduced = reduce_by_key(self.narrow(table))
        return reduced if self.is_small else self._join(reduced, "left_semi")

    def _join(self, table: DataFrame, how: str) -> DataFrame:
        return table.join(self._keys, list(self.on), how)

    @cached_property
    def _scan_filter(self) -> Column:
        if self.size > MAX_LISTED_KEYS:
            return all_of(
                F.col(name).between(*self.bounds[name])
                for name in self.bounds.keys() & self.on
            )
        # Use OR predicates: Parquet skips the pages between their values, but does not for a long IN list.
        keys = {
            key for (key,) in self.rows.select(self.on[0]).collect() if key is not None
        }
        return F.expr(
            " OR ".join(f"{self.on[0]} = {key:d}" for key in sorted(keys)) or "false"
        )

    @cached_property
    def _keys(self) -> DataFrame:
        keys = self.rows.select(*self.on)
        # AQE splits skewed partitions on the other side only if this side reaches the join directly from a shuffle.
        return F.broadcast(keys) if self.is_small else materialize(keys.distinct())
