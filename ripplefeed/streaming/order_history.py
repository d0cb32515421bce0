"""An SCD Type 2 order history table, maintained from the change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from ripplefeed.folder import Folder
from ripplefeed.functions.events import is_effective, ranked_event
from ripplefeed.operators.combine import union_all
from ripplefeed.operators.history import to_version_intervals, with_next_version
from ripplefeed.operators.key_set import KeySet
from ripplefeed.operators.timeline import Timeline
from ripplefeed.schemas import (
    BIGINT,
    CHANGE_TYPE,
    COMMIT_TIME,
    ORDER,
    ORDER_VALUE_COLUMNS,
    SEQUENCING,
    VERSION,
    schema_of,
)
from ripplefeed.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from ripplefeed.streaming.runner import StreamJob
from ripplefeed.workspace import materialize


class OrderHistory(StreamJob):
    """Maintains validity intervals for all orders. A late-arriving event splits the interval it falls into.

    One record is stored per order and version, including deletes, so a late event's successor can be found. Open
    records are sorted to the start of each file, and an in-order batch reads only those.
    """

    _STEP = schema_of(
        *ORDER, *SEQUENCING, to_version=BIGINT, ended_by_delete=BooleanType()
    )

    def __init__(self, folder: Folder):
        super().__init__(folder)
        sort_columns = [F.col("to_version").isNotNull(), "order_id", VERSION]
        self.table = KeyedTable(
            folder / "steps", self._STEP, ["order_id", VERSION], sort_by=sort_columns
        )

    def needed(self, stream: DataFrame) -> DataFrame:
        return stream.drop(COMMIT_TIME)

    def apply(self, events: DataFrame, label: str) -> None:
        """Upsert new history records and existing ones whose interval end changed. Duplicate events write nothing."""
        if self.table.has(label):
            return
        incoming = events.filter(is_effective())
        candidates = union_all([incoming, self._steps_within_reach(incoming)])
        interval_state = F.struct(CHANGE_TYPE, "to_version", "ended_by_delete")
        stored_state = F.when(F.col("ended_by_delete").isNotNull(), interval_state)
        records = (
            candidates.groupBy("order_id", VERSION)
            .agg(
                F.max(ranked_event(*ORDER_VALUE_COLUMNS)).alias("event"),
                F.max(stored_state).alias("stored_link"),
            )
            .select("order_id", "event.*", "stored_link")
        )
        changed = with_next_version(records, Timeline.per_order(candidates)).filter(
            ~interval_state.eqNullSafe(F.col("stored_link"))
        )
        self.table.merge(changed.withColumn(TOMBSTONE_COLUMN, F.lit(False)), label)

    def intervals(self) -> DataFrame:
        """Return each order state, valid from `from_version` (inclusive) to `to_version` (exclusive)."""
        return to_version_intervals(self.table.read())

    def _steps_within_reach(self, events: DataFrame) -> DataFrame:
        """Return stored records for the orders in `events`, excluding those that ended before the earliest event."""
        if not self.table.layers():
            return self.table.read()
        order_keys = KeySet.measured(events, also=[VERSION])
        min_version, _ = order_keys.bounds[VERSION]
        in_range = F.col("to_version").isNull() | (F.col("to_version") >= min_version)
        return materialize(
            self.table.read(
                only=lambda df: df.filter(in_range), by_key=order_keys.filter
            )
        )

    def _compact(self) -> None:
        self.table.compact()
