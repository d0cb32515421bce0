"""A materialized join that propagates deletes and restores from two parent tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from ripplefeed.folder import Folder
from ripplefeed.operators.key_set import KeySet
from ripplefeed.operators.skew import salted_join
from ripplefeed.schemas import BIGINT, INT, SEQUENCING, TEXT, schema_of
from ripplefeed.session import run_concurrently
from ripplefeed.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from ripplefeed.sources.segments import SegmentLog
from ripplefeed.streaming.runner import StreamJob
from ripplefeed.streaming.tracker import RowTracker

# A change event from either parent table. `parent` is 'customer' (populates `customer_id` and `customer`) or
# 'order' (populates `order_id` and `customer_id`).
PARENT_CHANGE = schema_of(
    *SEQUENCING, parent=TEXT, order_id=BIGINT, customer_id=BIGINT, customer=TEXT
)


class CascadingJoin(StreamJob):
    """Maintains a join of customers, orders and order items, with one row per order and line number.

    A row exists only while its order and customer are both live. `items` is a static DataFrame with `order_id` and
    `line_number` columns. The first batch aggregates it into counts sorted by order, which later batches reuse.
    """

    SCHEMA = schema_of(
        order_id=BIGINT,
        line_number=INT,
        customer_id=BIGINT,
        customer=TEXT,
        item_rows=BIGINT,
    )
    _LINES = schema_of(order_id=BIGINT, line_number=INT, item_rows=BIGINT)
    _AFFECTED = schema_of(
        order_id=BIGINT, customer_id=BIGINT, customer=TEXT, live=BooleanType()
    )

    def __init__(self, folder: Folder, items: DataFrame):
        super().__init__(folder)
        self.items = items
        self.table = KeyedTable(folder / "joined", self.SCHEMA, ["order_id"])
        self._customers = RowTracker(
            folder / "customers", schema_of(customer_id=BIGINT, customer=TEXT)
        )
        self._orders = RowTracker(
            folder / "orders",
            schema_of(order_id=BIGINT, customer_id=BIGINT),
            "customer_id",
        )
        self._lines = SegmentLog(folder / "lines", self._LINES, sort_by=["order_id"])
        self._affected = SegmentLog(folder / "affected", self._AFFECTED)

    def apply(self, changes: DataFrame, label: str) -> None:
        """Replace all rows for orders affected by an order or customer change. Delete-only batches read no items."""
        if self.table.has(label):
            return
        segment = self._affected.find(label) or self._affected.append(
            self._affected_orders(changes, label), label
        )
        affected = self._affected.read([segment])
        self._lines.append(
            self.items.groupBy("order_id", "line_number").agg(
                F.count("*").alias("item_rows")
            ),
            "all",
        )
        lines = self._lines.read()
        if self.table.layers():
            lines = KeySet.measured(affected.filter("live")).narrow(lines)
        # An order without a live parent matches no lines, so the left join yields a single tombstone row for it.
        joined = affected.join(
            lines.withColumn("live", F.lit(True)), ["order_id", "live"], "left"
        )
        self.table.merge(
            joined.withColumn(TOMBSTONE_COLUMN, F.col("item_rows").isNull()), label
        )

    def _affected_orders(self, changes: DataFrame, label: str) -> DataFrame:
        """Update both trackers and return affected orders with their customers. `live` is true if both exist."""
        tracker_updates = [
            partial(
                self._customers.advance,
                changes.filter(F.col("parent") == "customer"),
                label,
            ),
            partial(
                self._orders.advance, changes.filter(F.col("parent") == "order"), label
            ),
        ]
        customers, orders = run_concurrently(changes.sparkSession, tracker_updates)
        affected = orders.rows.select("order_id", "after.customer_id")
        customer_ids = affected.select("customer_id").union(
            customers.rows.select("customer_id")
        )
        if customers.size and self._affected.row_count():
            cascaded_orders = self._orders.rows_of(
                KeySet(customers.rows, ["customer_id"], customers.size)
            )
            affected = affected.unionByName(cascaded_orders).distinct()
        customer_lookup = self._customers.rows_covering(
            KeySet(customer_ids, ["customer_id"], orders.size + customers.size)
        )
        return salted_join(
            affected,
            customer_lookup.withColumn("live", F.lit(True)),
            ["customer_id"],
            "order_id",
            "left",
        )

    def _compact(self) -> None:
        self._customers.compact()
        self._orders.compact()
        self.table.compact(keep_removals=False)
