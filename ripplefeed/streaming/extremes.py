"""Incrementally track each customer's largest and most recent live order from the change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripplefeed.folder import Folder
from ripplefeed.operators.combine import any_of, union_all
from ripplefeed.operators.key_set import KeySet
from ripplefeed.schemas import BIGINT, COMMIT_TIME, DATE, MONEY, ORDER, TEXT, schema_of
from ripplefeed.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from ripplefeed.sources.segments import Segment
from ripplefeed.streaming.runner import StreamJob
from ripplefeed.streaming.tracker import RowChanges, RowTracker
from ripplefeed.workspace import materialize

# Look up customers by a hash of their name, so the key size is fixed regardless of name length.
_HASH_COLUMN = "customer_hash"
_GROUP_KEYS = [_HASH_COLUMN, "customer", "region"]


class CustomerExtremes(StreamJob):
    """Aggregates live orders per customer: order count, region count, maximum amount and latest order date.

    The job also stores aggregates per customer and region, so counts and increasing maxima can be updated from the
    batch alone. A customer's orders are rescanned only when an order that held a maximum is retracted.
    """

    SCHEMA = schema_of(
        customer=TEXT,
        live_orders=BIGINT,
        region_count=BIGINT,
        max_amount=MONEY,
        top_order_id=BIGINT,
        last_order_date=DATE,
    )
    # The minimum `top` is the order with the largest amount, with ties broken by the smallest order ID.
    _FIGURES = schema_of(
        customer_hash=BIGINT,
        customer=TEXT,
        region=TEXT,
        orders=BIGINT,
        top=schema_of(negated_amount=MONEY, order_id=BIGINT),
        newest=DATE,
    )

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.table = KeyedTable(folder / "summary", self.SCHEMA, ["customer"])
        self._regions = KeyedTable(folder / "regions", self._FIGURES, _GROUP_KEYS)
        self._orders = RowTracker(
            folder / "orders",
            schema_of(*ORDER, customer_hash=BIGINT),
            parent=_HASH_COLUMN,
        )

    def needed(self, stream: DataFrame) -> DataFrame:
        return stream.drop(COMMIT_TIME)

    def apply(self, events: DataFrame, label: str) -> None:
        """Update the aggregates for customers affected by the batch."""
        row_changes = self._orders.advance(
            events.withColumn(_HASH_COLUMN, F.xxhash64("customer")), label
        )
        regions = self._regions.log.read(
            [self._regions.log.find(label) or self._update_regions(row_changes, label)]
        )
        customers = regions.groupBy("customer").agg(
            F.sum("orders").alias("live_orders"),
            F.count_if(F.col("region").isNotNull() & (F.col("orders") > 0)).alias(
                "region_count"
            ),
            (-F.min("top")["negated_amount"]).alias("max_amount"),
            F.min("top")["order_id"].alias("top_order_id"),
            F.max("newest").alias("last_order_date"),
        )
        self.table.merge(
            customers.withColumn(TOMBSTONE_COLUMN, F.col("live_orders") == 0), label
        )

    def _update_regions(self, row_changes: RowChanges, label: str) -> Segment:
        images = row_changes.signed_images()
        with self.folder.draft() as staging_dir:
            if self._regions.layers():
                stored = self._regions.read(
                    by_key=KeySet(images, [_HASH_COLUMN], 2 * row_changes.size).filter
                )
                aggregates = materialize(
                    _merge_aggregates(
                        union_all([stored, _to_partial_aggregates(images)])
                    ),
                    staging_dir / "figures",
                )
                stale_keys = KeySet.measured(
                    aggregates.filter("doubtful"), [_HASH_COLUMN]
                )
                recomputed = _merge_aggregates(
                    _to_partial_aggregates(
                        self._orders.rows_of(stale_keys).withColumn("sign", F.lit(1))
                    )
                )
                empty_groups = stale_keys.filter(aggregates.filter("orders = 0"))
                aggregates = union_all(
                    [stale_keys.exclude(aggregates), recomputed, empty_groups]
                )
            else:
                aggregates = _merge_aggregates(_to_partial_aggregates(images))
            return self._regions.merge(
                aggregates.withColumn(TOMBSTONE_COLUMN, F.col("orders") == 0), label
            )

    def _compact(self) -> None:
        self._orders.compact()
        self._regions.compact(keep_removals=False)
        self.table.compact(keep_removals=False)


def _to_partial_aggregates(images: DataFrame) -> DataFrame:
    sort_key = F.when(
        F.col("amount").isNotNull(),
        F.struct((-F.col("amount")).alias("negated_amount"), "order_id"),
    )
    return images.withColumns(
        {"orders": F.col("sign"), "top": sort_key, "newest": F.col("order_date")}
    )


def _merge_aggregates(aggregates: DataFrame) -> DataFrame:
    """Merge stored aggregates (null `sign`) with per-order additions (1) and retractions (-1).

    A non-empty group is flagged `doubtful` for recomputation if one of its maxima was retracted and not re-added.
    """
    extreme_exprs, stale_conditions = [], []
    for name, agg_fn in (("top", F.min), ("newest", F.max)):
        retracted, added = (
            agg_fn(F.when(F.col("sign") == sign, F.col(name))) for sign in (-1, 1)
        )
        extreme_exprs.append(F.when(F.sum("orders") > 0, agg_fn(name)).alias(name))
        stale_conditions.append(
            (retracted == agg_fn(name)) & ~added.eqNullSafe(retracted)
        )
    needs_recompute = (F.sum("orders") > 0) & any_of(stale_conditions)
    return aggregates.groupBy(*_GROUP_KEYS).agg(
        F.sum("orders").alias("orders"),
        *extreme_exprs,
        needs_recompute.alias("doubtful")
    )
