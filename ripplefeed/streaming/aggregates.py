"""Incremental aggregates over the change feed that handle updates, grouping key changes and deletes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripplefeed.folder import Folder
from ripplefeed.functions.events import (
    CHANGE_TYPES,
    DELETE,
    INSERT,
    POSTIMAGE,
    has_change_type,
)
from ripplefeed.functions.money import total
from ripplefeed.operators.combine import union_all
from ripplefeed.schemas import (
    BIGINT,
    COMMIT_TIME,
    DATE,
    MONEY,
    MONEY_TOTAL,
    SEQUENCING,
    TEXT,
    schema_of,
)
from ripplefeed.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from ripplefeed.sources.segments import SegmentLog
from ripplefeed.streaming.runner import StreamJob
from ripplefeed.streaming.tracker import RowTracker


class RegionTotals(StreamJob):
    """Streaming job that maintains the count and total amount of live orders per region."""

    SCHEMA = schema_of(region=TEXT, live_orders=BIGINT, total_amount=MONEY_TOTAL)

    def __init__(self, path: Folder):
        super().__init__(path)
        self.table = KeyedTable(path / "totals", self.SCHEMA, ["region"])
        self._orders = RowTracker(
            path / "orders", schema_of(order_id=BIGINT, region=TEXT, amount=MONEY)
        )

    def needed(self, stream_df: DataFrame) -> DataFrame:
        return self._orders.relevant(stream_df)

    def apply(self, events: DataFrame, label: str) -> None:
        """Subtract each changed order from its previous region's totals and add it to its current region's."""
        signed_images = self._orders.advance(events, label).signed_images()
        deltas_df = signed_images.groupBy("region").agg(
            F.sum("sign").alias("live_orders"),
            total(F.col("sign") * F.col("amount")).alias("total_amount"),
        )
        add_to_totals(self.table, deltas_df, label, is_gone=F.col("live_orders") == 0)

    def _compact(self) -> None:
        self._orders.compact()
        self.table.compact(keep_removals=False)


class DailyChangeVolume(StreamJob):
    """Deduplicated insert, update and delete counts, and the net amount change, per commit date and region."""

    SCHEMA = schema_of(
        commit_date=DATE,
        region=TEXT,
        inserts=BIGINT,
        updates=BIGINT,
        deletes=BIGINT,
        net_amount=MONEY_TOTAL,
    )
    _COUNTED = schema_of(
        *SEQUENCING, order_id=BIGINT, commit_date=DATE, region=TEXT, amount=MONEY
    )

    def __init__(self, path: Folder):
        super().__init__(path)
        self.table = KeyedTable(path / "days", self.SCHEMA, ["commit_date", "region"])
        self._counted = SegmentLog(path / "counted", self._COUNTED)

    def needed(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.drop("customer", "order_date")

    def apply(self, events: DataFrame, label: str) -> None:
        """Add events not yet counted to the totals. There is no watermark, so late events are never dropped."""
        dated_events = events.filter(has_change_type(*CHANGE_TYPES)).withColumn(
            "commit_date", F.col(COMMIT_TIME).cast(DATE)
        )
        new_events = self._counted.read(
            [self._counted.append_unseen(dated_events, label)]
        )
        signed_amount = F.when(
            has_change_type(INSERT, POSTIMAGE), F.col("amount")
        ).otherwise(-F.col("amount"))
        deltas_df = new_events.groupBy("commit_date", "region").agg(
            F.count_if(has_change_type(INSERT)).alias("inserts"),
            F.count_if(has_change_type(POSTIMAGE)).alias("updates"),
            F.count_if(has_change_type(DELETE)).alias("deletes"),
            total(signed_amount).alias("net_amount"),
        )
        add_to_totals(self.table, deltas_df, label, is_gone=F.lit(False))

    def _compact(self) -> None:
        self.table.compact()


def add_to_totals(
    table: KeyedTable, deltas_df: DataFrame, label: str, is_gone: Column
) -> None:
    """Add `deltas_df` to the running totals, upserting only affected keys and deleting those that match `is_gone`."""
    sum_exprs = [
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in table.schema[len(table.keys) :]
    ]
    totals_df = (
        union_all([table.read(), deltas_df.withColumn("touched", F.lit(True))])
        .groupBy(*table.keys)
        .agg(*sum_exprs, F.bool_or("touched").alias("touched"))
    )
    table.merge(
        totals_df.filter("touched").withColumn(TOMBSTONE_COLUMN, is_gone), label
    )
