"""An audit table of the column-level changes made by each update."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripplefeed.folder import Folder
from ripplefeed.functions.events import POSTIMAGE, PREIMAGE, has_change_type
from ripplefeed.operators.combine import explode_cases
from ripplefeed.schemas import (
    BIGINT,
    COMMIT_TIME,
    ORDER,
    ORDER_VALUE_COLUMNS,
    TEXT,
    VERSION,
    schema_of,
)
from ripplefeed.sources.segments import SegmentLog
from ripplefeed.streaming.runner import StreamJob

_UPDATE_KEY = ("order_id", VERSION)


class UpdateAudit(StreamJob):
    """Pairs each update's preimage and postimage, however far apart they arrive, and records the changed columns."""

    SCHEMA = schema_of(
        order_id=BIGINT,
        commit_version=BIGINT,
        column_name=TEXT,
        old_value=TEXT,
        new_value=TEXT,
    )
    _IMAGES = schema_of(
        order_id=BIGINT, _commit_version=BIGINT, before=ORDER[1:], after=ORDER[1:]
    )

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.table = SegmentLog(folder / "differences", self.SCHEMA)
        self._images = SegmentLog(folder / "images", self._IMAGES)

    def needed(self, stream: DataFrame) -> DataFrame:
        return stream.drop(COMMIT_TIME)

    def apply(self, events: DataFrame, label: str) -> None:
        """Store the batch's images with any matching images, then record column diffs for newly completed pairs."""
        segment = self._images.find(label) or self._images.append(
            self._open_updates(events), label
        )
        self.table.append(
            diff_columns(self._images.read([segment]).filter(_has_both_images())), label
        )

    def _open_updates(self, events: DataFrame) -> DataFrame:
        """Return the images seen so far for this batch's updates, excluding updates paired in an earlier batch."""
        value_struct = F.struct(*ORDER_VALUE_COLUMNS)
        incoming_df = events.filter(has_change_type(PREIMAGE, POSTIMAGE)).select(
            *_UPDATE_KEY,
            F.when(has_change_type(PREIMAGE), value_struct).alias("before"),
            F.when(has_change_type(POSTIMAGE), value_struct).alias("after"),
        )
        return (
            incoming_df.unionByName(self._images.overlap(incoming_df, _UPDATE_KEY))
            .groupBy(*_UPDATE_KEY)
            .agg(
                F.bool_or(_has_both_images()).alias("done"),
                F.max("before").alias("before"),
                F.max("after").alias("after"),
            )
            .filter("NOT done")
        )


def diff_columns(updates: DataFrame) -> DataFrame:
    """Return one row per update and column that differs between `before` and `after`, with both values as strings."""
    value_pairs = {
        name: {
            "old_value": F.col("before")[name].cast(TEXT),
            "new_value": F.col("after")[name].cast(TEXT),
        }
        for name in ORDER_VALUE_COLUMNS
    }
    unpivoted_df = updates.select(
        "order_id",
        F.col(VERSION).alias("commit_version"),
        explode_cases("column_name", value_pairs),
    )
    return unpivoted_df.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))


def _has_both_images() -> Column:
    return F.col("before").isNotNull() & F.col("after").isNotNull()
