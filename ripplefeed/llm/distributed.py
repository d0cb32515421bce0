"""Skew-resistant joins and aggregations."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripplefeed.operators.skew import salted_join
from ripplefeed.workspace import materialize

MAX_BROADCAST_ROWS = 250_000


def look_up(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join `rows` to a lookup `table` that has one row per key and only a few numeric columns.

    Counts the lookup table and broadcasts it if it is small enough. Otherwise uses a join salted by the hash of the
    `salt_by` column, which scans `rows` twice.
    """
    table = materialize(table)
    if table.count() <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(table), list(keys), how)
    return salted_join(rows, table, list(keys), salt_by, how)


def sum_counters(
    rows: DataFrame, size: int, count: Callable[[pa.RecordBatch, np.ndarray], None]
) -> np.ndarray:
    """Sum `size` counters across partitions. `count` adds one batch to its partition's counters in place."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(size, np.int64)
        for batch in batches:
            count(batch, counters)
        slots = np.flatnonzero(counters)
        yield pa.record_batch({"slot": slots, "total": counters[slots]})

    partial_counts = rows.mapInArrow(count_partition, "slot long, total long")
    summed = partial_counts.groupBy("slot").agg(F.sum("total").alias("total")).toArrow()
    totals = np.zeros(size, np.int64)
    totals[summed["slot"].to_numpy()] = summed["total"].to_numpy()
    return totals


def block_count(rows: int, rows_per_block: int) -> int:
    """Return the number of blocks needed for the given row count, with a minimum of one."""
    return max(1, -(-rows // rows_per_block))
