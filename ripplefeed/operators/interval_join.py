"""Point-in-interval range joins, implemented as equi-joins."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripplefeed.operators.skew import salted_join

MAX_BUCKETS = 65_536
MAX_BROADCAST_ROWS = 50_000
# Large enough for every position in use: timestamps in microseconds stay below 2^58.
AXIS_BITS = 60


def join_intervals(points: DataFrame, point: Column, intervals: DataFrame) -> DataFrame:
    """Join each row of `points` to the intervals where `start <= point < end`. A null `end` is unbounded.

    Points and bounds are integers. The range is split into roughly as many buckets as there are intervals, and each
    interval is exploded into the buckets it overlaps, so a point is compared only with intervals in its bucket. The
    exploded intervals are broadcast if small enough. Otherwise the join is salted to handle skew, since a bulk delete
    puts many points at the same timestamp.
    """
    start, end = F.col("start"), F.col("end")
    num_intervals, min_bound, max_bound = intervals.agg(
        F.count("*"), F.min(start), F.max(F.greatest(start, end))
    ).first()
    min_bound, max_bound = (min_bound, max_bound) if num_intervals else (0, 0)
    bucket_width = (max_bound - min_bound) // min(
        max(num_intervals, 1), MAX_BUCKETS
    ) + 1

    def to_bucket(position: Column) -> Column:
        # `least` ignores nulls, so unbounded ends and points above `max_bound` all fall into the last bucket.
        return F.call_function(
            "div", F.least(position, F.lit(max_bound)), F.lit(bucket_width)
        )

    bucketed_intervals = intervals.filter(end.isNull() | (end > start)).withColumn(
        "_bucket", F.explode(F.sequence(to_bucket(start), to_bucket(end - 1)))
    )
    bucketed_points = points.withColumns({"_point": point, "_bucket": to_bucket(point)})
    if bucketed_intervals.count() <= MAX_BROADCAST_ROWS:
        candidates = bucketed_points.join(F.broadcast(bucketed_intervals), "_bucket")
    else:
        candidates = salted_join(
            bucketed_points,
            bucketed_intervals,
            ["_bucket"],
            F.struct(*points.columns),
            "inner",
        )
    in_interval = (start <= F.col("_point")) & (end.isNull() | (F.col("_point") < end))
    return candidates.filter(in_interval).drop("_bucket", "_point", "start", "end")


def aggregate_covering_intervals(
    points: DataFrame,
    point_column: str,
    intervals: DataFrame,
    measures: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Aggregate over the intervals that contain each distinct row of `points`, dropping unmatched points.

    `measures` maps columns of `intervals` to aggregate functions that can be reapplied to partial results, such as
    `sum` or `min`. Points are never joined to individual intervals, so overlaps cause no join fan-out: each interval
    is split into aligned blocks with power-of-two widths, and a point combines the aggregates of one block per width.
    """
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in measures.items()]
    levels = F.explode(F.sequence(F.lit(0), F.lit(AXIS_BITS))).alias("_level")
    # Keep only edge blocks at an odd boundary; every other block in the interval is covered by a wider one.
    first_block = F.expr("-shiftright(-start, _level)")
    stop_block = F.expr(f"shiftright(ifnull(end, {2**AXIS_BITS}), _level)")
    edge_blocks = F.array(
        F.when(first_block % 2 != 0, first_block),
        F.when(stop_block % 2 != 0, stop_block - 1),
    )
    block_aggregates = (
        intervals.select("*", levels)
        .filter(first_block < stop_block)
        .withColumn("_block", F.explode(edge_blocks))
        .groupBy("_level", "_block")
        .agg(*agg_exprs)
    )
    return (
        points.select("*", levels)
        .withColumn("_block", F.expr(f"shiftright({point_column}, _level)"))
        .join(block_aggregates, ["_level", "_block"])
        .groupBy(*points.columns)
        .agg(*agg_exprs)
    )
