"""Approximate aggregations using mergeable sketches. Tasks shuffle fixed-size summaries instead of keys."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripplefeed.functions.events import is_delete, is_effective
from ripplefeed.functions.times import whole_seconds_between
from ripplefeed.operators.fold import get_effective_deletes
from ripplefeed.schemas import CHANGE_TYPE, COMMIT_TIME, VERSION

# 2^14 registers give a standard error of 0.8%.
HLL_PRECISION = 14
# The rank error of a quantile is at most the row count divided by this.
QUANTILE_ACCURACY = 10_000
# The error of a frequent item's count is at most 3.5 times the row count divided by this.
TRACKED_ITEMS = 10_000
MERGE_GROUPS = 1024


def estimate_changed_keys_per_day(feed: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct orders and customers per commit date, and orders over the trailing `window_days` days."""
    # Hash first so that empty customer names are counted; the sketch skips empty strings.
    customer_hash = F.when(F.col("customer").isNotNull(), F.xxhash64("customer"))
    daily_sketches = feed.groupBy(F.col(COMMIT_TIME).cast("date").alias("day")).agg(
        F.hll_sketch_agg("order_id", HLL_PRECISION).alias("orders"),
        F.hll_sketch_estimate(F.hll_sketch_agg(customer_hash, HLL_PRECISION)).alias(
            "customers"
        ),
    )
    is_same_day = F.col("days_later") == 0
    return (
        daily_sketches.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy(F.date_add("day", "days_later").alias("commit_date"))
        .agg(
            F.max(F.when(is_same_day, F.hll_sketch_estimate("orders"))).alias(
                "changed_orders"
            ),
            F.max(F.when(is_same_day, F.col("customers"))).alias("changed_customers"),
            F.hll_sketch_estimate(F.hll_union_agg("orders")).alias(
                f"changed_orders_{window_days}d"
            ),
        )
        .filter(F.col("changed_orders").isNotNull())
    )


def compute_order_lifetimes(feed: DataFrame) -> DataFrame:
    """Return the `seconds` from each deleted order first going live to its next delete, and its `region` at deletion."""
    earliest_version_then_max_type = F.struct(-F.col(VERSION), CHANGE_TYPE)
    first_events = (
        feed.filter(is_effective() & ~is_delete())
        .groupBy("order_id")
        .agg(
            F.min(VERSION).alias("start_version"),
            F.max_by(COMMIT_TIME, earliest_version_then_max_type).alias("started_at"),
        )
    )
    lifetime_seconds = whole_seconds_between(
        F.col("started_at"), F.col(COMMIT_TIME)
    ).alias("seconds")
    return (
        get_effective_deletes(feed, ["region", COMMIT_TIME])
        .join(first_events, "order_id")
        .filter(F.col(VERSION) > F.col("start_version"))
        .groupBy("order_id")
        .agg(F.min_by(F.struct("region", lifetime_seconds), VERSION).alias("end"))
        .select("order_id", "end.*")
    )


def estimate_lifetime_quantiles(
    feed: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Count deleted orders per region and estimate their lifetime quantiles, with one column per named quantile."""
    estimates = F.percentile_approx(
        "seconds", list(quantiles.values()), QUANTILE_ACCURACY
    )
    region_stats = (
        compute_order_lifetimes(feed)
        .groupBy("region")
        .agg(F.count("*").alias("order_count"), estimates.alias("found"))
    )
    return region_stats.withColumns(
        {name: F.col("found")[i] for i, name in enumerate(quantiles)}
    ).drop("found")


def find_heavy_hitter_customers(feed: DataFrame, min_share: float) -> DataFrame:
    """Return customers whose estimated `events` count is at least `min_share` of all events with a non-null customer.

    Partial sketches are merged in two stages so that no single task has to merge all of them.
    """
    customer_events = feed.filter(F.col("customer").isNotNull()).select(
        "customer", (F.spark_partition_id() % MERGE_GROUPS).alias("group")
    )
    partial_sketches = customer_events.groupBy("group").agg(
        F.expr(f"approx_top_k_accumulate(customer, {TRACKED_ITEMS})").alias("sketch"),
        F.count("*").alias("rows"),
    )
    # Group by a constant so that an empty feed, which has no sketches to combine, produces no rows.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {TRACKED_ITEMS})").alias("sketch"),
        F.sum("rows").alias("rows"),
    )
    return (
        merged_sketch.select(
            "rows",
            F.inline(
                F.expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})")
            ),
        )
        .filter(F.col("count") >= min_share * F.col("rows"))
        .select(F.col("item").alias("customer"), F.col("count").alias("events"))
    )
