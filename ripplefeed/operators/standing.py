"""Status of each order in the source and in every target."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripplefeed.functions.events import (
    is_after_version,
    is_live_after_events,
    is_effective,
)
from ripplefeed.operators.combine import union_with_tag, union_all
from ripplefeed.schemas import CHANGE_TYPE, VERSION


def compute_order_status(
    feed: DataFrame,
    targets: Mapping[str, DataFrame],
    positions: Mapping[str, int | None] | None = None,
) -> DataFrame:
    """Return one row per order in the feed or any target, using a single shuffle of partial aggregates and no join.

    `live` indicates whether the order exists according to the feed, and `<name>_rows` counts its rows in each target.
    For each position, `<name>_unread` counts the order's later feed rows, and `<name>_pending` flags if any is effective.
    """
    target_keys = union_with_tag(
        "target", {name: target.select("order_id") for name, target in targets.items()}
    )
    aggregations = [is_live_after_events().alias("live")]
    for name in targets:
        aggregations.append(F.count_if(F.col("target") == name).alias(f"{name}_rows"))
    for name, position in (positions or {}).items():
        is_unread = F.col("target").isNull() & is_after_version(position)
        aggregations.append(F.count_if(is_unread).alias(f"{name}_unread"))
        aggregations.append(
            F.bool_or(is_unread & is_effective()).alias(f"{name}_pending")
        )
    return (
        union_all([feed.select("order_id", CHANGE_TYPE, VERSION), target_keys])
        .groupBy("order_id")
        .agg(*aggregations)
    )


def add_status_labels(presence: DataFrame) -> DataFrame:
    """Add a status label for each table, based on `source_present`, `a_present` and `b_lines`."""
    is_live = F.col("source_present")
    return presence.withColumns(
        {
            "source_status": F.when(is_live, "Present").otherwise("Removed"),
            "a_status": F.when(~F.col("a_present"), "Absent")
            .when(is_live, "Present")
            .otherwise("Pending delete"),
            "b_status": F.when(F.col("b_lines") == 0, "absent")
            .when(is_live, "present")
            .otherwise("stale"),
        }
    )


def count_orders_by_status(
    feed: DataFrame, targets: Mapping[str, DataFrame]
) -> DataFrame:
    """Count orders and their stored lines for each combination of status labels."""
    presence = compute_order_status(feed, targets).select(
        F.col("live").alias("source_present"),
        (F.col("a_rows") > 0).alias("a_present"),
        F.col("b_rows").alias("b_lines"),
    )
    return (
        add_status_labels(presence)
        .groupBy("source_status", "a_status", "b_status")
        .agg(F.count("*").alias("order_count"), F.sum("b_lines").alias("b_lines"))
    )
