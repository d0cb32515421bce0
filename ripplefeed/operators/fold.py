"""Derive current state from change events by taking the latest event per key.

Each reduction is an aggregation, so a task shuffles at most one row per key, no matter how many events share that
key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripplefeed.functions.events import (
    is_live_after_events,
    is_delete,
    is_effective,
    ranked_event,
)
from ripplefeed.operators.key_set import KeySet
from ripplefeed.schemas import CHANGE_TYPE, ORDER_VALUE_COLUMNS, VERSION
from ripplefeed.workspace import materialize


def latest_events(
    events: DataFrame,
    values: Sequence[str] = ORDER_VALUE_COLUMNS,
    key: str = "order_id",
) -> DataFrame:
    """Return the key, `values`, change type and version of the latest event per key, including deletes."""
    return _winners(events, [key], values)


def live_rows(
    events: DataFrame, values: Sequence[str] = ORDER_VALUE_COLUMNS
) -> DataFrame:
    """Return the latest event of each order that is not deleted."""
    return latest_events(events, values).filter(~is_delete())


def live_order_ids(events: DataFrame) -> DataFrame:
    """Return the ids of live orders without reading or shuffling their value columns."""
    return _get_live_status(events).filter("live").select("order_id")


def get_deleted_order_ids(events: DataFrame) -> DataFrame:
    """Return the ids of orders whose latest event is a delete."""
    return _get_live_status(events).filter("NOT live").select("order_id")


def deduplicate_events_per_version(
    events: DataFrame, values: Sequence[str] = ORDER_VALUE_COLUMNS
) -> DataFrame:
    """Keep the highest-ranked event for each order and version."""
    return _winners(events, ["order_id", VERSION], values)


def get_effective_deletes(events: DataFrame, values: Sequence[str]) -> DataFrame:
    """Return the deletes that remove an order, with their `values`, excluding those that are part of an overwrite.

    Most commits contain no deletes, so their events are filtered out before the shuffle.
    """
    delete_versions = KeySet.measured(
        materialize(events.filter(is_delete()).select(VERSION).distinct()), [VERSION]
    )
    # Deletes for the same order and version are duplicates, so `max` just picks their shared value.
    deleted_values = [
        F.max(F.when(is_delete(), F.col(name))).alias(name) for name in values
    ]
    return (
        delete_versions.narrow(events.filter(is_effective()))
        .groupBy("order_id", VERSION)
        .agg(F.bool_and(is_delete()).alias("removes"), *deleted_values)
        .filter("removes")
        .drop("removes")
    )


def _winners(
    events: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    latest = (
        events.filter(is_effective())
        .groupBy(*keys)
        .agg(F.max(ranked_event(*values)).alias("event"))
    )
    return latest.select(
        *keys,
        *(
            f"event.{name}"
            for name in (*values, CHANGE_TYPE, VERSION)
            if name not in keys
        ),
    )


def _get_live_status(events: DataFrame) -> DataFrame:
    return (
        events.filter(is_effective())
        .groupBy("order_id")
        .agg(is_live_after_events().alias("live"))
    )
