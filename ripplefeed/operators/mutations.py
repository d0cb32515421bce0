"""Build the change events for deletes, restores, updates and snapshots of the source."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripplefeed.functions.events import (
    DELETE,
    INSERT,
    POSTIMAGE,
    PREIMAGE,
    is_live_after_events,
    is_delete,
    is_effective,
    ranked_event,
)
from ripplefeed.functions.times import timestamp_ntz_literal
from ripplefeed.operators.history import get_changed_orders
from ripplefeed.operators.key_set import KeySet
from ripplefeed.schemas import (
    BIGINT,
    CHANGE_TYPE,
    COMMIT_TIME,
    ORDER,
    ORDER_VALUE_COLUMNS,
    VERSION,
)


def to_change_events(orders: DataFrame, change_type: str) -> DataFrame:
    """Convert each row of `orders` to a `change_type` event with the same values."""
    return orders.select(*ORDER.names, F.lit(change_type).alias(CHANGE_TYPE))


def with_commit_metadata(
    events: DataFrame, version: int | None, committed_at: datetime | None
) -> DataFrame:
    """Add the given commit version and timestamp to `events`."""
    return events.withColumns(
        {
            VERSION: F.lit(version).cast(BIGINT),
            COMMIT_TIME: timestamp_ntz_literal(committed_at),
        }
    )


def build_restore_events(live_orders: DataFrame, orders: DataFrame) -> DataFrame:
    """Build an insert for each of `orders` missing from `live_orders`, whether it was deleted or never loaded."""
    return to_change_events(orders.join(live_orders, "order_id", "left_anti"), INSERT)


def build_undelete_events(history: DataFrame, commits: DataFrame) -> DataFrame:
    """Build an insert for each order whose latest event is a delete in one of `commits`.

    Each order is restored with its last known values. The values on the delete event can be wrong, so they are used
    only if the history has no others.
    """
    values = F.struct(*ORDER_VALUE_COLUMNS).alias("values")
    last_known_values = F.max(F.struct(~is_delete(), ranked_event(), values))["values"]
    deleted_orders = (
        history.filter(is_effective())
        .groupBy("order_id")
        .agg(
            is_live_after_events().alias("live"),
            F.max(VERSION).alias("commit_version"),
            last_known_values.alias("values"),
        )
        .filter("NOT live")
    )
    orders_to_restore = KeySet.measured(commits, ["commit_version"]).filter(
        deleted_orders
    )
    return to_change_events(orders_to_restore.select("order_id", "values.*"), INSERT)


def build_update_events(live_orders: DataFrame, orders: DataFrame) -> DataFrame:
    """Build a preimage and a postimage for each of `orders` that has a match in `live_orders`."""
    return _build_change_events(
        _join_before_after(
            live_orders, _deduplicate_and_validate_orders(orders), "inner"
        )
    )


def build_upsert_events(live_orders: DataFrame, orders: DataFrame) -> DataFrame:
    """Build the same events as `build_update_events`, plus an insert for each unmatched order."""
    return _build_change_events(
        _join_before_after(
            live_orders, _deduplicate_and_validate_orders(orders), "right"
        )
    )


def diff_to_change_events(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Build the events that turn `old_df` into `new_df`. Both must have the same columns and one row per order."""
    value_columns = [name for name in old_df.columns if name != "order_id"]
    return _build_change_events(
        _join_before_after(old_df, new_df, "full", value_columns).filter(
            "old IS DISTINCT FROM new"
        )
    )


def build_rollback_events(history: DataFrame, version: int) -> DataFrame:
    """Build the minimal set of events that rolls the orders back to their state at `version`."""
    return _build_change_events(
        get_changed_orders(history, version).selectExpr(
            "order_id", "new AS old", "old AS new"
        )
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the most recently submitted pending update per order, breaking ties by the highest `update_id`."""
    ranked_update = F.struct("submitted_at", "update_id", *ORDER_VALUE_COLUMNS)
    latest = (
        updates.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.max(ranked_update).alias("update"))
    )
    return latest.select(
        "order_id", *(f"update.{name}" for name in ORDER_VALUE_COLUMNS)
    )


def _deduplicate_and_validate_orders(orders: DataFrame) -> DataFrame:
    """`orders` without copies. A null id or contradicting rows, which no consumer could apply, raise an error."""
    values = F.struct(*ORDER_VALUE_COLUMNS)
    error = F.raise_error(
        F.format_string("order %s has no id or contradicting rows", "order_id")
    )
    validated_values = F.when(
        F.isnotnull("order_id") & (F.min(values) == F.max(values)), F.max(values)
    ).otherwise(error)
    return (
        orders.groupBy("order_id")
        .agg(validated_values.alias("values"))
        .select("order_id", "values.*")
    )


def _join_before_after(
    old_df: DataFrame,
    new_df: DataFrame,
    how: str,
    value_columns: Sequence[str] = ORDER_VALUE_COLUMNS,
) -> DataFrame:
    values = F.struct(*value_columns)
    before = old_df.select("order_id", values.alias("old"))
    after = new_df.select("order_id", values.alias("new"))
    return before.join(after, "order_id", how)


def _build_change_events(before_after_df: DataFrame) -> DataFrame:
    def build_event(struct_column: str, change_type: str) -> Column:
        return F.col(struct_column).withField(CHANGE_TYPE, F.lit(change_type))

    events = (
        F.when(F.isnull("old"), F.array(build_event("new", INSERT)))
        .when(F.isnull("new"), F.array(build_event("old", DELETE)))
        .otherwise(F.array(build_event("old", PREIMAGE), build_event("new", POSTIMAGE)))
    )
    return before_after_df.select("order_id", F.inline(events))
