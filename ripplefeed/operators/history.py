"""Historical queries over the source's change feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripplefeed.functions.events import (
    DELETE,
    INSERT,
    POSTIMAGE,
    is_live_after_events,
    has_change_type,
    is_delete,
    is_effective,
    is_live_event,
    latest_event,
    is_at_or_before_version,
)
from ripplefeed.functions.money import total
from ripplefeed.functions.times import epoch_micros, whole_seconds_between
from ripplefeed.operators.combine import union_with_tag, union_all
from ripplefeed.operators.fold import (
    deduplicate_events_per_version,
    get_deleted_order_ids,
    get_effective_deletes,
)
from ripplefeed.operators.key_set import KeySet
from ripplefeed.operators.timeline import Timeline
from ripplefeed.schemas import COMMIT_TIME, EVENT_KEY, ORDER_VALUE_COLUMNS, VERSION
from ripplefeed.workspace import materialize

OUTLIER_FACTOR = 5


def order_values_struct() -> Column:
    """Pack the order's value columns into a struct named `values`. Struct comparison treats null fields as equal."""
    return F.struct(*ORDER_VALUE_COLUMNS).alias("values")


def count_events_by_version(events: DataFrame) -> DataFrame:
    """Count the `events` in each version, including duplicates."""
    return events.groupBy(VERSION).agg(F.count("*").alias("events"))


def describe_commits(feed: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the commit history with per-commit counts of the orders that have insert, update and delete events."""
    counted_types = {"inserted": INSERT, "updated": POSTIMAGE, "deleted": DELETE}
    counts = (
        feed.filter(has_change_type(*counted_types.values()))
        .select(*EVENT_KEY)
        .distinct()
        .groupBy(F.col(VERSION).alias("commit_version"))
        .agg(
            *(
                F.count_if(has_change_type(change_type)).alias(name)
                for name, change_type in counted_types.items()
            )
        )
    )
    return commits.join(counts, "commit_version", "full").fillna(0, list(counted_types))


def get_changed_orders(feed: DataFrame, since_version: int | None) -> DataFrame:
    """Return orders whose `old` values at `since_version` differ from their `new` ones. Null means not live."""
    states = (
        feed.filter(is_effective())
        .groupBy("order_id")
        .agg(
            latest_event(
                order_values_struct(), among=is_at_or_before_version(since_version)
            ).alias("old"),
            latest_event(order_values_struct()).alias("new"),
        )
    )
    live_values = {
        name: F.when(is_live_event(name), F.col(name)["values"])
        for name in ("old", "new")
    }
    return states.withColumns(live_values).filter("old IS DISTINCT FROM new")


def compute_net_changes(feed: DataFrame, since_version: int | None) -> DataFrame:
    """Return the net change per order between `since_version` and the current state, with old and new values."""
    old, new = F.col("old"), F.col("new")
    return get_changed_orders(feed, since_version).select(
        "order_id",
        F.when(old.isNull(), "insert")
        .when(new.isNull(), "delete")
        .otherwise("update")
        .alias("net_change"),
        *(old[name].alias(f"old_{name}") for name in ORDER_VALUE_COLUMNS),
        *(new[name].alias(f"new_{name}") for name in ORDER_VALUE_COLUMNS),
    )


def build_validity_intervals(feed: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each order, with each row valid over [`from_version`, `to_version`)."""
    return to_version_intervals(
        with_next_version(
            deduplicate_events_per_version(feed), Timeline.per_order(feed)
        )
    )


def with_next_version(order_versions: DataFrame, timeline: Timeline) -> DataFrame:
    """Add the version of the order's next event (`to_version`) and whether it is a delete (`ended_by_delete`)."""
    with_next = timeline.min_after(
        order_versions, F.struct(VERSION, is_delete().alias("is_delete")), "next"
    )
    end_columns = {
        "to_version": F.col("next")[VERSION],
        "ended_by_delete": F.expr("next.is_delete IS TRUE"),
    }
    return with_next.withColumns(end_columns).drop("next")


def to_version_intervals(order_versions: DataFrame) -> DataFrame:
    """Convert the output of `with_next_version` to version intervals, dropping deletes."""
    return order_versions.filter(~is_delete()).select(
        "order_id",
        F.col(VERSION).alias("from_version"),
        "to_version",
        "ended_by_delete",
        *ORDER_VALUE_COLUMNS,
    )


def find_deletion_gaps(feed: DataFrame) -> DataFrame:
    """Pair each deletion of an order with the event that restored the order, if any."""
    order_versions = deduplicate_events_per_version(
        feed, [*ORDER_VALUE_COLUMNS, COMMIT_TIME]
    )
    restore_candidate = F.when(
        ~is_delete(), F.struct(VERSION, COMMIT_TIME, order_values_struct())
    )
    deletes = (
        Timeline.per_order(feed)
        .min_after(order_versions, restore_candidate, "restore")
        .filter(is_delete())
    )
    restore = F.col("restore")
    return deletes.select(
        "order_id",
        F.col(VERSION).alias("delete_version"),
        restore[VERSION].alias("restore_version"),
        whole_seconds_between(F.col(COMMIT_TIME), restore[COMMIT_TIME]).alias(
            "gap_seconds"
        ),
        (restore["values"] == order_values_struct()).alias("same_values"),
    )


def count_orders_by_commit(feed: DataFrame, commits: DataFrame) -> DataFrame:
    """Count the orders added and removed by each commit, with a running total of live orders."""
    commit_versions = commits.select(F.col("commit_version").alias(VERSION))
    versions = feed.select(VERSION).union(commit_versions)
    order_timeline = Timeline.measured(
        versions, ["order_id"], VERSION
    ).cut_only_where_long(feed)
    states = (
        feed.filter(is_effective())
        .groupBy("order_id", VERSION)
        .agg(is_live_after_events().alias("live"))
    )
    states = order_timeline.max_before(states, F.struct(VERSION, "live"), "prior")

    is_live = F.col("live")
    was_live = F.coalesce("prior.live", F.lit(False))
    change_counts = (
        union_all([states, commit_versions])
        .groupBy(F.col(VERSION).alias("commit_version"))
        .agg(
            F.count_if(is_live & ~was_live).alias("added"),
            F.count_if(was_live & ~is_live).alias("removed"),
        )
    )
    commit_timeline = Timeline((), "commit_version", order_timeline.stretch)
    return commit_timeline.running_total(
        change_counts, F.col("added") - F.col("removed"), "live_orders"
    )


def get_states_as_of(
    feed: DataFrame, lookups: DataFrame, timestamp_column: str
) -> DataFrame:
    """For each row of `lookups`, return the order's state as of the time in `timestamp_column`.

    Lookups and events are unioned into one timeline per order, so the cost for a hot key is the sum of its lookups
    and changes rather than their product.
    """
    timed_lookups = lookups.withColumn("instant", epoch_micros(F.col(timestamp_column)))
    events = KeySet.measured(lookups).narrow(feed.filter(is_effective()))
    events_and_lookups = union_all(
        [
            events.withColumn("instant", epoch_micros(F.col(COMMIT_TIME))),
            timed_lookups.select("order_id", "instant", F.lit(True).alias("asked")),
        ]
    )
    instants = materialize(
        events_and_lookups.groupBy("order_id", "instant").agg(
            latest_event("customer", "amount").alias("event"),
            F.bool_or("asked").alias("asked"),
        )
    )
    states = (
        Timeline.per_order(instants, "instant")
        .max_before(instants, F.col("event"), "earlier")
        .filter("asked")
        .select("order_id", "instant", F.greatest("earlier", "event").alias("event"))
    )
    event = F.col("event")
    is_live = is_live_event("event")
    return timed_lookups.join(states, ["order_id", "instant"]).select(
        *lookups.columns,
        F.when(event.isNull(), "unknown")
        .when(is_live, "live")
        .otherwise("deleted")
        .alias("order_state"),
        event[VERSION].alias("commit_version"),
        *(F.when(is_live, event[name]).alias(name) for name in ("customer", "amount")),
    )


def find_delete_commits(feed: DataFrame, outlier_factor: float) -> DataFrame:
    """Return commits that remove orders, flagged `unusual` if they remove over `outlier_factor` times the median."""
    commits = materialize(
        get_effective_deletes(feed, ["amount"])
        .groupBy(F.col(VERSION).alias("commit_version"))
        .agg(
            F.count("*").alias("removed_orders"),
            total(F.col("amount")).alias("removed_amount"),
        )
    )
    # An exact median is cheap: it keeps one counter per distinct commit size, and n deletes give at most sqrt(2n).
    median = commits.agg(F.median("removed_orders")).scalar()
    num_removed = F.col("removed_orders")
    return commits.withColumns(
        {
            "times_median": num_removed / median,
            "unusual": num_removed > outlier_factor * median,
        }
    )


def count_residual_rows_by_customer(
    feed: DataFrame, feed_name: str, downstream_tables: dict[str, DataFrame]
) -> DataFrame:
    """Count, per customer, the rows of deleted orders that remain in the feed and in each of `downstream_tables`."""
    downstream_ids = {
        name: table.select("order_id") for name, table in downstream_tables.items()
    }
    tables = {feed_name: feed.select(*EVENT_KEY), **downstream_ids}
    row_counts = (
        union_with_tag("table_name", tables)
        .groupBy("order_id")
        .agg(
            is_live_after_events().alias("live"),
            *(F.count_if(F.col("table_name") == name).alias(name) for name in tables),
        )
    )
    # Shuffle the customer name only for deletes; all other rows are reduced to counts.
    customers = (
        feed.filter(is_delete())
        .groupBy("order_id")
        .agg(F.max_by("customer", VERSION).alias("customer"))
    )
    return (
        customers.join(row_counts.filter("NOT live"), "order_id")
        .unpivot("customer", list(tables), "table_name", "rows")
        .filter(F.col("rows") > 0)
        .groupBy("customer", "table_name")
        .agg(F.count("*").alias("order_count"), F.sum("rows").alias("row_count"))
    )


def redact_deleted(events: DataFrame) -> DataFrame:
    """Return all `events`, with the value columns set to null for orders whose latest event is a delete."""
    deleted_keys = KeySet.measured(materialize(get_deleted_order_ids(events)))
    return union_all(
        [
            deleted_keys.exclude(events),
            deleted_keys.filter(events.drop(*ORDER_VALUE_COLUMNS)),
        ]
    )
