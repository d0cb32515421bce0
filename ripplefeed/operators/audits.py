"""Consistency checks for feeds, ledgers and targets. Violations are returned as rows, never raised as errors."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripplefeed.functions.events import (
    DELETE,
    INSERT,
    POSTIMAGE,
    PREIMAGE,
    is_after_version,
    is_live_after_events,
    has_change_type,
    is_effective,
    is_live_event,
    latest_event,
    is_at_or_before_version,
)
from ripplefeed.functions.money import with_tax
from ripplefeed.operators.combine import any_of, explode_cases, union_with_tag
from ripplefeed.operators.history import order_values_struct
from ripplefeed.operators.standing import compute_order_status
from ripplefeed.operators.timeline import Timeline
from ripplefeed.operators.views import ORDER_LINES, ViewDefinition
from ripplefeed.schemas import EVENT_KEY, ORDER_VALUE_COLUMNS, VERSION


def reconcile_row_counts(
    feed: DataFrame,
    targets: Mapping[str, DataFrame],
    positions: Mapping[str, int | None],
    views: Mapping[str, ViewDefinition],
) -> DataFrame:
    """Check each target's row count against the live orders now ('caught_up') and at its position ('at_position')."""
    live_conditions = {
        "today": is_live_after_events(),
        **{
            f"at_{name}": is_live_after_events(is_at_or_before_version(positions[name]))
            for name in targets
        },
    }
    live_counts = (
        feed.filter(is_effective())
        .groupBy("order_id")
        .agg(*(is_live.alias(as_of) for as_of, is_live in live_conditions.items()))
        .agg(*(F.count_if(as_of).alias(as_of) for as_of in live_conditions))
    )
    row_counts = {
        name: {
            "actual": target.agg(F.count("*")).scalar(),
            "caught_up": F.col("today") * views[name].rows_per_order,
            "at_position": F.col(f"at_{name}") * views[name].rows_per_order,
        }
        for name, target in targets.items()
    }
    checks = {
        check: {"expected": F.col(check)} for check in ("caught_up", "at_position")
    }
    return (
        live_counts.select(explode_cases("consumer", row_counts))
        .select("consumer", explode_cases("check_name", checks), "actual")
        .withColumn("ok", F.col("expected") == F.col("actual"))
    )


def find_orphan_and_missing_orders(
    feed: DataFrame,
    targets: Mapping[str, DataFrame],
    positions: Mapping[str, int | None],
) -> DataFrame:
    """Find orders that are in a target but not live ('orphan'), or live but not in the target ('missing').

    `has_pending` flags findings that an unconsumed event may explain; the rest indicate data corruption.
    """
    findings = {}
    for name in targets:
        is_live = F.col("live")
        in_target = F.col(f"{name}_rows") > 0
        findings[name] = {
            "finding": F.when(in_target & ~is_live, "orphan").when(
                is_live & ~in_target, "missing"
            ),
            "target_rows": F.col(f"{name}_rows"),
            "has_pending": F.col(f"{name}_pending"),
        }
    return (
        compute_order_status(feed, targets, positions)
        .select("order_id", explode_cases("consumer", findings))
        .filter(F.col("finding").isNotNull())
        .select("consumer", "order_id", "finding", "target_rows", "has_pending")
    )


def find_duplicate_keys(target: DataFrame, view: ViewDefinition) -> DataFrame:
    """Find keys with more than one row, along with the number of distinct rows (`variants`) for each."""
    return (
        target.groupBy(*view.schema.names)
        .count()
        .groupBy(*view.keys)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("variants"))
        .filter(F.col("row_count") > 1)
    )


def find_orders_with_invalid_lines(order_lines: DataFrame) -> DataFrame:
    """Find orders that do not consist of exactly one line 1 and one line 2 with matching values."""
    line_number = F.col("line_number")
    line_conditions = {
        "first_lines": line_number == 1,
        "second_lines": line_number == 2,
        "other_lines": ~line_number.isin(1, 2),
    }
    return (
        order_lines.groupBy("order_id", *ORDER_LINES.values)
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in line_conditions.items()
            )
        )
        .groupBy("order_id")
        .agg(
            *(F.sum(name).alias(name) for name in line_conditions),
            F.count("*").alias("variants"),
        )
        .filter(
            "first_lines != 1 OR second_lines != 1 OR other_lines != 0 OR variants != 1"
        )
    )


def find_tax_mismatches(enriched: DataFrame) -> DataFrame:
    """Find rows whose `amount_with_tax` differs from the `expected` value recomputed from `amount`."""
    recomputed = enriched.select(
        "order_id",
        "amount",
        "amount_with_tax",
        with_tax(F.col("amount")).alias("expected"),
    )
    return recomputed.filter("amount_with_tax IS DISTINCT FROM expected")


def find_sequence_violations(feed: DataFrame) -> DataFrame:
    """Find changes that are inconsistent with the order's prior state in the feed or have an unpaired update image."""

    def values_for(change_type: str) -> Column:
        return F.max(F.when(has_change_type(change_type), order_values_struct()))

    changes = feed.groupBy("order_id", VERSION).agg(
        latest_event(*ORDER_VALUE_COLUMNS).alias("event"),
        values_for(DELETE).alias("deleted"),
        values_for(PREIMAGE).alias("replaced"),
        (F.count_if(has_change_type(INSERT)) > 0).alias("has_insert"),
        (F.count_if(has_change_type(POSTIMAGE)) > 0).alias("has_postimage"),
    )
    changes = Timeline.per_order(feed).max_before(changes, F.col("event"), "prior")

    was_live = is_live_event("prior")
    prior_values = F.struct(*(f"prior.{name}" for name in ORDER_VALUE_COLUMNS))
    deleted = F.col("deleted")
    preimage = F.col("replaced")
    has_postimage = F.col("has_postimage")
    checks = {
        "unpaired_image": preimage.isNotNull() != has_postimage,
        "insert_of_live": was_live & F.col("has_insert") & deleted.isNull(),
        "change_of_absent": ~was_live & (deleted.isNotNull() | has_postimage),
        "old_values_differ": was_live
        & ((deleted != prior_values) | (preimage != prior_values)),
    }
    violations = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    invalid_changes = changes.filter(any_of(checks.values()))
    return invalid_changes.select(
        "order_id",
        F.col(VERSION).alias("commit_version"),
        F.explode(violations).alias("fault"),
    )


def ledger_completeness(feed: DataFrame, ledgers: Mapping[str, DataFrame]) -> DataFrame:
    """Count missing, unexpected and duplicate ledger events per consumer, for each commit after its snapshot."""
    in_range = {}
    for name, ledger in ledgers.items():
        snapshot_version, position = ledger.agg(F.min(VERSION), F.max(VERSION)).first()
        in_range[name] = is_after_version(snapshot_version) & is_at_or_before_version(
            position
        )
    tables = {
        "in_feed": feed.filter(any_of(in_range.values())),
        **{
            f"in_ledger_{name}": ledger.filter(in_range[name])
            for name, ledger in ledgers.items()
        },
    }
    event_counts = (
        union_with_tag("table", tables)
        .groupBy(*EVENT_KEY)
        .agg(*(F.count_if(F.col("table") == table).alias(table) for table in tables))
    )

    consumer_columns = {
        name: {"covered": in_range[name], "recorded": F.col(f"in_ledger_{name}")}
        for name in ledgers
    }
    in_feed = F.col("in_feed") > 0
    ledger_count = F.col("recorded")
    return (
        event_counts.select(
            VERSION, "in_feed", explode_cases("consumer", consumer_columns)
        )
        .filter(F.col("covered") & (in_feed | (ledger_count > 0)))
        .groupBy("consumer", F.col(VERSION).alias("commit_version"))
        .agg(
            F.count_if(in_feed).alias("feed_events"),
            F.count_if(ledger_count == 0).alias("missing_events"),
            F.count_if(~in_feed).alias("unexpected_events"),
            F.sum(F.greatest(ledger_count - 1, F.lit(0))).alias("repeated_rows"),
        )
        .withColumn(
            "ok",
            F.expr(
                "missing_events = 0 AND unexpected_events = 0 AND repeated_rows = 0"
            ),
        )
    )


def find_ledger_mismatches(
    ledger_a: DataFrame, ledger_b: DataFrame, version: int | None
) -> DataFrame:
    """Find orders whose state as of `version` differs between two ledgers."""

    def get_order_state(ledger: DataFrame, name: str) -> DataFrame:
        return (
            ledger.filter(is_at_or_before_version(version) & is_effective())
            .groupBy("order_id")
            .agg(latest_event(order_values_struct()).alias(name))
        )

    a, b = F.col("a"), F.col("b")
    finding = (
        F.when(
            is_live_event("a") & is_live_event("b"),
            F.when(a["values"] != b["values"], "values_differ"),
        )
        .when(is_live_event("a"), "only_a")
        .when(is_live_event("b"), "only_b")
    )
    return (
        get_order_state(ledger_a, "a")
        .join(get_order_state(ledger_b, "b"), "order_id", "full")
        .select(
            "order_id",
            finding.alias("finding"),
            a[VERSION].alias("a_version"),
            b[VERSION].alias("b_version"),
        )
        .filter(F.col("finding").isNotNull())
    )
