"""Reconcile a stored ledger or target against the source's history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ripplefeed.functions.events import is_delete
from ripplefeed.operators.combine import null_safe_join_condition
from ripplefeed.operators.fold import latest_events
from ripplefeed.operators.views import ViewDefinition
from ripplefeed.schemas import BIGINT, EVENT_KEY, SEQUENCING, TEXT, schema_of


def find_missing_events(feed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the distinct `feed` events missing from `ledger`. Both sides are deduplicated before the anti join."""
    feed_events = feed.distinct()
    ledger_keys = ledger.select(*EVENT_KEY).distinct()
    return feed_events.join(
        ledger_keys,
        null_safe_join_condition(feed_events, ledger_keys, EVENT_KEY),
        "left_anti",
    )


def build_fix_schema(view: ViewDefinition) -> StructType:
    """Return the output schema of `find_fixes`."""
    return schema_of(*view.schema, *SEQUENCING, fix=TEXT, stored_rows=BIGINT)


def find_fixes(
    history: DataFrame, target: DataFrame, view: ViewDefinition
) -> DataFrame:
    """Return one row per key that needs repair in `target`, whose keys are expected to be unique.

    `fix` is 'insert', 'delete' or 'replace', and the value columns hold the expected values. The change type and
    version come from the key's latest event, if any, so that the repair preserves event ordering.
    """
    values = F.struct(*view.values)
    expected_df = view.derive(latest_events(history, view.inputs)).select(
        *view.keys, *SEQUENCING.names, F.when(~is_delete(), values).alias("right")
    )
    actual_df = target.groupBy(*view.keys).agg(
        F.count("*").alias("stored_rows"), F.max(values).alias("stored")
    )

    expected_values = F.col("right")
    stored_count = F.zeroifnull("stored_rows")
    fix_type = (
        F.when(expected_values.isNull(), F.when(stored_count > 0, "delete"))
        .when(stored_count == 0, "insert")
        .when((stored_count > 1) | (F.col("stored") != expected_values), "replace")
    )
    return (
        expected_df.join(actual_df, list(view.keys), "full")
        .select(
            *view.keys,
            "right.*",
            *SEQUENCING.names,
            fix_type.alias("fix"),
            stored_count.alias("stored_rows")
        )
        .filter(F.col("fix").isNotNull())
    )
