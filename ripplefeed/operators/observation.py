"""Reports on the state of a source and its two consumers."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ripplefeed.functions.events import (
    is_after_version,
    is_effective,
    is_live_event,
    latest_event,
)
from ripplefeed.functions.payloads import to_json_payload
from ripplefeed.operators.combine import (
    all_of,
    explode_cases,
    union_with_tag,
    union_all,
)
from ripplefeed.operators.key_set import KeySet, RowFilter, create_order_id_df
from ripplefeed.schemas import BIGINT, CHANGE_TYPE, TEXT, VERSION
from ripplefeed.workspace import materialize

SAMPLE_ORDER_IDS = range(1, 16)
DEFAULT_FOCUS = "42"
SAMPLE_IDS_PER_ENTRY = 10
RECENT_ENTRIES = 12
MAX_REPORT_ROWS = 500

METRICS = (
    "source_rows",
    "a_rows",
    "b_rows",
    "a_total_events",
    "b_total_events",
    "a_round_events",
    "b_round_events",
    "source_round_events",
)
DISPLAY_COLUMNS = ("customer", "region", "amount")
LEDGER_ENTRY_KEY = ("consumer", VERSION, CHANGE_TYPE)


@dataclass(frozen=True)
class SystemState:
    """A point-in-time view of the tables of a source and its consumers 'a' and 'b'.

    `history` is the feed, or a compacted feed that preserves each order's latest event. `live_orders` has one row per
    order that is live according to `history`. The `*_round_events` metrics count events after version `baseline`.
    """

    feed: DataFrame
    history: DataFrame
    live_orders: DataFrame
    ledgers: Mapping[str, DataFrame]
    targets: Mapping[str, DataFrame]
    baseline: int | None


def metrics(state: SystemState) -> DataFrame:
    """Return a single row with each table's row count and the event counts since the baseline."""
    return _compute_metrics(state, _count_events_per_entry(state.ledgers))


def catch_up(
    feed: DataFrame, ledgers: Mapping[str, DataFrame], baseline: int | None
) -> DataFrame:
    """Return each consumer's lag behind the source, in events since the baseline, and an overall status."""
    source_count = F.col("source_round_events")
    # Clamp at zero: a snapshot taken after the baseline gives a ledger more post-baseline rows than the source has.
    consumer_lag = {
        name: F.greatest(source_count - F.col(f"{name}_round_events"), F.lit(0))
        for name in ledgers
    }
    summary = (
        F.when(source_count == 0, "no_changes")
        .when(all_of(lag == 0 for lag in consumer_lag.values()), "caught_up")
        .otherwise("pending")
    )
    consumer_metrics = {
        name: {
            "source_round_events": source_count,
            "round_events": F.col(f"{name}_round_events"),
            "pending_events": consumer_lag[name],
            "summary": summary,
        }
        for name in ledgers
    }
    counts = _compute_event_metrics(
        feed, _count_events_per_entry(ledgers), ledgers, baseline
    )
    return _combine_single_rows(counts).select(
        explode_cases("consumer", consumer_metrics)
    )


def get_order_presence(
    history: DataFrame,
    targets: Mapping[str, DataFrame],
    focus_ids: DataFrame,
    include_samples: bool = True,
) -> DataFrame:
    """Look up the orders in `focus_ids`, plus the sample orders by default, in the source and both targets.

    Values missing from the source fall back to those in target 'a'. Orders in `focus_ids` are sorted first.
    """
    lookup_ids = _get_lookup_order_ids(focus_ids, include_samples)
    presence = _look_up_orders(
        history, targets, lookup_ids, KeySet.measured(lookup_ids).narrow
    )
    return presence.orderBy(F.desc("focused"), "order_id")


def summarize_ledger_entries(ledgers: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `events` count and an array of the smallest order ids per consumer, commit and change type.

    Each task limits the ids to the sample size before they are shuffled and collected. This avoids skew from
    snapshots, which put every order into one group.
    """
    return _with_sample_ids(_count_events_per_entry(ledgers), ledgers)


def get_recent_ledger_entries(
    ledgers: Mapping[str, DataFrame], max_entries: int = RECENT_ENTRIES
) -> DataFrame:
    """Return each consumer's latest `summarize_ledger_entries` rows, ranked by `entry_rank`.

    Sample ids are read only from the versions of those entries.
    """
    return _get_latest_entries(
        materialize(_count_events_per_entry(ledgers)), ledgers, max_entries
    )


def build_state_report(
    state: SystemState, focus_ids: Sequence[int], max_rows: int = MAX_REPORT_ROWS
) -> DataFrame:
    """Report metrics, order presence and recent ledger entries as rows of `section_name`, `item` and JSON `payload`.

    Each ledger is counted once by version and change type. Its totals, latest entries and entry sizes are all derived
    from those counts.
    """

    def build_section(
        df: DataFrame,
        section_index: int,
        name: Column,
        sort_key: Column,
        item: Column,
        payload: Column,
    ) -> DataFrame:
        columns = {
            "part": F.lit(section_index),
            "section_name": name,
            "place": sort_key.cast(BIGINT),
            "item": item.cast(TEXT),
        }
        return df.select(
            *(value.alias(column) for column, value in columns.items()),
            payload.alias("payload"),
        )

    lookup_ids = _get_lookup_order_ids(
        create_order_id_df(state.feed.sparkSession, focus_ids)
    )
    is_lookup_id = F.col("order_id").isin(*focus_ids, *SAMPLE_ORDER_IDS)
    records = _look_up_orders(
        state.history, state.targets, lookup_ids, lambda df: df.filter(is_lookup_id)
    ).drop("focused")
    entry_counts = materialize(_count_events_per_entry(state.ledgers))
    entries = _get_latest_entries(
        entry_counts, state.ledgers, RECENT_ENTRIES
    ).withColumnsRenamed({"commit_version": "version", "change_type": "change"})
    sections = [
        build_section(
            _compute_metrics(state, entry_counts),
            1,
            F.lit("metrics"),
            F.lit(0),
            F.lit("all"),
            to_json_payload(*METRICS),
        ),
        build_section(
            records,
            2,
            F.lit("records"),
            F.col("order_id"),
            F.col("order_id"),
            to_json_payload(*records.columns),
        ),
        build_section(
            entries,
            3,
            name=F.concat(F.lit("ledger_"), "consumer"),
            sort_key=F.col("entry_rank"),
            item=F.concat_ws(":", "version", F.coalesce("change", F.lit(""))),
            payload=to_json_payload("version", "change", "events", "sample_ids"),
        ),
    ]
    return sort_with_row_limit(union_all(sections), max_rows).select(
        "section_name", "item", "payload"
    )


def sort_with_row_limit(df: DataFrame, max_rows: int) -> DataFrame:
    """Sort a small DataFrame by all its columns, in order. Evaluation fails if it has more than `max_rows` rows."""
    collected = df.limit(max_rows + 1).agg(
        F.sort_array(F.collect_list(F.struct("*"))).alias("rows")
    )
    limit_error = F.raise_error(f"the report has more than {max_rows} rows")
    return collected.select(
        F.inline(
            F.when(F.size("rows") > max_rows, limit_error).otherwise(F.col("rows"))
        )
    )


def _get_lookup_order_ids(
    focus_ids: DataFrame, include_samples: bool = True
) -> DataFrame:
    lookup_ids = focus_ids.select("order_id", F.lit(True).alias("focused"))
    if not include_samples:
        return lookup_ids
    return lookup_ids.unionByName(
        create_order_id_df(focus_ids.sparkSession, SAMPLE_ORDER_IDS).withColumn(
            "focused", F.lit(False)
        )
    )


def _look_up_orders(
    history: DataFrame,
    targets: Mapping[str, DataFrame],
    lookup_ids: DataFrame,
    prefilter: RowFilter,
) -> DataFrame:
    """Look up `lookup_ids` in the history and both targets, using one aggregation instead of three joins."""
    order_rows = union_all(
        [
            history.filter(is_effective()).select(
                "order_id", CHANGE_TYPE, VERSION, *DISPLAY_COLUMNS
            ),
            targets["a"].select("order_id", F.struct(*DISPLAY_COLUMNS).alias("a_row")),
            targets["b"].select("order_id", F.lit(True).alias("b_line")),
        ]
    )
    order_states = (
        union_all([lookup_ids, prefilter(order_rows)])
        .groupBy("order_id")
        .agg(
            F.bool_or("focused").alias("focused"),
            latest_event(*DISPLAY_COLUMNS).alias("event"),
            *(F.min(f"a_row.{name}").alias(f"a_{name}") for name in DISPLAY_COLUMNS),
            (F.count("a_row") > 0).alias("a_present"),
            F.count("b_line").alias("b_lines"),
        )
        .filter(F.col("focused").isNotNull())
    )
    is_live = is_live_event("event")
    return order_states.select(
        "order_id",
        "focused",
        *(
            F.coalesce(F.when(is_live, F.col("event")[name]), f"a_{name}").alias(name)
            for name in DISPLAY_COLUMNS
        ),
        is_live.alias("source_present"),
        "a_present",
        "b_lines",
    )


def _compute_metrics(state: SystemState, entry_counts: DataFrame) -> DataFrame:
    tables = {"source": state.live_orders, **state.targets}
    row_counts = [
        df.selectExpr(f"count(*) AS {name}_rows") for name, df in tables.items()
    ]
    event_counts = _compute_event_metrics(
        state.feed, entry_counts, state.ledgers, state.baseline
    )
    return _combine_single_rows([*row_counts, *event_counts]).select(*METRICS)


def _count_events_per_entry(ledgers: Mapping[str, DataFrame]) -> DataFrame:
    return (
        union_with_tag("consumer", ledgers)
        .groupBy(*LEDGER_ENTRY_KEY)
        .agg(F.count("*").alias("events"))
    )


def _compute_event_metrics(
    feed: DataFrame,
    entry_counts: DataFrame,
    consumers: Iterable[str],
    baseline: int | None,
) -> list[DataFrame]:
    is_new = is_after_version(baseline)
    agg_exprs = [
        F.zeroifnull(
            F.sum(F.when((F.col("consumer") == name) & condition, F.col("events")))
        ).alias(f"{name}_{metric}")
        for name in consumers
        for metric, condition in {
            "total_events": F.lit(True),
            "round_events": is_new,
        }.items()
    ]
    return [
        feed.filter(is_new).agg(F.count("*").alias("source_round_events")),
        entry_counts.agg(*agg_exprs),
    ]


def _get_latest_entries(
    entry_counts: DataFrame, ledgers: Mapping[str, DataFrame], max_entries: int
) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("consumer").orderBy(
            F.desc(VERSION), F.asc_nulls_first(CHANGE_TYPE)
        )
    )
    latest_entries = entry_counts.withColumn("entry_rank", rank).filter(
        F.col("entry_rank") <= max_entries
    )
    min_versions = dict(
        latest_entries.groupBy("consumer").agg(F.min(VERSION)).collect()
    )
    recent_events = {
        name: ledger.filter(F.col(VERSION) >= F.lit(min_versions.get(name)))
        for name, ledger in ledgers.items()
    }
    return (
        _with_sample_ids(latest_entries, recent_events)
        .filter(F.col("entry_rank").isNotNull())
        .select(
            "consumer",
            "entry_rank",
            "commit_version",
            "change_type",
            "events",
            "sample_ids",
        )
    )


def _with_sample_ids(entries: DataFrame, ledgers: Mapping[str, DataFrame]) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(VERSION, CHANGE_TYPE, "consumer").orderBy("order_id")
    )
    events = union_with_tag("consumer", ledgers).select(
        *LEDGER_ENTRY_KEY, "order_id", rank.alias("place")
    )
    agg_exprs = [
        F.max(name).alias(name)
        for name in entries.columns
        if name not in LEDGER_ENTRY_KEY
    ]
    return (
        union_all([entries, events.filter(F.col("place") <= SAMPLE_IDS_PER_ENTRY)])
        .groupBy(*LEDGER_ENTRY_KEY)
        .agg(*agg_exprs, F.sort_array(F.collect_list("order_id")).alias("sample_ids"))
        .withColumnsRenamed({VERSION: "commit_version", CHANGE_TYPE: "change_type"})
    )


def _combine_single_rows(single_row_dfs: Sequence[DataFrame]) -> DataFrame:
    unioned = union_all(single_row_dfs)
    return unioned.selectExpr(*(f"max({name}) AS {name}" for name in unioned.columns))
