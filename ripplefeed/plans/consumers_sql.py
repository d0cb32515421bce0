"""SQL equivalents of the consumer jobs."""

from ripplefeed.plans.common_sql import (
    BASELINE,
    NOT_PREIMAGE,
    ORDER_COLUMNS,
    LATEST_EVENT_FIRST,
    diff_events_sql,
    enriched,
    latest_events_sql,
    lines,
    live_orders_sql,
    position,
    unread_predicate,
)


def merged_target_sql(consumer: str, feed: str = "order_feed") -> str:
    """Return a subquery for the consumer's stored target merged with its backlog from `feed`."""
    transform, merge_keys = {
        "a": (enriched, "order_id"),
        "b": (lines, "order_id, line_number"),
    }[consumer]
    return f"""(
        SELECT * FROM target_{consumer} ANTI JOIN {transform(latest_events_sql(feed, unread_predicate(consumer)))} USING ({merge_keys})
        UNION ALL SELECT * FROM {transform(live_orders_sql(feed, unread_predicate(consumer)))})"""


ENRICHED_ORDERS = f"SELECT * FROM {enriched(live_orders_sql())}"

ORDER_LINES = f"SELECT * FROM {lines(live_orders_sql())}"

LEDGER_FROM_SNAPSHOT = f"""
    SELECT {ORDER_COLUMNS}, 'insert' AS _change_type, {BASELINE} AS _commit_version,
           (SELECT committed_at FROM source_commits WHERE commit_version = {BASELINE}) AS _commit_timestamp
    FROM {live_orders_sql(where=f"_commit_version <= {BASELINE}")}
    UNION ALL SELECT * FROM order_feed WHERE _commit_version > {BASELINE}"""

MERGED_TARGET_A = f"SELECT * FROM {merged_target_sql('a')}"

MERGED_TARGET_B = f"SELECT * FROM {merged_target_sql('b')}"

RESUMED_RUN_SUMMARIES = " UNION ALL ".join(f"""
    SELECT '{consumer}' AS consumer, nullif({position(consumer)}, -1) AS from_version,
           greatest(nullif({position(consumer)}, -1), (SELECT max(_commit_version) FROM order_feed)) AS to_version,
           (SELECT count(*) FROM order_feed WHERE {unread_predicate(consumer)}) AS events_read,
           (SELECT count(*) FROM order_feed WHERE {unread_predicate(consumer)})
               + (SELECT count(*) FROM ledger_{consumer}) AS ledger_rows,
           count(*) AS target_rows, count(DISTINCT order_id) AS target_orders
    FROM {merged_target_sql(consumer)}""" for consumer in "ab")

BOUNDED_RUNS = f"""
    WITH RECURSIVE backlog AS (
        SELECT * FROM order_feed WHERE {unread_predicate("b")}
    ), commits AS MATERIALIZED (
        SELECT _commit_version AS version, count(*) AS events, row_number() OVER (ORDER BY _commit_version) AS place,
               ceil(sum(count(*)) OVER () / 10) AS budget
        FROM backlog GROUP BY _commit_version
    ), packed(place, run_number, taken) AS (
        SELECT place, 1, events FROM commits WHERE place = 1
        UNION ALL
        SELECT c.place, run_number + (taken + events > budget)::INT,
               CASE WHEN taken + events > budget THEN events ELSE taken + events END
        FROM packed p JOIN commits c ON c.place = p.place + 1
    ), runs AS (
        SELECT run_number, min(version) AS first_version, max(version) AS last_version,
               sum(events)::BIGINT AS events_read
        FROM packed JOIN commits USING (place) GROUP BY run_number
    ), states AS (
        SELECT run_number, _change_type
        FROM runs JOIN (SELECT * FROM ledger_b UNION ALL SELECT * FROM backlog) ON _commit_version <= last_version
        WHERE {NOT_PREIMAGE} QUALIFY row_number() OVER (PARTITION BY run_number, order_id ORDER BY {LATEST_EVENT_FIRST}) = 1
    )
    SELECT runs.*, 2 * count(*) FILTER (_change_type <> 'delete') AS target_rows
    FROM runs LEFT JOIN states USING (run_number) GROUP BY ALL"""

RESYNC_EVENTS = f"""
    SELECT * FROM (
        SELECT *, (SELECT max(_commit_version) FROM order_feed) AS _commit_version
        FROM {diff_events_sql(live_orders_sql("ledger_b"), live_orders_sql())})
    WHERE {unread_predicate("b")}"""
