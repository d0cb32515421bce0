"""Reference SQL for the expected output of the source table jobs."""

from ripplefeed.plans.common_sql import (
    BASELINE,
    VALIDATED_REQUESTS,
    LATEST_UPDATES,
    DELETE_REQUESTS,
    LATEST_VERSION,
    MISSING_MASTER_ORDERS,
    ORDER_COLUMNS,
    diff_events_sql,
    latest_events_sql,
    live_orders_sql,
)
from ripplefeed.plans.history_sql import DELETE_COMMITS


def _commit_events_sql(orders_sql: str, change_type: str) -> str:
    return f"""
        SELECT {ORDER_COLUMNS}, '{change_type}' AS _change_type, {LATEST_VERSION} + 1 AS _commit_version
        FROM {orders_sql}"""


SEED_EVENTS = """
    SELECT i + 1 AS order_id, printf('Customer %03d', i % 100 + 1) AS customer,
           ['NSW', 'VIC', 'QLD', 'WA'][i % 4 + 1] AS region,
           ((2000 + i * 37 % 9800) * 0.01)::DECIMAL(12, 2) AS amount,
           DATE '2026-01-01' + (i % 30)::INT AS order_date, 'insert' AS _change_type, 1::BIGINT AS _commit_version
    FROM (SELECT row_number() OVER () - 1 AS i FROM master_orders)"""

RESTORE_EVENTS = _commit_events_sql(MISSING_MASTER_ORDERS, "insert")

_MASS_DELETED = f"""(
    SELECT * FROM {latest_events_sql()} WHERE _change_type = 'delete'
        AND _commit_version IN (SELECT commit_version FROM ({DELETE_COMMITS}) WHERE unusual))"""
_LAST_LIVE = latest_events_sql(where="_change_type <> 'delete'")

UNDELETE_EVENTS = f"""
    {_commit_events_sql(f"{_LAST_LIVE} SEMI JOIN {_MASS_DELETED} USING (order_id)", "insert")}
    UNION ALL {_commit_events_sql(f"{_MASS_DELETED} ANTI JOIN {_LAST_LIVE} USING (order_id)", "insert")}"""

DELETE_EVENTS = _commit_events_sql(
    f"{live_orders_sql()} SEMI JOIN {DELETE_REQUESTS} USING (order_id)", "delete"
)

UPDATE_EVENTS = f"""
    {_commit_events_sql(f"{live_orders_sql()} SEMI JOIN {LATEST_UPDATES} USING (order_id)", "update_preimage")}
    UNION ALL {_commit_events_sql(f"{LATEST_UPDATES} SEMI JOIN {live_orders_sql()} USING (order_id)", "update_postimage")}"""

NEW_BASELINE = f"""
    SELECT {LATEST_VERSION} AS baseline_version, (SELECT count(*) FROM master_orders) AS master_rows,
           nullif({BASELINE}, -1) AS previous_version,
           (SELECT count(*) FROM order_feed WHERE _commit_version > {BASELINE}) AS closed_round_events"""

KEY_LIST_VERDICTS = f"""
    SELECT request_id, verdict, CASE WHEN verdict = 'ok' THEN array_to_string(numbers, ',') END AS order_ids,
           CASE WHEN verdict = 'ok' THEN len(numbers)::INT END AS key_count
    FROM {VALIDATED_REQUESTS}"""

DELETE_OUTCOMES = f"""
    SELECT r.order_id, CASE WHEN s.order_id IS NULL THEN 'not_found' ELSE 'deleted' END AS outcome,
           count(*) AS request_count, min(requested_at) AS first_requested_at,
           count(DISTINCT s.order_id) AS delete_events
    FROM {DELETE_REQUESTS} r LEFT JOIN {live_orders_sql()} s ON r.order_id = s.order_id
    GROUP BY ALL"""

_NOT_ABOVE_BASELINE = (
    "(_commit_version > (SELECT max(baseline_version) FROM reset_baseline)) IS NOT TRUE"
)

ROLLBACK_EVENTS = f"""
    SELECT *, {LATEST_VERSION} + 1 AS _commit_version
    FROM {diff_events_sql(live_orders_sql(), live_orders_sql(where=_NOT_ABOVE_BASELINE))}"""
