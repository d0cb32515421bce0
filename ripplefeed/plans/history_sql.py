"""SQL equivalents of the source history views."""

from ripplefeed.plans.common_sql import (
    BASELINE,
    NOT_PREIMAGE,
    ORDER_COLUMNS,
    EFFECTIVE_DELETES,
    LATEST_EVENTS_PER_COMMIT,
    VALUES,
    LATEST_EVENT_FIRST,
    latest_events_sql,
    live_orders_sql,
    requested_orders_sql,
    seconds_between_sql,
)

_UP_TO_BASELINE = f"_commit_version <= {BASELINE}"

COMMIT_HISTORY = """
    SELECT coalesce(commit_version, _commit_version) AS commit_version, committed_at, commit_kind,
           count(DISTINCT order_id) FILTER (_change_type = 'insert') AS inserted,
           count(DISTINCT order_id) FILTER (_change_type = 'update_postimage') AS updated,
           count(DISTINCT order_id) FILTER (_change_type = 'delete') AS deleted
    FROM source_commits
    FULL JOIN (SELECT * FROM order_feed WHERE _change_type IN ('insert', 'update_postimage', 'delete'))
        ON commit_version = _commit_version
    GROUP BY ALL"""

CHANGES_SINCE_BASELINE = f"SELECT * FROM order_feed WHERE NOT {_UP_TO_BASELINE}"

SOURCE_AT_BASELINE = f"SELECT {ORDER_COLUMNS}, _commit_version AS last_version FROM {live_orders_sql(where=_UP_TO_BASELINE)}"

COMPACTED_LEDGER = f"""
    SELECT 'base' AS segment, * FROM {latest_events_sql("ledger_a", _UP_TO_BASELINE)}
    UNION ALL SELECT 'tail', * FROM ledger_a WHERE NOT {_UP_TO_BASELINE}"""

NET_CHANGES = f"""
    SELECT order_id,
           CASE WHEN o.order_id IS NULL THEN 'insert' WHEN n.order_id IS NULL THEN 'delete' ELSE 'update' END
               AS net_change,
           o.customer AS old_customer, o.region AS old_region, o.amount AS old_amount, o.order_date AS old_order_date,
           n.customer AS new_customer, n.region AS new_region, n.amount AS new_amount, n.order_date AS new_order_date
    FROM (SELECT {ORDER_COLUMNS} FROM {live_orders_sql(where=_UP_TO_BASELINE)}) o
    FULL JOIN (SELECT {ORDER_COLUMNS} FROM {live_orders_sql()}) n USING (order_id)
    WHERE o IS DISTINCT FROM n"""

VALIDITY_INTERVALS = f"""
    SELECT order_id, _commit_version AS from_version, lead(_commit_version) OVER history AS to_version,
           lead(_change_type = 'delete', 1, false) OVER history AS ended_by_delete, customer, region, amount, order_date
    FROM {LATEST_EVENTS_PER_COMMIT} WINDOW history AS (PARTITION BY order_id ORDER BY _commit_version)
    QUALIFY _change_type <> 'delete'"""

ORDERS_AT_REQUEST_TIME = f"""
    SELECT request_id, r.order_id,
           CASE WHEN _change_type IS NULL THEN 'unknown' WHEN _change_type = 'delete' THEN 'deleted' ELSE 'live' END
               AS order_state,
           _commit_version AS commit_version, CASE WHEN _change_type <> 'delete' THEN customer END AS customer,
           CASE WHEN _change_type <> 'delete' THEN amount END AS amount
    FROM {requested_orders_sql()} r
    LEFT JOIN order_feed f ON r.order_id = f.order_id AND _commit_timestamp <= requested_at AND {NOT_PREIMAGE}
    QUALIFY row_number() OVER (PARTITION BY request_id, r.order_id ORDER BY {LATEST_EVENT_FIRST}) = 1"""

REMOVAL_GAPS = f"""
    WITH steps AS (SELECT *, {VALUES} AS all_values FROM {LATEST_EVENTS_PER_COMMIT})
    SELECT d.order_id, d._commit_version AS delete_version, r._commit_version AS restore_version,
           {seconds_between_sql("d._commit_timestamp", "r._commit_timestamp")} AS gap_seconds,
           CASE WHEN r.order_id IS NOT NULL THEN d.all_values IS NOT DISTINCT FROM r.all_values END AS same_values
    FROM (SELECT * FROM steps WHERE _change_type = 'delete') d
    ASOF LEFT JOIN (SELECT * FROM steps WHERE _change_type <> 'delete') r
        ON d.order_id = r.order_id AND d._commit_version < r._commit_version"""

SIZE_BY_COMMIT = f"""
    WITH intervals AS ({VALIDITY_INTERVALS}),
    sizes AS (
        SELECT commit_version,
               (SELECT count(*) FROM intervals WHERE ended_by_delete AND to_version = commit_version) AS removed,
               (SELECT count(*) FROM intervals WHERE from_version <= commit_version)
                   - (SELECT count(*) FROM intervals WHERE to_version <= commit_version) AS live_orders
        FROM (SELECT commit_version FROM source_commits UNION SELECT _commit_version FROM order_feed)
    )
    SELECT commit_version, live_orders - lag(live_orders, 1, 0) OVER (ORDER BY commit_version) + removed AS added,
           removed, live_orders
    FROM sizes"""

_ALL_ROWS = " UNION ALL ".join(
    f"SELECT order_id, '{table}' AS table_name FROM {table}"
    for table in ("order_feed", "ledger_a", "ledger_b", "target_a", "target_b")
)

RESIDUAL_ROWS_BY_CUSTOMER = f"""
    SELECT customer, table_name, count(DISTINCT order_id) AS order_count, count(*) AS row_count
    FROM {latest_events_sql()} JOIN ({_ALL_ROWS}) USING (order_id) WHERE _change_type = 'delete' GROUP BY ALL"""

DELETE_COMMITS = f"""
    SELECT _commit_version AS commit_version, count(*) AS removed_orders,
           coalesce(sum(amount), 0)::DECIMAL(22, 2) AS removed_amount,
           count(*) / median(count(*)) OVER () AS times_median, count(*) > 5 * median(count(*)) OVER () AS unusual
    FROM {EFFECTIVE_DELETES} GROUP BY _commit_version"""

REDACTED_LEDGER = f"""
    WITH deleted AS (SELECT order_id FROM {latest_events_sql("ledger_a")} WHERE _change_type = 'delete')
    SELECT * FROM ledger_a ANTI JOIN deleted USING (order_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE {VALUES} FROM ledger_a SEMI JOIN deleted USING (order_id)"""
