"""SQL equivalents of the propagation jobs."""

from ripplefeed.plans.common_sql import (
    LATEST_UPDATES,
    DELETE_REQUESTS,
    MISSING_MASTER_ORDERS,
    enriched,
    live_orders_sql,
    position,
)
from ripplefeed.plans.consumers_sql import merged_target_sql

UPSERTED_TARGET = f"""
    SELECT *, CASE WHEN order_id IN (SELECT order_id FROM {live_orders_sql()}) THEN 'updated' ELSE 'inserted' END AS effect
    FROM {enriched(LATEST_UPDATES)}
    UNION ALL SELECT *, 'untouched' FROM {enriched(live_orders_sql())} ANTI JOIN {LATEST_UPDATES} USING (order_id)"""

DELETE_TRACE = f"""
    WITH named AS (
        SELECT DISTINCT order_id, (order_id IN (SELECT order_id FROM {live_orders_sql()}))::BIGINT AS hit FROM {DELETE_REQUESTS}
    )
    SELECT unnest(['deleted', 'a_run', 'b_run']) AS stage, order_id, hit = 1 AS was_live,
           hit * unnest([1, 0, 0]) AS a_rows, hit * unnest([2, 2, 0]) AS b_lines,
           hit * unnest([0, 1, 1]) AS a_new_events, hit * unnest([0, 0, 1]) AS b_new_events
    FROM named"""

ORDERS_AFTER_RESET = f"""
    WITH feed AS (
        SELECT * FROM order_feed
        UNION ALL BY NAME
        SELECT *, 'insert' AS _change_type,
               greatest((SELECT max(_commit_version) FROM order_feed), {position("a")}, {position("b")}) + 1
                   AS _commit_version
        FROM {MISSING_MASTER_ORDERS}
    )
    SELECT order_id, order_id IN (SELECT order_id FROM {MISSING_MASTER_ORDERS}) AS restored,
           s.order_id IS NOT NULL AS source_present, coalesce(a.n, 0) AS a_rows, coalesce(b.n, 0) AS b_lines
    FROM {live_orders_sql("feed")} s
    FULL JOIN (SELECT order_id, count(*) AS n FROM {merged_target_sql("a", "feed")} GROUP BY ALL) a USING (order_id)
    FULL JOIN (SELECT order_id, count(*) AS n FROM {merged_target_sql("b", "feed")} GROUP BY ALL) b USING (order_id)"""

DELETE_CHECK_COUNTS = f"""
    WITH start AS (
        SELECT count(*) AS n, count(*) FILTER (order_id = 42) AS gone,
               (SELECT count(*) FROM master_orders WHERE order_id = 42) AS back
        FROM (SELECT order_id FROM {live_orders_sql()} UNION SELECT order_id FROM master_orders)
    )
    SELECT unnest(['baseline', 'deleted', 'a_run', 'b_run', 'noop', 'reset']) AS stage,
           n - unnest([0, gone, gone, gone, gone, gone - back]) AS source_rows,
           n - unnest([0, 0, gone, gone, gone, gone - back]) AS a_rows,
           2 * (n - unnest([0, 0, 0, gone, gone, gone - back])) AS b_rows,
           n + unnest([0, 0, gone, gone, gone, gone + back]) AS a_total_events,
           n + unnest([0, 0, 0, gone, gone, gone + back]) AS b_total_events,
           unnest([0, 0, gone, gone, gone, 0]) AS a_round_events,
           unnest([0, 0, 0, gone, gone, 0]) AS b_round_events,
           unnest([0, gone, gone, gone, gone, 0]) AS source_round_events
    FROM start"""
