"""Reference SQL for the expected final output of the streaming jobs."""

from ripplefeed.plans.common_sql import (
    NOT_PREIMAGE,
    HALF_AMOUNT,
    TAXED_AMOUNT,
    live_orders_sql,
)

_KNOWN_TYPE = (
    "_change_type IN ('insert', 'update_preimage', 'update_postimage', 'delete')"
)

ENRICHED_CHANGES = (
    f"SELECT *, {TAXED_AMOUNT} AS amount_with_tax FROM ledger_a WHERE {NOT_PREIMAGE}"
)

LINE_CHANGES = f"""
    SELECT order_id, unnest([1, 2]) AS line_number, customer, region, {HALF_AMOUNT} AS line_amount,
           _change_type, _commit_version, _commit_timestamp
    FROM ledger_b WHERE {NOT_PREIMAGE}"""

VALIDATION_COUNTS = f"""
    SELECT _commit_version AS commit_version,
           CASE WHEN ({_KNOWN_TYPE}) IS NOT TRUE THEN 'bad_type'
                WHEN _change_type IN ('insert', 'update_postimage')
                 AND abs(round(amount::DECIMAL(20, 2) * 1.10, 2)) >= 10000000000 THEN 'tax_overflow'
                ELSE 'accepted' END AS verdict,
           count(DISTINCT event) AS events, count(*) - count(DISTINCT event) AS dropped_repeats
    FROM order_feed event GROUP BY ALL"""

REGION_TOTALS = f"""
    SELECT region, count(*) AS live_orders, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_amount
    FROM {live_orders_sql()} GROUP BY region"""

CUSTOMER_EXTREMES = f"""
    SELECT customer, count(*) AS live_orders, count(DISTINCT region) AS region_count, max(amount) AS max_amount,
           first(order_id ORDER BY amount DESC, order_id) FILTER (amount IS NOT NULL) AS top_order_id,
           max(order_date) AS last_order_date
    FROM {live_orders_sql()} GROUP BY customer"""

# Round the line amount in integer cents, since decimal division returns a floating-point value in this dialect.
VARIABLE_LINES = f"""
    WITH sized AS (
        SELECT *, (amount::DECIMAL(20, 2) * 100)::BIGINT AS cents,
               least(greatest(ceil(amount / 100), 1), 12)::INT AS line_count
        FROM {live_orders_sql()}
    )
    SELECT order_id, unnest(generate_series(1, line_count))::INT AS line_number, customer, region,
           (sign(cents) * ((2 * abs(cents) + line_count) // (2 * line_count)) * 0.01)::DECIMAL(12, 2) AS line_amount,
           line_count
    FROM sized"""

UPDATE_DIFFERENCES = """
    WITH cells AS (
        SELECT DISTINCT order_id, _commit_version AS commit_version, _change_type,
               unnest(['customer', 'region', 'amount', 'order_date']) AS column_name,
               unnest([customer, region, amount::VARCHAR, order_date::VARCHAR]) AS value
        FROM order_feed
    )
    SELECT order_id, commit_version, column_name, o.value AS old_value, n.value AS new_value
    FROM cells o JOIN cells n USING (order_id, commit_version, column_name)
    WHERE o._change_type = 'update_preimage' AND n._change_type = 'update_postimage'
      AND o.value IS DISTINCT FROM n.value"""

DAILY_CHANGE_VOLUME = f"""
    SELECT _commit_timestamp::DATE AS commit_date, region, count(*) FILTER (_change_type = 'insert') AS inserts,
           count(*) FILTER (_change_type = 'update_postimage') AS updates,
           count(*) FILTER (_change_type = 'delete') AS deletes,
           coalesce(sum(if(_change_type IN ('delete', 'update_preimage'), -amount, amount)), 0)::DECIMAL(22, 2)
               AS net_amount
    FROM (SELECT DISTINCT * FROM order_feed WHERE {_KNOWN_TYPE}) GROUP BY ALL"""

LAST_ORDER_PER_CUSTOMER_AND_REGION = """
    SELECT customer, region, order_id, amount, order_date FROM order_updates
    QUALIFY row_number() OVER (PARTITION BY customer, region ORDER BY submitted_at DESC NULLS LAST, update_id DESC) = 1
        AND (amount <= 0) IS NOT TRUE"""
