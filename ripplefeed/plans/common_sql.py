"""SQL fragments shared by the plan queries. Versions start at 0, so -1 is the sentinel for "no version"."""

ORDER_COLUMNS = "order_id, customer, region, amount, order_date"
VALUES = "(customer, region, amount, order_date)"

NOT_PREIMAGE = "_change_type <> 'update_preimage'"
LATEST_EVENT_FIRST = "_commit_version DESC, _change_type = 'delete', _change_type DESC"

BASELINE = "(SELECT coalesce(max(baseline_version), -1) FROM reset_baseline)"
LATEST_VERSION = """greatest(
    (SELECT max(_commit_version) FROM order_feed), (SELECT max(commit_version) FROM source_commits), 0)"""

TAXED_AMOUNT = "try_cast(round(amount::DECIMAL(20, 2) * 1.10, 2) AS DECIMAL(12, 2))"
# Multiply by 0.5 because dividing by 2 returns a floating-point value in this dialect.
HALF_AMOUNT = "round(amount * 0.5, 2)::DECIMAL(12, 2)"

VALIDATED_REQUESTS = r"""(
    WITH tokens AS (
        SELECT *, unnest(string_split(coalesce(id_list, ''), ',')) AS token FROM (SELECT DISTINCT * FROM key_requests)
    ), numbers AS (
        SELECT *, regexp_full_match(token, '[ \t\n\v\f\r]*[0-9]+[ \t\n\v\f\r]*') AS well_formed,
               try_cast(regexp_extract(token, '0*([0-9]+)', 1) AS BIGINT) AS number
        FROM tokens
    )
    SELECT request_id, requested_at, request_kind, list_sort(list(DISTINCT number)) AS numbers,
           CASE WHEN id_list IS NULL THEN 'missing'
                WHEN count(*) > 100 OR NOT bool_and(well_formed) THEN 'malformed'
                WHEN bool_or(number IS NULL OR number NOT BETWEEN 1 AND 1000000000000) THEN 'out_of_range'
                ELSE 'ok' END AS verdict
    FROM numbers GROUP BY request_id, requested_at, request_kind, id_list)"""

LATEST_UPDATES = f"""(
    SELECT {ORDER_COLUMNS} FROM order_updates WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY submitted_at DESC NULLS LAST, update_id DESC) = 1)"""


def latest_events_sql(
    events: str = "order_feed", where: str = "true", per: str = "order_id"
) -> str:
    """Return a subquery for the latest event in each `per` group, excluding preimages."""
    return f"""(
        SELECT * FROM {events} WHERE {NOT_PREIMAGE} AND {where}
        QUALIFY row_number() OVER (PARTITION BY {per} ORDER BY {LATEST_EVENT_FIRST}) = 1)"""


def live_orders_sql(events: str = "order_feed", where: str = "true") -> str:
    """Return a subquery for the latest event of each live order."""
    return f"(SELECT * FROM {latest_events_sql(events, where)} WHERE _change_type <> 'delete')"


def enriched(orders: str) -> str:
    """Return a subquery that derives one target A row for each row in `orders`."""
    return f"(SELECT {ORDER_COLUMNS}, {TAXED_AMOUNT} AS amount_with_tax FROM {orders})"


def lines(orders: str) -> str:
    """Return a subquery that derives two target B rows for each row in `orders`."""
    return f"""(
        SELECT order_id, unnest([1, 2]) AS line_number, customer, region, {HALF_AMOUNT} AS line_amount FROM {orders})"""


def diff_events_sql(old_orders: str, new_orders: str) -> str:
    """Return a subquery for the change events between two snapshots of the orders table."""
    return f"""(
        WITH old AS (SELECT {ORDER_COLUMNS} FROM {old_orders}), new AS (SELECT {ORDER_COLUMNS} FROM {new_orders})
        SELECT *, if(order_id IN (SELECT order_id FROM new), 'update_preimage', 'delete') AS _change_type
        FROM (SELECT * FROM old EXCEPT SELECT * FROM new)
        UNION ALL
        SELECT *, if(order_id IN (SELECT order_id FROM old), 'update_postimage', 'insert')
        FROM (SELECT * FROM new EXCEPT SELECT * FROM old))"""


def position(consumer: str) -> str:
    """Return a scalar subquery for the highest version in the consumer's stored ledger."""
    return f"(SELECT coalesce(max(_commit_version), -1) FROM ledger_{consumer})"


def unread_predicate(consumer: str) -> str:
    """Return a predicate matching events after the highest version in the consumer's stored ledger."""
    return f"_commit_version > {position(consumer)}"


def requested_orders_sql(where: str = "true") -> str:
    """Return a subquery that explodes each valid request into one row per order ID."""
    return f"""(
        SELECT request_id, requested_at, unnest(numbers) AS order_id
        FROM {VALIDATED_REQUESTS} WHERE verdict = 'ok' AND {where})"""


def seconds_between_sql(start: str, end: str) -> str:
    """Return an expression for the seconds between two timestamps, rounded down."""
    return f"floor((epoch_us({end}) - epoch_us({start})) / 1000000)::BIGINT"


def union_for_consumers(query: str) -> str:
    """Substitute each consumer's name for `@` in `query` and combine the queries with UNION ALL."""
    return " UNION ALL ".join(f"({query.replace('@', consumer)})" for consumer in "ab")


LATEST_EVENTS_PER_COMMIT = latest_events_sql(per="order_id, _commit_version")
EFFECTIVE_DELETES = (
    f"(SELECT * FROM {LATEST_EVENTS_PER_COMMIT} WHERE _change_type = 'delete')"
)
DELETE_REQUESTS = requested_orders_sql("request_kind = 'delete'")
MISSING_MASTER_ORDERS = (
    f"(SELECT * FROM master_orders ANTI JOIN {live_orders_sql()} USING (order_id))"
)
