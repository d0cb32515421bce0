"""Reference SQL for the expected output of the reports."""

from ripplefeed.operators.observation import METRICS
from ripplefeed.plans.common_sql import (
    BASELINE,
    union_for_consumers,
    latest_events_sql,
    live_orders_sql,
    requested_orders_sql,
    unread_predicate,
)

JSON_OBJECT = "CASE WHEN json_valid(payload) THEN CASE json_type(payload) WHEN 'OBJECT' THEN payload::JSON END END"


def json_integer(field: str, sql_type: str = "BIGINT") -> str:
    """Return SQL that extracts an integer field from the JSON column `object`, or null for any other type."""
    return _json_field(field, "'BIGINT', 'UBIGINT'", sql_type)


def _json_field(field: str, json_types: str, sql_type: str) -> str:
    cast_expr = f"try_cast(object ->> '$.{field}' AS {sql_type})"
    return f"CASE WHEN json_type(object, '$.{field}') IN ({json_types}) THEN {cast_expr} END"


def _build_presence_query(focused_orders_sql: str) -> str:
    return f"""
        WITH wanted AS (
            SELECT order_id, bool_or(focused) AS focused
            FROM (SELECT order_id, true AS focused FROM {focused_orders_sql} UNION ALL SELECT range, false FROM range(1, 16))
            GROUP BY order_id
        ), a AS (
            SELECT order_id, min(customer) AS customer, min(region) AS region, min(amount) AS amount
            FROM target_a GROUP BY order_id
        )
        SELECT order_id, focused, ifnull(source.customer, a.customer) AS customer,
               ifnull(source.region, a.region) AS region, ifnull(source.amount, a.amount) AS amount,
               _change_type IS NOT NULL AS source_present, order_id IN (SELECT order_id FROM target_a) AS a_present,
               (SELECT count(*) FROM target_b WHERE target_b.order_id = wanted.order_id) AS b_lines
        FROM wanted LEFT JOIN {live_orders_sql()} source USING (order_id) LEFT JOIN a USING (order_id)"""


def _new_events(table: str) -> str:
    return f"(SELECT count(*) FROM {table} WHERE _commit_version > {BASELINE})"


STATE_METRICS = f"""
    SELECT (SELECT count(*) FROM {live_orders_sql()}) AS source_rows,
           (SELECT count(*) FROM target_a) AS a_rows, (SELECT count(*) FROM target_b) AS b_rows,
           (SELECT count(*) FROM ledger_a) AS a_total_events, (SELECT count(*) FROM ledger_b) AS b_total_events,
           {_new_events("ledger_a")} AS a_round_events, {_new_events("ledger_b")} AS b_round_events,
           {_new_events("order_feed")} AS source_round_events"""

_NEW_EVENT_COUNTS = union_for_consumers(f"""
    SELECT '@' AS consumer, {_new_events("order_feed")} AS source_round_events,
           {_new_events("ledger_@")} AS round_events""")

CATCH_UP_SUMMARY = f"""
    SELECT *, greatest(source_round_events - round_events, 0) AS pending_events,
           CASE WHEN source_round_events = 0 THEN 'no_changes'
                WHEN min(round_events) OVER () >= source_round_events THEN 'caught_up' ELSE 'pending' END AS summary
    FROM ({_NEW_EVENT_COUNTS})"""

RECORD_PRESENCE = _build_presence_query(
    requested_orders_sql("request_kind = 'inspect'")
)

_STATUS_LABELS = """
    CASE WHEN source_present THEN 'Present' ELSE 'Removed' END AS source_status,
    CASE WHEN NOT a_present THEN 'Absent' WHEN source_present THEN 'Present' ELSE 'Pending delete' END AS a_status,
    CASE WHEN b_lines = 0 THEN 'absent' WHEN source_present THEN 'present' ELSE 'stale' END AS b_status"""

RECORD_STATUS = f"SELECT *, {_STATUS_LABELS} FROM ({RECORD_PRESENCE})"

STATUS_COUNTS = f"""
    WITH presence AS (
        SELECT order_id IN (SELECT order_id FROM {live_orders_sql()}) AS source_present,
               order_id IN (SELECT order_id FROM target_a) AS a_present,
               (SELECT count(*) FROM target_b WHERE target_b.order_id = ids.order_id) AS b_lines
        FROM (SELECT order_id FROM order_feed UNION SELECT order_id FROM target_a
              UNION SELECT order_id FROM target_b) ids
    )
    SELECT {_STATUS_LABELS}, count(*) AS order_count, sum(b_lines)::BIGINT AS b_lines FROM presence GROUP BY ALL"""

LEDGER_ENTRIES = union_for_consumers("""
    SELECT '@' AS consumer, _commit_version AS commit_version, _change_type AS change_type, count(*) AS events,
           array_to_string(min(order_id, 10), ',') AS sample_ids
    FROM ledger_@ GROUP BY _commit_version, _change_type""")

RECENT_LEDGER_ENTRIES = f"""
    SELECT consumer,
           row_number() OVER (PARTITION BY consumer ORDER BY commit_version DESC, change_type NULLS FIRST)::INT
               AS entry_rank,
           commit_version, change_type, events, sample_ids
    FROM ({LEDGER_ENTRIES}) QUALIFY entry_rank <= 12"""

STATE_REPORT = f"""
    SELECT 'metrics' AS section_name, 'all' AS item, to_json(counts)::VARCHAR AS payload FROM ({STATE_METRICS}) counts
    UNION ALL
    SELECT 'records', order_id::VARCHAR, '{{' || concat_ws(',',
               '"order_id":' || order_id, '"customer":' || nullif(to_json(customer)::VARCHAR, 'null'),
               '"region":' || nullif(to_json(region)::VARCHAR, 'null'), '"amount":' || amount,
               '"source_present":' || source_present, '"a_present":' || a_present, '"b_lines":' || b_lines) || '}}'
    FROM ({_build_presence_query("(SELECT 42::BIGINT AS order_id)")})
    UNION ALL
    SELECT 'ledger_' || consumer, concat(commit_version, ':', change_type), '{{' || concat_ws(',',
               '"version":' || commit_version, '"change":' || nullif(to_json(change_type)::VARCHAR, 'null'),
               '"events":' || events, '"sample_ids":[' || sample_ids || ']') || '}}'
    FROM ({RECENT_LEDGER_ENTRIES})"""

DECODED_PAYLOADS = f"""
    WITH entries AS (
        SELECT entry_id, section_name, {JSON_OBJECT} AS object FROM (SELECT DISTINCT * FROM observation_log)
    ), metrics AS (
        SELECT entry_id, {", ".join(f"{json_integer(name)} AS {name}" for name in METRICS)}
        FROM entries WHERE section_name = 'metrics'
    ), records AS (
        SELECT entry_id, {json_integer("order_id")} AS order_id,
               {_json_field("customer", "'VARCHAR'", "VARCHAR")} AS customer,
               {_json_field("region", "'VARCHAR'", "VARCHAR")} AS region,
               {_json_field("amount", "'BIGINT', 'UBIGINT', 'DOUBLE'", "DECIMAL(12, 2)")} AS amount,
               {_json_field("source_present", "'BOOLEAN'", "BOOLEAN")} AS source_present,
               {_json_field("a_present", "'BOOLEAN'", "BOOLEAN")} AS a_present, {json_integer("b_lines")} AS b_lines
        FROM entries WHERE section_name = 'records'
    ), ledgers AS (
        SELECT entry_id, {json_integer("version")} AS commit_version,
               {_json_field("change", "'VARCHAR'", "VARCHAR")} AS change_type, {json_integer("events")} AS events,
               CASE WHEN json_type(object, '$.sample_ids') = 'ARRAY'
                     AND list_has_all(['BIGINT', 'UBIGINT'], json_type(object, '$.sample_ids[*]'))
                    THEN coalesce(array_to_string(object ->> '$.sample_ids[*]', ','), '') END AS sample_ids
        FROM entries WHERE section_name IN ('ledger_a', 'ledger_b')
    )
    SELECT entry_id, section_name, object IS NOT NULL AS readable, * EXCLUDE (entry_id, section_name, object)
    FROM entries LEFT JOIN metrics USING (entry_id) LEFT JOIN records USING (entry_id)
    LEFT JOIN ledgers USING (entry_id)"""

PENDING_EFFECTS = union_for_consumers(f"""
    SELECT '@' AS consumer,
           CASE WHEN order_id IN (SELECT order_id FROM target_@)
                THEN if(_change_type = 'delete', 'delete', 'update')
                ELSE if(_change_type = 'delete', 'none', 'insert') END AS effect,
           count(DISTINCT order_id) AS order_count, count(*) AS events
    FROM {latest_events_sql(where=unread_predicate("@"))} JOIN (SELECT order_id FROM order_feed WHERE {unread_predicate("@")}) USING (order_id)
    GROUP BY effect""")

EXPIRY_SCHEDULE = union_for_consumers(
    f"""
    WITH aged AS (
        SELECT DISTINCT *,
               (SELECT epoch_us(max(committed_at)) FROM source_commits) - epoch_us(_commit_timestamp) AS micros
        FROM order_feed WHERE {unread_predicate("@")}
    )
    SELECT '@' AS consumer, days_left, days_left <= 0 AS expired, count(*) AS pending_events,
           count(*) FILTER (_change_type = 'delete') AS pending_deletes, min(_commit_version) AS first_version
    FROM (SELECT *, (30 - floor(micros / 86400000000))::INT AS days_left FROM aged) GROUP BY days_left"""
)
