"""SQL equivalents of the data quality checks and repair jobs."""

from ripplefeed.operators.observation import METRICS
from ripplefeed.plans.common_sql import (
    NOT_PREIMAGE,
    LATEST_EVENTS_PER_COMMIT,
    TAXED_AMOUNT,
    VALUES,
    enriched,
    union_for_consumers,
    latest_events_sql,
    lines,
    live_orders_sql,
    position,
    unread_predicate,
)
from ripplefeed.plans.reports_sql import JSON_OBJECT, json_integer


def _build_fixes_query(expected_sql: str, target_table: str, join_keys: str) -> str:
    return f"""
        WITH expected AS {expected_sql},
        stored AS (SELECT {join_keys}, count(*) AS stored_rows FROM {target_table} GROUP BY ALL),
        sound AS (
            SELECT {join_keys} FROM (SELECT * FROM expected INTERSECT SELECT * FROM {target_table}) JOIN stored USING ({join_keys})
            WHERE stored_rows = 1
        )
        SELECT {join_keys}, expected.* EXCLUDE ({join_keys}),
               CASE WHEN stored_rows IS NULL THEN 'insert' WHEN expected.order_id IS NULL THEN 'delete'
                    ELSE 'replace' END AS fix,
               coalesce(stored_rows, 0) AS stored_rows
        FROM expected FULL JOIN stored USING ({join_keys}) ANTI JOIN sound USING ({join_keys})"""


COUNT_CHECKS = union_for_consumers(
    f"""
    SELECT *, expected = actual AS ok FROM (
        SELECT '@' AS consumer, check_name, if('@' = 'a', 1, 2) * n AS expected,
               (SELECT count(*) FROM target_@) AS actual
        FROM (SELECT 'caught_up' AS check_name, count(*) AS n FROM {live_orders_sql()}
              UNION ALL SELECT 'at_position', count(*) FROM {live_orders_sql(where=f"NOT {unread_predicate('@')}")}))"""
)

LINEAGE_FINDINGS = union_for_consumers(f"""
    SELECT '@' AS consumer, order_id, if(n IS NULL, 'missing', 'orphan') AS finding, coalesce(n, 0) AS target_rows,
           order_id IN (SELECT order_id FROM order_feed WHERE {NOT_PREIMAGE} AND {unread_predicate("@")}) AS has_pending
    FROM {live_orders_sql()} s FULL JOIN (SELECT order_id, count(*) AS n FROM target_@ GROUP BY ALL) t USING (order_id)
    WHERE s.order_id IS NULL OR t.order_id IS NULL""")

DUPLICATE_KEYS = """
    SELECT 'a' AS consumer, order_id, 0 AS line_number, count(*) AS row_count, count(DISTINCT t) AS variants
    FROM target_a t GROUP BY order_id HAVING count(*) > 1
    UNION ALL
    SELECT 'b', order_id, line_number, count(*), count(DISTINCT t)
    FROM target_b t GROUP BY order_id, line_number HAVING count(*) > 1"""

ORDERS_WITH_INVALID_LINES = """
    SELECT order_id, count(*) FILTER (line_number = 1) AS first_lines,
           count(*) FILTER (line_number = 2) AS second_lines,
           count(*) FILTER (line_number NOT IN (1, 2)) AS other_lines,
           count(DISTINCT (customer, region, line_amount)) AS variants
    FROM target_b GROUP BY order_id HAVING [first_lines, second_lines, other_lines, variants] <> [1, 1, 0, 1]"""

STAGE_VERDICTS = f"""
    WITH chosen AS (
        SELECT check_id, stage, {JSON_OBJECT} AS object FROM observation_log WHERE section_name = 'metrics'
        QUALIFY row_number() OVER (PARTITION BY check_id, stage ORDER BY entry_id DESC) = 1
    ), numbers AS (
        SELECT check_id, stage, {", ".join(f"{json_integer(name, 'HUGEINT')} AS {name}" for name in METRICS)}
        FROM chosen
    ), stages AS (
        SELECT check_id, unnest(['baseline', 'deleted', 'a_run', 'b_run', 'noop', 'reset']) AS stage
        FROM (SELECT DISTINCT check_id FROM observation_log)
    ), compared AS (
        SELECT stages.*, m.source_round_events, m.source_rows - base.source_rows AS source_change,
               m.a_rows - base.source_rows AS a_change, m.b_rows - 2 * base.source_rows AS b_change,
               m.a_total_events - if(stages.stage = 'noop', b_run.a_total_events, base.a_total_events) AS a_growth,
               m.b_total_events - if(stages.stage = 'noop', b_run.b_total_events, base.b_total_events) AS b_growth
        FROM stages
        LEFT JOIN numbers m ON m.check_id = stages.check_id AND m.stage = stages.stage
        LEFT JOIN numbers base ON base.check_id = stages.check_id AND base.stage = 'baseline'
        LEFT JOIN numbers b_run ON b_run.check_id = stages.check_id AND b_run.stage = 'b_run'
    ), errors AS (
        SELECT check_id, stage, CASE stage
            WHEN 'baseline' THEN abs(a_change) + abs(b_change)
            WHEN 'deleted' THEN abs(source_change + 1) + abs(a_change) + abs(b_change) + abs(source_round_events - 1)
            WHEN 'a_run' THEN abs(a_change + 1) + abs(b_change) + abs(a_growth - 1) + abs(b_growth)
            WHEN 'b_run' THEN abs(b_change + 2) + abs(b_growth - 1)
            WHEN 'noop' THEN abs(a_growth) + abs(b_growth)
            ELSE abs(source_change) + abs(a_change) + abs(b_change) + abs(a_growth - 2) + abs(b_growth - 2)
        END AS error FROM compared
    )
    SELECT check_id, stage, CASE WHEN error = 0 THEN 'pass' WHEN error > 0 THEN 'fail' ELSE 'unknown' END AS verdict
    FROM errors"""

SEQUENCE_VIOLATIONS = f"""
    WITH events AS (
        SELECT e.order_id, e._commit_version AS commit_version, e._change_type AS change_type,
               coalesce(prior._change_type <> 'delete', false) AS was_live,
               e.all_values IS DISTINCT FROM prior.all_values AS differs
        FROM (SELECT *, {VALUES} AS all_values FROM order_feed WHERE _change_type IS NOT NULL) e
        ASOF LEFT JOIN (SELECT *, {VALUES} AS all_values FROM {LATEST_EVENTS_PER_COMMIT}) prior
            ON e.order_id = prior.order_id AND e._commit_version > prior._commit_version
    ), faults AS (
        SELECT order_id, commit_version, unnest([
            CASE WHEN bool_or(change_type = 'update_preimage') <> bool_or(change_type = 'update_postimage')
                 THEN 'unpaired_image' END,
            CASE WHEN bool_or(was_live AND change_type = 'insert') AND NOT bool_or(change_type = 'delete')
                 THEN 'insert_of_live' END,
            CASE WHEN bool_or(NOT was_live AND change_type IN ('delete', 'update_postimage'))
                 THEN 'change_of_absent' END,
            CASE WHEN bool_or(was_live AND differs AND change_type IN ('delete', 'update_preimage'))
                 THEN 'old_values_differ' END]) AS fault
        FROM events GROUP BY order_id, commit_version
    )
    SELECT * FROM faults WHERE fault IS NOT NULL"""

LEDGER_COMPLETENESS = union_for_consumers(f"""
    WITH events AS (
        SELECT _commit_version AS commit_version, sum(in_feed) AS in_feed, sum(1 - in_feed) AS in_ledger
        FROM (SELECT *, 1 AS in_feed FROM order_feed UNION ALL SELECT *, 0 FROM ledger_@)
        WHERE _commit_version > (SELECT min(_commit_version) FROM ledger_@) AND NOT {unread_predicate("@")}
        GROUP BY order_id, _commit_version, _change_type
    )
    SELECT '@' AS consumer, commit_version, count(*) FILTER (in_feed > 0) AS feed_events,
           count(*) FILTER (in_ledger = 0) AS missing_events, count(*) FILTER (in_feed = 0) AS unexpected_events,
           (sum(in_ledger) - count(*) FILTER (in_ledger > 0))::BIGINT AS repeated_rows,
           bool_and(in_feed > 0 AND in_ledger = 1) AS ok
    FROM events GROUP BY commit_version""")

_READ_BY_BOTH = f"_commit_version <= least(nullif({position('a')}, -1), nullif({position('b')}, -1))"

LEDGER_MISMATCHES = f"""
    WITH a AS (SELECT *, {VALUES} AS all_values FROM {latest_events_sql("ledger_a", _READ_BY_BOTH)}),
    b AS (SELECT *, {VALUES} AS all_values FROM {latest_events_sql("ledger_b", _READ_BY_BOTH)}),
    pairs AS (
        SELECT order_id, a._commit_version AS a_version, b._commit_version AS b_version,
               coalesce(a._change_type <> 'delete', false) AS in_a, coalesce(b._change_type <> 'delete', false) AS in_b,
               a.all_values IS DISTINCT FROM b.all_values AS differs
        FROM a FULL JOIN b USING (order_id)
    )
    SELECT order_id, CASE WHEN NOT in_b THEN 'only_a' WHEN NOT in_a THEN 'only_b' ELSE 'values_differ' END AS finding,
           a_version, b_version
    FROM pairs WHERE in_a <> in_b OR (in_a AND differs)"""

TARGET_A_FIXES = _build_fixes_query(
    enriched(live_orders_sql(where=f"NOT {unread_predicate('a')}")),
    "target_a",
    "order_id",
)

TARGET_B_FIXES = _build_fixes_query(
    lines(live_orders_sql(where=f"NOT {unread_predicate('b')}")),
    "target_b",
    "order_id, line_number",
)

MISSING_EVENTS = union_for_consumers("""
    SELECT DISTINCT '@' AS consumer, f.*
    FROM order_feed f ANTI JOIN ledger_@ l ON f.order_id = l.order_id AND f._commit_version = l._commit_version
                                          AND f._change_type IS NOT DISTINCT FROM l._change_type
    WHERE f._commit_version > (SELECT min(_commit_version) FROM ledger_@)
      AND f._commit_version <= (SELECT max(_commit_version) FROM ledger_@)""")

TAX_MISMATCHES = f"""
    SELECT order_id, amount, amount_with_tax, {TAXED_AMOUNT} AS expected FROM target_a
    WHERE amount_with_tax IS DISTINCT FROM expected"""
