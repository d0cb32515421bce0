"""Reference SQL for the expected output of the run history reports."""

from ripplefeed.plans.common_sql import (
    EFFECTIVE_DELETES,
    union_for_consumers,
    position,
    unread_predicate,
    seconds_between_sql,
)

_SUCCESSFUL_RUNS = """(
    SELECT *, max(end_version) OVER (PARTITION BY consumer ORDER BY started_at, run_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS from_version
    FROM consumer_runs WHERE outcome = 'success' AND ended_at IS NOT NULL AND end_version IS NOT NULL)"""

_RUNS_WITH_EVENT_COUNTS = f"""(
    SELECT *, (SELECT count(*) FROM order_feed
               WHERE _commit_version > from_version AND _commit_version <= end_version) AS events
    FROM {_SUCCESSFUL_RUNS})"""

_BACKLOGS = union_for_consumers(f"""
    SELECT '@' AS consumer, nullif({position("@")}, -1) AS position, count(*) AS pending_events,
           {seconds_between_sql("min(_commit_timestamp)", "(SELECT max(committed_at) FROM source_commits)")} AS lag_seconds
    FROM order_feed WHERE {unread_predicate("@")}""")

CONSUMER_HEALTH = rf"""
    WITH last_runs AS (
        SELECT * FROM consumer_runs WHERE ended_at IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY consumer ORDER BY ended_at DESC, run_id DESC) = 1
    )
    SELECT b.*,
           (SELECT count(*) FROM consumer_runs r WHERE r.consumer = b.consumer AND r.ended_at IS NULL) AS active_runs,
           (SELECT max(r.ended_at) FROM {_SUCCESSFUL_RUNS} r WHERE r.consumer = b.consumer) AS last_success_at,
           outcome AS last_outcome, regexp_extract(message, '^[^\r\n]*') AS last_message,
           CASE WHEN lag_seconds >= 30 * 86400 THEN 'expired'
                WHEN run_id IS NOT NULL AND outcome IS DISTINCT FROM 'success' THEN 'failing'
                WHEN pending_events > 0 THEN 'lagging' ELSE 'caught_up' END AS verdict
    FROM ({_BACKLOGS}) b LEFT JOIN last_runs ON b.consumer = last_runs.consumer"""

OUTAGES = rf"""
    WITH failures AS (
        SELECT *, (SELECT count(*) FROM {_SUCCESSFUL_RUNS} good WHERE good.consumer = run.consumer
                   AND (good.started_at, good.run_id) < (run.started_at, run.run_id)) AS good_runs_before
        FROM consumer_runs run WHERE ended_at IS NOT NULL AND outcome IS DISTINCT FROM 'success'
    ), outages AS (
        SELECT consumer, run_id AS first_run_id, started_at,
               (SELECT first(good.ended_at ORDER BY good.started_at, good.run_id) FROM {_SUCCESSFUL_RUNS} good
                WHERE good.consumer = run.consumer
                AND (good.started_at, good.run_id) > (run.started_at, run.run_id)) AS recovered_at,
               count(*) OVER (PARTITION BY consumer, good_runs_before) AS failed_runs,
               regexp_extract(message, '^[^\r\n]*') AS first_cause
        FROM failures run
        QUALIFY row_number() OVER (PARTITION BY consumer, good_runs_before ORDER BY started_at, run_id) = 1
    )
    SELECT outages.*, count(order_id) AS held_up_events, count(*) FILTER (_change_type = 'delete') AS held_up_deletes
    FROM outages LEFT JOIN order_feed
        ON started_at <= _commit_timestamp AND _commit_timestamp < coalesce(recovered_at, 'infinity')
    GROUP BY ALL"""

DELETE_DELAYS = f"""
    WITH arrivals AS (
        SELECT consumer, order_id, _commit_version AS delete_version, _commit_timestamp,
               (SELECT min(ended_at) FROM {_SUCCESSFUL_RUNS} run
                WHERE run.consumer = starts.consumer AND end_version >= _commit_version) AS applied_at
        FROM {EFFECTIVE_DELETES}
        JOIN (SELECT consumer, min(end_version) AS snapshot_version FROM {_SUCCESSFUL_RUNS} GROUP BY ALL) starts
            ON _commit_version > snapshot_version
    )
    SELECT * EXCLUDE (_commit_timestamp), {seconds_between_sql("_commit_timestamp", "applied_at")} AS delay_seconds
    FROM arrivals"""

DAILY_RUN_SUMMARY = f"""
    SELECT run.consumer, run.started_at::DATE AS run_date, count(*) AS runs,
           count(*) FILTER (run.ended_at IS NULL) AS active_runs, count(good.run_id) AS good_runs,
           count(from_version) FILTER (events = 0) AS idle_runs, coalesce(sum(events), 0)::BIGINT AS events_read,
           max(good.end_version) AS end_version
    FROM consumer_runs run LEFT JOIN {_RUNS_WITH_EVENT_COUNTS} good ON run.run_id = good.run_id GROUP BY ALL"""

BLOCKED_DELETES = """
    SELECT request_id, count(*) AS active_runs, min(run_id) AS first_run_id,
           CASE WHEN bool_and(ended_at IS NOT NULL) THEN max(ended_at) END AS blocked_until
    FROM (SELECT DISTINCT * FROM key_requests WHERE request_kind = 'delete')
    JOIN consumer_runs ON started_at <= requested_at AND requested_at < coalesce(ended_at, 'infinity')
    GROUP BY request_id"""

DURATION_MODEL = f"""
    WITH fitted AS (
        SELECT consumer, count(*) AS runs,
               CASE WHEN count(DISTINCT events) > 1 THEN regr_intercept(seconds, events) END AS startup_seconds,
               CASE WHEN count(DISTINCT events) > 1 THEN regr_slope(seconds, events) END AS seconds_per_event
        FROM (SELECT *, (epoch_us(ended_at) - epoch_us(started_at)) / 1000000 AS seconds FROM {_RUNS_WITH_EVENT_COUNTS})
        WHERE from_version IS NOT NULL GROUP BY consumer
    ), backlogs AS (
        SELECT consumer, (SELECT count(*) FROM order_feed WHERE _commit_version > reached) AS backlog_events
        FROM (SELECT consumer, max(end_version) AS reached FROM {_SUCCESSFUL_RUNS} GROUP BY consumer)
    )
    SELECT *, startup_seconds + seconds_per_event * backlog_events AS backlog_seconds
    FROM fitted JOIN backlogs USING (consumer)"""
