"""Metrics derived from the consumer run log and the change feed."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripplefeed.functions.events import (
    is_after_version,
    is_after_any_version,
    is_delete,
)
from ripplefeed.functions.times import (
    SECONDS_PER_DAY,
    epoch_micros,
    seconds_between,
    timestamp_ntz_literal,
    whole_seconds_between,
)
from ripplefeed.operators.combine import explode_cases, union_all
from ripplefeed.operators.fold import get_effective_deletes
from ripplefeed.operators.history import count_events_by_version
from ripplefeed.operators.interval_join import (
    aggregate_covering_intervals,
    join_intervals,
)
from ripplefeed.operators.timeline import Timeline
from ripplefeed.schemas import BIGINT, COMMIT_TIME, VERSION
from ripplefeed.workspace import materialize

SUCCESS = "success"


def is_successful_run() -> Column:
    """Return whether the run succeeded and recorded its end time and end version."""
    return (
        F.col("outcome").eqNullSafe(SUCCESS)
        & F.col("ended_at").isNotNull()
        & F.col("end_version").isNotNull()
    )


def summarize_daily_runs(runs: DataFrame, feed: DataFrame) -> DataFrame:
    """Aggregate run counts, events read and the highest version reached per consumer and day."""
    is_idle = F.col("incremental") & (F.col("events") == 0)
    return (
        _count_events(_with_version_ranges(runs), feed)
        .groupBy("consumer", F.col("started_at").cast("date").alias("run_date"))
        .agg(
            F.count("*").alias("runs"),
            F.count_if(F.col("ended_at").isNull()).alias("active_runs"),
            F.count("reached").alias("good_runs"),
            F.count_if(is_idle).alias("idle_runs"),
            F.sum("events").alias("events_read"),
            F.max("reached").alias("end_version"),
        )
    )


def compute_consumer_health(
    runs: DataFrame,
    feed: DataFrame,
    positions: Mapping[str, int | None],
    now: datetime | None,
    retention_days: int,
) -> DataFrame:
    """Return each consumer's backlog, run status and health verdict.

    The verdict is the first that applies: 'expired' if an unread event is past retention, 'failing' if the most
    recently finished run did not succeed, 'lagging' if any event is unread, otherwise 'caught_up'.
    """
    backlogs = {
        name: {
            "position": F.lit(position).cast(BIGINT),
            "pending_events": F.count_if(is_after_version(position)),
            "lag_seconds": whole_seconds_between(
                F.min(F.when(is_after_version(position), F.col(COMMIT_TIME))),
                timestamp_ntz_literal(now),
            ),
        }
        for name, position in positions.items()
    }
    is_finished = F.col("ended_at").isNotNull()
    run_states = runs.groupBy("consumer").agg(
        F.count_if(~is_finished).alias("active_runs"),
        F.max(F.when(is_successful_run(), F.col("ended_at"))).alias("last_success_at"),
        F.max(
            F.when(
                is_finished,
                F.struct(
                    "ended_at", "run_id", "outcome", _error_summary().alias("message")
                ),
            )
        ).alias("last_run"),
    )
    last_run = F.col("last_run")
    health_status = (
        F.when(F.col("lag_seconds") >= retention_days * SECONDS_PER_DAY, "expired")
        .when(
            last_run.isNotNull() & ~last_run["outcome"].eqNullSafe(SUCCESS), "failing"
        )
        .when(F.col("pending_events") > 0, "lagging")
        .otherwise("caught_up")
    )
    return (
        feed.filter(is_after_any_version(positions.values()))
        .agg(explode_cases("consumer", backlogs))
        .join(run_states, "consumer", "left")
        .withColumns(
            {
                "last_outcome": last_run["outcome"],
                "last_message": last_run["message"],
                "verdict": health_status,
            }
        )
        .fillna({"active_runs": 0})
        .drop("last_run")
    )


def find_outages(runs: DataFrame, feed: DataFrame) -> DataFrame:
    """Group each consumer's consecutive failed runs into outages and count the events committed during each.

    An outage lasts from the start of its first run to the end of the next successful run, or is still ongoing.
    """
    finished_runs = runs.filter(F.col("ended_at").isNotNull()).withColumn(
        "instant", epoch_micros(F.col("started_at"))
    )
    run_timeline = Timeline.measured(
        finished_runs, ["consumer"], "instant", ties=["run_id"]
    )
    recovery = F.when(is_successful_run(), F.struct("instant", "run_id", "ended_at"))
    outages = materialize(
        run_timeline.min_after(finished_runs, recovery, "recovery")
        .filter(~F.col("outcome").eqNullSafe(SUCCESS))
        .groupBy("consumer", "recovery")
        .agg(
            F.min_by("run_id", F.struct("instant", "run_id")).alias("first_run_id"),
            F.min("started_at").alias("started_at"),
            F.col("recovery.ended_at").alias("recovered_at"),
            F.count("*").alias("failed_runs"),
            F.min_by(_error_summary(), F.struct("instant", "run_id")).alias(
                "first_cause"
            ),
        )
        .drop("recovery")
    )
    outage_intervals = outages.withColumns(
        {
            "start": epoch_micros(F.col("started_at")),
            "end": epoch_micros(F.col("recovered_at")),
        }
    )
    commits = feed.groupBy(COMMIT_TIME).agg(
        F.count("*").alias("events"), F.count_if(is_delete()).alias("deletes")
    )
    return (
        union_all(
            [
                outages,
                join_intervals(
                    commits, epoch_micros(F.col(COMMIT_TIME)), outage_intervals
                ),
            ]
        )
        .groupBy(*outages.columns)
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(f"held_up_{name}")
                for name in ("events", "deletes")
            )
        )
    )


def fit_duration_model(runs: DataFrame, feed: DataFrame) -> DataFrame:
    """Fit a linear regression of run duration on events read per consumer, and predict the time to clear its backlog."""
    version_ranges = _with_version_ranges(runs)
    backlogs = version_ranges.groupBy("consumer").agg(
        (F.max("reached") + 1).alias("start")
    )
    event_counts = _count_events(
        union_all([version_ranges.filter("incremental"), backlogs]), feed
    )

    is_run = F.col("run_id").isNotNull()
    events_read = F.when(is_run, F.col("events"))
    duration = seconds_between(F.col("started_at"), F.col("ended_at"))
    has_variance = F.min(events_read) < F.max(events_read)
    models = event_counts.groupBy("consumer").agg(
        F.count(events_read).alias("runs"),
        F.when(has_variance, F.regr_intercept(duration, events_read)).alias(
            "startup_seconds"
        ),
        F.when(has_variance, F.regr_slope(duration, events_read)).alias(
            "seconds_per_event"
        ),
        F.max(F.when(~is_run, F.col("events"))).alias("backlog_events"),
    )
    predicted_seconds = F.col("startup_seconds") + F.col("seconds_per_event") * F.col(
        "backlog_events"
    )
    return models.filter(F.col("runs") > 0).withColumn(
        "backlog_seconds", predicted_seconds
    )


def compute_delete_delays(runs: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the delay between committing and first applying each delete after a consumer's initial snapshot."""
    run_ends = (
        runs.filter(is_successful_run())
        .groupBy("consumer", "end_version")
        .agg(F.min("ended_at").alias("ended_at"))
    )
    version_timeline = Timeline.measured(runs, ["consumer"], "end_version")
    run_ends = version_timeline.min_after(run_ends, F.col("end_version"), "next_stop")
    version_ranges = version_timeline.min_after(
        run_ends, F.col("ended_at"), "applied_at"
    ).select(
        "consumer",
        (F.col("end_version") + 1).alias("start"),
        (F.col("next_stop") + 1).alias("end"),
        "applied_at",
    )
    return join_intervals(
        get_effective_deletes(feed, [COMMIT_TIME]), F.col(VERSION), version_ranges
    ).select(
        "consumer",
        "order_id",
        F.col(VERSION).alias("delete_version"),
        "applied_at",
        whole_seconds_between(F.col(COMMIT_TIME), F.col("applied_at")).alias(
            "delay_seconds"
        ),
    )


def find_blocked_requests(runs: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the requests that arrived during at least one run, with a summary of the blocking runs."""
    distinct_requests = requests.select("request_id", "requested_at").distinct()
    return join_intervals(
        distinct_requests,
        epoch_micros(F.col("requested_at")),
        compute_active_intervals(runs),
    ).drop("requested_at")


def compute_active_intervals(runs: DataFrame) -> DataFrame:
    """Return disjoint intervals, in epoch microseconds, over which the set of active runs is constant.

    A request matches at most one interval, regardless of how many runs overlap.
    """
    run_intervals = runs.select(
        epoch_micros(F.col("started_at")).alias("start"),
        epoch_micros(F.col("ended_at")).alias("end"),
        F.lit(1).alias("active_runs"),
        F.col("run_id").alias("first_run_id"),
        F.col("ended_at").alias("last_end"),
        F.isnull("ended_at").alias("is_open"),
    )
    aggregations = {
        "active_runs": F.sum,
        "first_run_id": F.min,
        "last_end": F.max,
        "is_open": F.bool_or,
    }
    boundaries = run_intervals.select(
        F.explode(F.array_compact(F.array("start", "end"))).alias("cut")
    )
    disjoint_intervals = Timeline.measured(boundaries, (), "cut").min_after(
        boundaries.distinct(), F.col("cut"), "next_cut"
    )
    return materialize(
        aggregate_covering_intervals(
            disjoint_intervals, "cut", run_intervals, aggregations
        ).select(
            F.col("cut").alias("start"),
            F.col("next_cut").alias("end"),
            "active_runs",
            "first_run_id",
            F.when(~F.col("is_open"), F.col("last_end")).alias("blocked_until"),
        )
    )


def _error_summary() -> Column:
    """Extract the first line of a run's error message."""
    return F.regexp_extract("message", r"^[^\r\n]*", 0)


def _with_version_ranges(runs: DataFrame) -> DataFrame:
    """Add the version each run `reached` and the range [`start`, `end`) it read, or nulls if it did not succeed.

    A consumer's first successful run loads a snapshot; later ones are `incremental`.
    """
    run_versions = runs.select(
        "run_id",
        "consumer",
        "started_at",
        "ended_at",
        epoch_micros(F.col("started_at")).alias("instant"),
        F.when(is_successful_run(), F.col("end_version")).alias("reached"),
    )
    end_version = F.col("reached")
    run_timeline = Timeline.measured(
        run_versions, ["consumer"], "instant", ties=["run_id"]
    )
    start_version = F.when(end_version.isNotNull(), F.col("reached_before") + 1)
    return (
        run_timeline.max_before(run_versions, end_version, "reached_before")
        .withColumns(
            {
                "start": start_version,
                "end": end_version + 1,
                "incremental": start_version.isNotNull(),
            }
        )
        .drop("instant", "reached_before")
    )


def _count_events(version_ranges: DataFrame, feed: DataFrame) -> DataFrame:
    """Replace each distinct row's `start` and `end` with `events`, the number of feed rows in that version range."""
    matched = join_intervals(
        count_events_by_version(feed),
        F.col(VERSION),
        version_ranges.filter(F.col("start").isNotNull()),
    )
    range_attributes = version_ranges.drop("start", "end")
    event_count = F.zeroifnull(F.sum("events")).alias("events")
    return (
        union_all([range_attributes, matched])
        .groupBy(*range_attributes.columns)
        .agg(event_count)
    )
