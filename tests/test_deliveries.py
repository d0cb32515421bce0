"""Test that streams process each file exactly once, regardless of file age or partition layout."""

import os
import time
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ripplefeed.plans import consumers, source, streams
from ripplefeed.schemas import COMMIT_TIME, VERSION
from ripplefeed.session import run_concurrently
from tests.support import (
    to_multiset,
    collect_sorted_column,
    commit_time,
    make_event,
    create_dataframe,
    make_order,
    write_tables,
)

INITIAL_LOAD = [make_event(1, "insert", 1), make_event(2, "insert", 2)]
DELETES = [make_event(1, "delete", 2), make_event(3, "delete", 3)]
A_YEAR_AGO = time.time() - 365 * 24 * 3600


def run_plans_concurrently(spark, plans, data_dir, work_dir):
    return run_concurrently(
        spark,
        [
            partial(plan, spark, data_dir, str(work_dir / plan.__name__))
            for plan in plans
        ],
    )


def test_second_run_applies_a_delete_from_a_year_old_file(spark, tmp_path):
    plans = [
        consumers.run_consumer_a,
        streams.stream_daily_change_volume,
        streams.enriched_change_stream,
    ]
    data_dir = write_tables(
        tmp_path / "input", {"order_feed": INITIAL_LOAD, "ledger_a": INITIAL_LOAD}
    )
    run_plans_concurrently(spark, plans, data_dir, tmp_path)
    write_tables(data_dir, {"order_feed": DELETES, "ledger_a": DELETES})
    for late_file in Path(data_dir).glob("*/part-1.parquet"):
        os.utime(late_file, (A_YEAR_AGO, A_YEAR_AGO))
    target_df, volume_df, changes_df = run_plans_concurrently(
        spark, plans, data_dir, tmp_path
    )
    assert (
        collect_sorted_column(target_df, "order_id"),
        sum(collect_sorted_column(volume_df, "deletes")),
        changes_df.count(),
    ) == ([2], 2, 4)


def test_delete_request_in_a_year_old_file_is_processed(spark, tmp_path):
    requests = [(number, commit_time(3), "delete", str(number)) for number in (1, 2)]
    data_dir = write_tables(
        tmp_path / "input", {"order_feed": INITIAL_LOAD, "key_requests": requests[:1]}
    )
    source.stream_delete_requests(spark, data_dir, str(tmp_path / "work"))
    write_tables(data_dir, {"key_requests": requests[1:]})
    os.utime(
        Path(data_dir, "key_requests.parquet", "part-1.parquet"),
        (A_YEAR_AGO, A_YEAR_AGO),
    )
    assert collect_sorted_column(
        source.stream_delete_requests(spark, data_dir, str(tmp_path / "work")),
        "delete_events",
    ) == [1, 1]


@pytest.mark.parametrize("partition", [VERSION, "commit_date"])
def test_streams_discover_new_partitions_and_files_between_runs(
    spark, tmp_path, partition
):
    plans = [consumers.run_consumer_a, streams.line_change_stream]
    for events in (INITIAL_LOAD, DELETES):
        events_df = create_dataframe(spark, events).withColumn(
            "commit_date", F.col(COMMIT_TIME).cast("date")
        )
        for table in ("order_feed", "ledger_b"):
            events_df.write.parquet(
                str(tmp_path / "input" / f"{table}.parquet"), "append", partition
            )
        target_df, changes_df = run_plans_concurrently(
            spark, plans, str(tmp_path / "input"), tmp_path
        )
    assert to_multiset(target_df) == to_multiset([(*make_order(2), Decimal("11.00"))])
    assert collect_sorted_column(changes_df, VERSION) == [1, 1, 2, 2, 2, 2, 3, 3]
