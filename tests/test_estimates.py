"""Test approximate queries against exact brute-force results and evaluate the deletion model on held-out orders."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ripplefeed.operators.sketches import find_heavy_hitter_customers
from ripplefeed.plans import estimates
from ripplefeed.sources.key_screen import KeyBloomFilter
from tests.support import (
    Event,
    to_multiset,
    commit_time,
    make_event,
    get_latest_events,
    run_sql,
    write_tables,
)

HORIZON = timedelta(days=14)


@pytest.fixture(params=["odd_dir", "empty_dir", "sf0.01"])
def data_dir(request, data_root):
    return (
        str(data_root / request.param)
        if request.param.startswith("sf")
        else request.getfixturevalue(request.param)
    )


def read_events(data_dir):
    return [Event(*row) for row in run_sql("SELECT * FROM order_feed", data_dir)[1]]


def group_events(events, key_func):
    groups = defaultdict(list)
    for e in events:
        groups[key_func(e)].append(e)
    return groups


def test_approx_changed_key_counts_are_within_five_percent(spark, data_dir):
    events_by_day = group_events(read_events(data_dir), lambda e: e.committed_at.date())
    rows = estimates.approx_changed_keys_per_day(spark, data_dir).collect()
    assert sorted(row.commit_date for row in rows) == sorted(events_by_day)
    for day, *approx_counts in rows:
        exact_key_sets = (
            {e.order_id for e in events_by_day[day]},
            {e.customer for e in events_by_day[day]} - {None},
            {
                e.order_id
                for days_ago in range(7)
                for e in events_by_day[day - timedelta(days=days_ago)]
            },
        )
        assert approx_counts == pytest.approx(
            [len(keys) for keys in exact_key_sets], rel=0.05, abs=2
        )


def test_lifetime_quantiles_are_within_rank_error_bound(spark, data_dir):
    lifetimes = defaultdict(list)
    for order_id, history in group_events(
        read_events(data_dir), lambda e: e.order_id
    ).items():
        version_groups = sorted(group_events(history, lambda e: e.version).items())
        net_changes = [
            change
            for _, events in version_groups
            if (change := get_latest_events(events).get(order_id))
        ]
        start = next((e for e in net_changes if e.change_type != "delete"), None)
        end = start and next(
            (
                e
                for e in net_changes
                if e.change_type == "delete" and e.version > start.version
            ),
            None,
        )
        if end:
            lifetimes[end.region].append(
                (end.committed_at - start.committed_at) // timedelta(seconds=1)
            )

    rows = estimates.approx_order_lifetime_quantiles(spark, data_dir).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (region, len(seconds)) for region, seconds in lifetimes.items()
    )
    for region, n, *approx_quantiles in rows:
        ranked = list(enumerate(sorted(lifetimes[region]), start=1))
        for quantile, estimate in zip((0.5, 0.9, 0.99), approx_quantiles, strict=True):
            assert estimate in [
                seconds
                for rank, seconds in ranked
                if abs(rank - quantile * n) <= 0.01 * n + 1
            ]


def test_all_heavy_hitter_customers_are_detected(spark, data_dir):
    exact_counts = Counter(
        e.customer for e in read_events(data_dir) if e.customer is not None
    )
    approx_counts = dict(estimates.approx_heavy_customers(spark, data_dir).collect())
    total = exact_counts.total()
    assert {
        customer for customer, count in exact_counts.items() if count >= 0.005 * total
    } <= set(approx_counts)
    assert all(
        exact_counts[customer] >= 0.004 * total
        and abs(estimate - exact_counts[customer]) <= 0.001 * total
        for customer, estimate in approx_counts.items()
    )


def test_heavy_hitters_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    customer_col = F.expr(
        "CASE WHEN id % 1000 < 5 THEN 'heavy' WHEN id % 1000 < 8 THEN 'light' ELSE string(id) END"
    )
    result_df = find_heavy_hitter_customers(
        spark.range(300_000, numPartitions=5).select(customer_col.alias("customer")),
        estimates.HEAVY_HITTER_MIN_SHARE,
    )
    assert dict(result_df.collect()) == {"heavy": pytest.approx(1500, abs=300)}


def test_bloom_filter_flags_all_deleted_orders_with_few_false_positives(
    spark, data_dir
):
    deleted_ids = {
        order_id
        for order_id, e in get_latest_events(read_events(data_dir)).items()
        if e.change_type == "delete"
    }
    target_counts = dict(
        run_sql("SELECT order_id, count(*) FROM target_b GROUP BY ALL", data_dir)[1]
    )
    flagged_counts = dict(
        estimates.approx_deleted_key_screen(spark, data_dir).collect()
    )
    assert deleted_ids & target_counts.keys() <= flagged_counts.keys()
    assert (
        len(flagged_counts.keys() - deleted_ids)
        <= 0.01 * len(target_counts.keys() - deleted_ids) + 5
    )
    assert flagged_counts.items() <= target_counts.items()


def test_published_bloom_filter_is_compact_and_reloadable(spark, folder):
    ids_df = spark.range(200_000).select("id", F.xxhash64("id").alias("order_id"))
    KeyBloomFilter(folder).publish(ids_df.where("id < 100000"))
    true_positives, false_positives = (
        KeyBloomFilter(folder)
        .candidates(ids_df)
        .selectExpr("count_if(id < 1e5)", "count_if(id >= 1e5)")
        .first()
    )
    assert true_positives == 100_000 and false_positives < 300
    assert (
        sum(file.stat().st_size for file in Path(folder.path).glob("*/*.parquet"))
        < 3 * true_positives
    )


def test_deletion_model_meets_auc_threshold_on_held_out_orders(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    events = read_events(data_dir)
    ((baseline_version,),) = run_sql(
        "SELECT max(baseline_version) FROM reset_baseline", data_dir
    )[1]
    last_commit_time = max(e.committed_at for e in events)
    first_insert_versions, labels = {}, {}
    for order_id, history in group_events(events, lambda e: e.order_id).items():
        insert_times = {
            e.version: e.committed_at for e in history if e.change_type == "insert"
        }
        if (
            insert_times
            and (first_insert_version := min(insert_times)) > baseline_version
        ):
            first_insert_versions[order_id] = first_insert_version
            later_events = [
                e
                for e in history
                if e.version > first_insert_version and e.version not in insert_times
            ]
            deletes = [e for e in later_events if e.change_type == "delete"]
            if insert_times[first_insert_version] + HORIZON <= last_commit_time:
                labels[order_id] = any(
                    e.committed_at <= insert_times[first_insert_version] + HORIZON
                    for e in deletes
                )

    rows = estimates.predict_order_deletion(spark, data_dir).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        first_insert_versions.items()
    )
    assert all(0 <= row.risk <= 1 for row in rows)
    ranks = pd.Series(
        {row.order_id: row.risk for row in rows if row.order_id in labels}
    ).rank()
    positive_ranks = ranks[pd.Series(labels)]
    roc_auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(ranks) - len(positive_ranks)
    )
    assert roc_auc >= 0.68


def test_deletion_model_has_no_leakage_from_post_baseline_events(spark, tmp_path):
    rng = random.Random(5)
    regions = {n: rng.choice(["Risky", "Safe", None]) for n in range(200)}
    training_events = [
        make_event(n, "insert", 1, str(rng.randint(1, 500)), region=region)
        for n, region in regions.items()
    ]
    training_events += [
        make_event(n, "delete", 3) for n, region in regions.items() if region == "Risky"
    ] + [make_event(999, "insert", 15)]
    scoring_events = [
        make_event(500, "insert", 16, region=" risky"),
        make_event(501, "insert", 16, None, region="Safe"),
    ]
    data_dir = write_tables(
        tmp_path,
        {
            "order_feed": training_events + scoring_events,
            "reset_baseline": [(15, 0, commit_time(15))],
        },
    )
    initial_predictions = (
        estimates.predict_order_deletion(spark, data_dir).orderBy("order_id").collect()
    )
    assert initial_predictions[0].risk > 0.5 > initial_predictions[1].risk

    write_tables(
        data_dir,
        {
            "order_feed": [
                make_event(501, "delete", 17),
                make_event(501, "insert", 40, region="Risky"),
            ]
        },
    )
    assert to_multiset(
        estimates.predict_order_deletion(spark, data_dir)
    ) == to_multiset(initial_predictions)


def test_deletion_model_returns_valid_probability_without_training_data(
    spark, tmp_path, odd_dir
):
    data_dir = write_tables(
        tmp_path, {"order_feed": [make_event(1, "insert", 1)], "reset_baseline": []}
    )
    assert estimates.predict_order_deletion(spark, data_dir).collect() == [(1, 1, 0.5)]
    assert all(
        0 <= row.risk <= 1
        for row in estimates.predict_order_deletion(spark, odd_dir).collect()
    )


def test_deletion_model_learns_risk_for_hundredth_largest_region(spark, tmp_path):
    training_events = [
        make_event(n, "insert", 1, region=f"region {n % 99}") for n in range(99 * 12)
    ]
    training_events += [
        make_event(n, "insert", 1, region="small") for n in range(2000, 2010)
    ]
    training_events += [
        make_event(n, "delete", 2) for n in (*range(99), *range(2000, 2010))
    ] + [make_event(2999, "insert", 15)]
    scoring_events = [
        make_event(3000 + n, "insert", 16, region=region)
        for n, region in enumerate(["small", "region 7", "unseen"])
    ]
    data_dir = write_tables(
        tmp_path,
        {
            "order_feed": training_events + scoring_events,
            "reset_baseline": [(15, 0, commit_time(15))],
        },
    )
    high_risk_row, *other_rows = (
        estimates.predict_order_deletion(spark, data_dir).orderBy("order_id").collect()
    )
    assert high_risk_row.risk > 0.5 and all(row.risk < 0.15 for row in other_rows)
