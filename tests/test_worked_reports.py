"""Test reports against hand-calculated results for a small change history. Commits are 36 hours apart."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from ripplefeed.plans import checks, reports
from tests.support import commit_time, make_event, make_order, write_tables

INITIAL_LOAD = [make_event(n, "insert", 1) for n in (1, 2, 3)]
UPDATE = [
    make_event(2, "update_preimage", 2),
    make_event(2, "update_postimage", 2, "20.00"),
]
DELETE_ORDER_1 = make_event(1, "delete", 3, customer="Bo")
OVERWRITE = [make_event(2, "delete", 4), make_event(2, "insert", 4, "5.00")]
DELETE_ORDER_3 = make_event(3, "delete", 5, None)
MASS_DELETE = [make_event(n, "delete", 6, customer=None) for n in range(10, 16)]
FEED = [
    *INITIAL_LOAD,
    *UPDATE,
    DELETE_ORDER_1,
    *OVERWRITE,
    make_event(4, "insert", 4),
    DELETE_ORDER_3,
    DELETE_ORDER_3,
    *MASS_DELETE,
]


def time_after_commit(version, seconds):
    return commit_time(version) + timedelta(seconds=seconds)


TABLES = {
    "order_feed": FEED,
    # A is at version 4 with one duplicate event. B is at version 3, lacks the update postimage and has an order not in the feed.
    "ledger_a": [
        *INITIAL_LOAD,
        *UPDATE,
        DELETE_ORDER_1,
        DELETE_ORDER_1,
        *OVERWRITE,
        make_event(4, "insert", 4),
    ],
    "ledger_b": [*INITIAL_LOAD, UPDATE[0], DELETE_ORDER_1, make_event(9, "insert", 3)],
    "target_a": [(*make_order(n), Decimal("11.00")) for n in (2, 3, 4)],
    "target_b": [
        (n, line, "Ada", "North", Decimal("5.00")) for n in (1, 2, 3) for line in (1, 2)
    ],
    "source_commits": [(24, commit_time(24), "optimize")],
    "consumer_runs": [
        (
            1,
            "run_a",
            "a",
            time_after_commit(1, 1),
            time_after_commit(1, 100),
            "success",
            1,
            None,
        ),
        (
            2,
            "run_a",
            "a",
            time_after_commit(1, 200),
            time_after_commit(1, 210),
            "success",
            1,
            None,
        ),
        (
            3,
            "run_a",
            "a",
            time_after_commit(2, 1),
            time_after_commit(2, 2),
            "failed",
            None,
            "disk full\nat line 1",
        ),
        (
            4,
            "run_a",
            "a",
            time_after_commit(4, 1),
            time_after_commit(4, 23),
            "success",
            4,
            None,
        ),
        (
            5,
            "run_b",
            "b",
            time_after_commit(3, 1),
            time_after_commit(3, 50),
            "success",
            3,
            None,
        ),
        (
            6,
            "run_b",
            "b",
            time_after_commit(5, 1),
            time_after_commit(5, 9),
            "timed_out",
            None,
            None,
        ),
        (7, "run_b", "b", time_after_commit(5, 60), None, None, None, None),
    ],
}


def test_malformed_payload_field_does_not_affect_other_fields(spark, tmp_path):
    # Synthetic payloads, each with one deliberately malformed field.
    payloads = [
        ("records", '{"order_id":5,"customer":{"a":1,"a":2},"b_lines":2}'),
        ("records", f'{{"b_lines":{"9" * 1200},"order_id":6}}'),
        ("records", f'{{"order_id":7,"extra":{"[" * 1100}{"]" * 1100}}}'),
        ("ledger_a", '{"sample_ids":[1,null,3],"events":3}'),
        ("ledger_a", '{"sample_ids":[],"events":0}'),
    ]
    log_rows = [
        (entry_id, 1, "baseline", commit_time(1), *payload)
        for entry_id, payload in enumerate(payloads)
    ]
    decoded_df = reports.decode_state_payloads(
        spark, write_tables(tmp_path, {"observation_log": log_rows})
    ).orderBy("entry_id")
    assert decoded_df.select(
        "readable", "order_id", "customer", "b_lines", "events", "sample_ids"
    ).collect() == [
        (True, 5, None, 2, None, None),
        (True, 6, None, None, None, None),
        (True, 7, None, None, None, None),
        (True, None, None, None, 3, None),
        (True, None, None, None, 0, ""),
    ]


def test_json_integers_of_any_size_are_checked_and_non_integers_are_unknown(
    spark, tmp_path
):
    expected_verdicts = {
        1: "pass",
        2**63: "fail",
        "9" * 1200: "fail",
        "1.0": "unknown",
        "1e0": "unknown",
        '"1"': "unknown",
    }
    payloads = (
        f'{{"source_rows":1,"a_rows":{a_rows},"b_rows":2}}'
        for a_rows in expected_verdicts
    )
    log_rows = [
        (i, i, "baseline", commit_time(1), "metrics", payload)
        for i, payload in enumerate(payloads)
    ]
    results_df = checks.check_logged_observations(
        spark, write_tables(tmp_path, {"observation_log": log_rows})
    )
    rows = results_df.filter("stage = 'baseline'").orderBy("check_id").collect()
    assert [row.verdict for row in rows] == list(expected_verdicts.values())
