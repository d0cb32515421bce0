"""Small synthetic input tables covering the edge cases that their data contracts allow."""

import json
import random
from datetime import date, timedelta
from decimal import Decimal

from ripplefeed.operators.observation import METRICS
from ripplefeed.operators.stage_rules import STAGES
from tests.support import Event, commit_time, live_orders

ORDER_IDS = [*range(1, 46), 2**33, 10**12]
LAST_VERSION = 30
BASELINE_VERSION = 12

CUSTOMERS = [
    None,
    "",
    "Ada",
    "ada",
    "Ada ",
    "Zoë",
    "Zoë",
    'say "hi",\n\tbye',
    "～",
    "\U0001f600",
]
REGIONS = [None, "", "North", "north", "Süd"]
AMOUNTS = [
    None,
    "0",
    "0.01",
    "-0.05",
    "0.15",
    "100",
    "100.01",
    "1250.55",
    "9090909090.90",
    "9090909090.91",
]
DATES = [None, date(1970, 1, 1), date(2025, 9, 1), date(2100, 12, 31)]
TYPE_SETS = [
    *[["insert"], ["delete"], ["update_preimage", "update_postimage"]] * 4,
    ["delete", "insert"],
    ["insert", "update_postimage"],
    ["delete", "update_preimage"],
    ["delete", "Delete"],
    ["update_preimage"],
    ["update_postimage"],
    [None],
    [""],
    ["upsert", None],
]

EDGE_CASE_KEY_LISTS = [
    None,
    "",
    ",",
    "7,",
    "0",
    "+5",
    "-5",
    "4 2",
    "1.0",
    "5 ",
    "５",
    "3,x",
    "1000000000000",
    "1000000000001",
    "9" * 30,
    "0" * 30 + "8",
    " \t9\x0b,\x0c10\r\n",
    "43,42,42",
    ",".join(["11"] * 100),
    ",".join(["12"] * 101),
]

# Payloads that are deliberately malformed or contain values of the wrong type.
EDGE_CASE_PAYLOADS = [
    None,
    "",
    "no answer",
    "null",
    "17",
    "{}",
    '[{"source_rows":1}]',
    '{"source_rows":1',
    '{"source_rows":1} trailing',
    '{"source_rows":1}{"a_rows":1}',
    "{'source_rows':1}",
    '{"source_rows":"1","a_rows":1.0,"b_rows":true,"a_total_events":null,"B_total_events":4,"a_round_events":-5}',
    '{"source_rows":9223372036854775807,"a_rows":9223372036854775808,"b_rows":0,"extra":{"deep":[1]}}',
    ' { "amount" : 12 , "customer" : "Zo\\u00eb \\"Z\\"" , "region" : 7 , "a_present" : "true" } ',
    '{"order_id":8589934592,"amount":9999999999.99,"source_present":false,"b_lines":2,"customer":{"a":1}}',
    '{"amount":10000000000.00,"region":""}',
    '{"amount":"1.50"}',
    '{"version":3,"change":"delete","events":2,"sample_ids":[9,2,2]}',
    '{"version":"3","change":null,"sample_ids":[]}',
    '{"sample_ids":["1"],"events":[1]}',
]

PASSING_CHECK = {
    "baseline": (50, 50, 100, 60, 70, 0, 0, 0),
    "deleted": (49, 50, 100, 60, 70, 0, 0, 1),
    "a_run": (49, 49, 100, 61, 70, 1, 0, 1),
    "b_run": (49, 49, 98, 61, 71, 1, 1, 1),
    "noop": (49, 49, 98, 61, 71, 1, 1, 1),
    "reset": (50, 50, 100, 62, 72, 0, 0, 0),
}


def make_edge_case_tables(seed=7):
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    feed = make_edge_case_feed(rng)
    ledger_a = _generate_ledger(rng, feed, 4, 24)
    ledger_b = _generate_ledger(rng, feed, 8, 17)
    tables = {
        "order_feed": feed,
        "ledger_a": ledger_a,
        "ledger_b": ledger_b,
        "target_a": _generate_target_a(rng, ledger_a),
        "target_b": _generate_target_b(rng, ledger_b),
        "order_updates": _generate_updates(rng),
        "key_requests": _generate_requests(rng),
        "observation_log": _generate_observations(rng),
    }
    return {
        **{name: _shuffle_with_duplicates(rng, rows) for name, rows in tables.items()},
        "master_orders": [
            (order_id, *_random_order_values(rng)) for order_id in range(20, 60)
        ],
        "source_commits": [
            (v, commit_time(v), "update") for v in range(LAST_VERSION + 3) if v != 9
        ],
        "reset_baseline": [(v, 40, commit_time(v)) for v in (BASELINE_VERSION, 3)],
        "consumer_runs": _generate_runs(rng),
    }


def make_edge_case_feed(rng):
    """Generate arbitrary CDC event sequences. Order 1 changes in every version; version 20 has an out-of-order timestamp."""
    return [
        Event(
            order_id,
            *_random_order_values(rng),
            change_type,
            version,
            commit_time(5 if version == 20 else version)
        )
        for version in range(1, LAST_VERSION + 1)
        for order_id in {1, *rng.sample(ORDER_IDS, rng.choice([0, 2, 8, 30]))}
        for change_type in rng.choice(TYPE_SETS)
    ]


def _random_order_values(rng):
    if rng.random() < 0.4:
        return ("Ada", None, Decimal("0.15"), DATES[2])
    amount = rng.choice(AMOUNTS)
    return (
        rng.choice(CUSTOMERS),
        rng.choice(REGIONS),
        amount and Decimal(amount),
        rng.choice(DATES),
    )


def _shuffle_with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    return rng.sample(rows, len(rows))


def _generate_ledger(rng, feed, start_version, end_version):
    initial_orders = live_orders(e for e in feed if e.version <= start_version)
    snapshot = [
        Event(*row, "insert", start_version, commit_time(start_version))
        for row in initial_orders
    ]
    changes = [
        e
        for e in feed
        if start_version < e.version <= end_version and rng.random() < 0.9
    ]
    return [
        *snapshot,
        *changes,
        Event(
            900 + start_version,
            *_random_order_values(rng),
            "insert",
            end_version,
            commit_time(end_version)
        ),
    ]


def _generate_target_a(rng, ledger):
    rows = [
        (*row, Decimal("0.17")) for row in live_orders(ledger) if rng.random() < 0.9
    ]
    return rows + [
        (order_id, *_random_order_values(rng), None)
        for order_id in [*rng.sample(ORDER_IDS, 12), 777, 777]
    ]


def _generate_target_b(rng, ledger):
    lines = [
        (row[0], n, *row[1:3], Decimal("0.08"))
        for row in live_orders(ledger)
        for n in (1, 2)
    ]
    unexpected_lines = [
        (order_id, rng.choice([0, 1, 2, 3]), *_random_order_values(rng)[:3])
        for order_id in [*rng.sample(ORDER_IDS, 15), 778]
    ]
    return [line for line in lines if rng.random() < 0.9] + unexpected_lines


def _generate_updates(rng):
    timestamps = [None, commit_time(40), commit_time(41)]
    return [
        (
            rng.choice([None, 555, *ORDER_IDS[:25]]),
            *_random_order_values(rng),
            n,
            rng.choice(timestamps),
        )
        for n in range(60)
    ]


def _random_timestamp(rng):
    return commit_time(rng.randrange(LAST_VERSION + 2)) + timedelta(
        microseconds=rng.choice([-1, 0, 0, 1])
    )


def _generate_requests(rng):
    valid_key_lists = [
        ",".join(map(str, rng.choices([*ORDER_IDS, 999], k=rng.randint(1, 3))))
        for _ in range(30)
    ]
    requests = [
        (kind, key_list)
        for key_list in EDGE_CASE_KEY_LISTS
        for kind in ("delete", "inspect")
    ]
    requests += [
        (rng.choice(["delete", "inspect", "DELETE"]), key_list)
        for key_list in valid_key_lists
    ]
    return [
        (request_id, _random_timestamp(rng), kind, key_list)
        for request_id, (kind, key_list) in enumerate(requests)
    ]


def _generate_observations(rng):
    entries = []
    for check_id in range(30):
        for stage in [*STAGES, rng.choice(STAGES)]:
            counts = dict(zip(METRICS, PASSING_CHECK[stage], strict=True))
            if rng.random() < 0.3:
                counts[rng.choice(METRICS)] = rng.choice([None, "n/a", 3, 2**63 - 1])
            if rng.random() < 0.95:
                entries.append((check_id, stage, "metrics", json.dumps(counts)))
    for check_id, payload in enumerate(EDGE_CASE_PAYLOADS, start=25):
        for section in ("metrics", "records", "ledger_a", "ledger_b", "other"):
            entries.append(
                (check_id, rng.choice([*STAGES, "warm_up"]), section, payload)
            )
    return [
        (n, check_id, stage, commit_time(1), section, payload)
        for n, (check_id, stage, section, payload) in enumerate(entries)
    ]


def _generate_runs(rng):
    runs = [(100, "run_a", "a", commit_time(28), None, None, None, None)]
    runs.append(
        (101, "run_c", "c", commit_time(2), commit_time(3), "success", 25, None)
    )
    for run_id in rng.sample(range(100), 50):
        started_at = _random_timestamp(rng)
        ended_at = rng.choice(
            [
                started_at,
                _random_timestamp(rng),
                *[started_at + timedelta(seconds=rng.uniform(1, 900))] * 4,
            ]
        )
        outcome = rng.choice(["success", "success", "success", "failed", None])
        end_version = rng.choice([None, *range(2, 27)])
        runs.append(
            (
                run_id,
                "run_both",
                rng.choice("ab"),
                started_at,
                ended_at,
                outcome,
                end_version,
                None,
            )
        )
    return runs + [
        (102 + n, "run_d", "d", commit_time(n), commit_time(n + 1), "success", 6, None)
        for n in range(3)
    ]
