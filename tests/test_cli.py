import json

import pytest

from ripplefeed.cli import main
from ripplefeed.folder import Folder
from ripplefeed.installation import Installation


@pytest.fixture
def command(spark, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr("ripplefeed.cli.build_session", lambda master: spark)

    def run_cli(*args):
        exit_code = main(["--root", str(tmp_path), *args])
        captured = capsys.readouterr()
        return (
            captured.err
            if exit_code
            else [json.loads(line) for line in captured.out.splitlines()]
        )

    return run_cli


def test_single_delete_propagates_end_to_end(command):
    def get_counts():
        context, metrics = (row["payload"] for row in command("state")[:2])
        assert context["master_rows"] == 1000 and context["observed_at"]
        return [
            metrics[name]
            for name in (
                "source_rows",
                "a_rows",
                "b_rows",
                "a_total_events",
                "b_total_events",
            )
        ]

    assert [report["events_read"] for report in command("init")] == [1000, 1000]
    assert [row["amount"] for row in command("delete", "42")] == ["35.17"]
    assert get_counts() == [999, 1000, 2000, 1000, 1000]
    command("run", "a")
    assert get_counts() == [999, 999, 2000, 1001, 1000]
    assert [row["pending_events"] for row in command("pending")] == [0, 1]
    command("run", "b")
    command("compact")
    assert get_counts() == [999, 999, 1998, 1001, 1001]
    assert [report["events_read"] for report in command("run", "both")] == [0, 0]
    command("run", "reset")
    assert get_counts() == [1000, 1000, 2000, 1002, 1002]
    assert [row["summary"] for row in command("pending")] == [
        "no_changes",
        "no_changes",
    ]
    assert [row["events_read"] for row in command("runs", "--last", "4")] == [
        1,
        1,
        0,
        0,
    ]
    assert [
        row["target_rows"]
        for row in command("watch", "--seconds", "0", "--interval", "0.2")[-2:]
    ] == [1000, 2000]
    assert "1 to 1000" in command("delete", "1001")
    assert command(
        "sql", "SELECT count(*) AS events FROM ledger_b WHERE order_id = 42"
    ) == [{"events": 3}]
    assert "more than 500 rows" in command("sql", "SELECT * FROM live_orders")
    assert [row["findings"] for row in command("audit")] == [0, 0, 0, 0]


def test_rollback_propagates_to_exported_target(command, spark, tmp_path):
    command("init", "--rows", "50")
    command("delete", "7,8")
    assert (
        command("counts")[0].items()
        >= {"source_rows": 48, "a_rows": 50, "source_round_events": 2}.items()
    )
    assert "versions 0 to 2" in command("rollback", "3")
    assert command("rollback", "1") == [
        {"_commit_version": 3, "_change_type": "insert", "count": 2}
    ]
    assert [report["events_read"] for report in command("--publish", "run", "b")] == [4]
    assert (
        spark.read.parquet(
            str(tmp_path / "main/orders/consumer_b/published/current")
        ).count()
        == 100
    )
    assert "PARSE_SYNTAX_ERROR" in command(
        "sql", "INSERT OVERWRITE ledger_a SELECT * FROM ledger_b"
    )
    sorted_rows = command(
        "sql",
        "WITH ids AS (SELECT order_id FROM ledger_a) SELECT * FROM ids ORDER BY 1 DESC;",
    )
    assert [row["order_id"] for row in sorted_rows] == list(range(50, 0, -1))
    command("sql", "SELECT * FROM target_b", "--output", str(tmp_path / "export"))
    assert spark.read.parquet(str(tmp_path / "export")).count() == 100


def test_commands_require_initialized_installation(command):
    assert "run init first" in command("delete", "42")
    assert "50 to 100000" in command("init", "--rows", "3")


def test_plan_supports_publish_and_compact_flags(command, spark, odd_dir, tmp_path):
    path_args = ["--data", odd_dir, "--work", str(tmp_path / "work")]
    assert "nothing to compact" in command(
        "plan", "validate_key_lists", *path_args, "--compact"
    )
    rows = command("--publish", "plan", "resume_consumer_a", *path_args, "--compact")
    consumer = Installation(Folder(spark, str(tmp_path / "work"))).consumers["a"]
    assert len(consumer.target.table.layers()) == 1
    assert (
        spark.read.parquet(consumer.publication.current.path).count() == len(rows) > 0
    )
