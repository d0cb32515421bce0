"""Operate an installation of seed orders, or run a plan over a folder of tables. Results are printed as JSON lines."""

import argparse
import inspect
import json
import logging
import sys
import time
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplefeed.delete_check import CheckFailed, DeletePropagationCheck
from ripplefeed.folder import Folder
from ripplefeed.functions.key_lists import parse_key_list
from ripplefeed.functions.times import utc_now
from ripplefeed.installation import ACTIONS, Installation, resolve_namespace_path
from ripplefeed.operators.observation import (
    DEFAULT_FOCUS,
    MAX_REPORT_ROWS,
    catch_up,
    build_state_report,
)
from ripplefeed.plans.catalog import PLANS, get_description, keeps_state, get_summary
from ripplefeed.schemas import CHANGE_TYPE, VERSION
from ripplefeed.session import build_session
from ripplefeed.sources.lease import BusyError
from ripplefeed.sources.seed import DEFAULT_SEED_SIZE, generate_seed_orders
from ripplefeed.streaming.monitor import LiveMonitor

Records = Iterable[Mapping[str, Any]]
Command = Callable[[argparse.Namespace], Records]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if it was refused or a check failed."""
    options = _build_parser().parse_args(argv)
    if options.verbose:
        logging.basicConfig(format="%(asctime)s %(message)s")
        logging.getLogger("ripplefeed").setLevel(logging.INFO)
    try:
        for record in options.command(options):
            print(json.dumps(record, default=str, ensure_ascii=False), flush=True)
    except (
        ValueError,
        FileNotFoundError,
        FileExistsError,
        AnalysisException,
        BusyError,
        CheckFailed,
    ) as refusal:
        print(f"ripplefeed: {refusal}", file=sys.stderr)
        return 1
    return 0


def init(options: argparse.Namespace) -> Records:
    """Create the source with its seed orders and start both consumers."""
    installation = _load_installation(options, must_exist=False)
    seed = generate_seed_orders(installation.folder.spark, options.rows)
    installation.source.create()
    return map(asdict, installation.run("reset", seed))


def delete(options: argparse.Namespace) -> Records:
    """Delete orders from the source only."""
    installation = _load_installation(options)
    return _to_records(
        installation.delete(options.ids, max_id=_get_seed_row_count(installation))
    )


def rollback(options: argparse.Namespace) -> Records:
    """Take the source back to an earlier version by a new commit, and count that commit's events."""
    return _to_records(
        _load_installation(options)
        .roll_back(options.version)
        .groupBy(VERSION, CHANGE_TYPE)
        .count()
    )


def run(options: argparse.Namespace) -> Records:
    """Run one consumer or both, or restore the seed orders and then run both."""
    installation = _load_installation(options)
    return map(
        asdict, installation.run(options.action, _generate_seed_orders(installation))
    )


def counts(options: argparse.Namespace) -> Records:
    """Show the size of every table and the number of events since the last reset."""
    return [_load_installation(options).metrics()]


def state(options: argparse.Namespace) -> Records:
    """Show the time and the baseline, the counts, the focused orders and the newest ledger entries."""
    installation = _load_installation(options)
    focus = parse_key_list(options.focus, max_id=_get_seed_row_count(installation))
    context = {"observed_at": utc_now(), **installation.source.baseline()}
    rows = _to_records(build_state_report(installation.state(), focus))
    yield {"section_name": "context", "item": None, "payload": context}
    yield from ({**row, "payload": json.loads(row["payload"])} for row in rows)


def pending(options: argparse.Namespace) -> Records:
    """Show each consumer's position, whether it is running, and how many events since the last reset it lacks."""
    installation = _load_installation(options)
    tables = installation.state()
    for row in _to_records(catch_up(tables.feed, tables.ledgers, tables.baseline)):
        consumer = installation.consumers[row["consumer"]]
        yield {
            **row,
            "position": consumer.position(),
            "running": consumer.lease.is_held(),
        }


def runs(options: argparse.Namespace) -> Records:
    """Show the newest entries of the run logs."""
    return _to_records(
        _load_installation(options)
        .run_log()
        .orderBy(F.desc("started_at"))
        .limit(options.last)
    )


def watch(options: argparse.Namespace) -> Records:
    """Keep both consumers running for a while, and show their states as they are sampled."""
    installation = _load_installation(options)
    installation.run("both")
    consumers = installation.consumers.values()
    monitor = LiveMonitor(
        installation.folder / "monitor",
        installation.source.feed,
        consumers,
        options.interval,
    )
    deadline = time.monotonic() + options.seconds
    with monitor.running():
        yield from monitor.sample()
        while time.monotonic() < deadline:
            time.sleep(options.interval)
            yield from monitor.sample()


def sql(options: argparse.Namespace) -> Records:
    """Query the installation's tables in Spark SQL, and print the result or write it as plain Parquet."""
    installation = _load_installation(options)
    spark = installation.folder.spark
    for name, table in installation.tables().items():
        table.createOrReplaceTempView(name)
    # Only a query can be a subquery, so no statement can write to the tables behind the consumers' backs.
    query = f"SELECT * FROM (\n{options.query.rstrip('; ')}\n)"
    return _print_or_write(spark, lambda: spark.sql(query), options.output)


def audit(options: argparse.Namespace) -> Records:
    """Compare each ledger and target with the source's history, and fail if anything differs."""
    results = list(_to_records(_load_installation(options).audit()))
    yield from results
    if any(result["findings"] for result in results):
        raise CheckFailed("the audit found damage; the repair command fixes it")


def repair(options: argparse.Namespace) -> Records:
    """Add the events that the ledgers lack, and fix the wrong keys of the targets."""
    installation = _load_installation(options)
    feed = installation.source.feed.read()
    for name, consumer in installation.consumers.items():
        yield {
            "consumer": name,
            "events": consumer.backfill(feed).count(),
            "keys": consumer.repair(feed).count(),
        }


def verify(options: argparse.Namespace) -> Records:
    """Check from end to end that a delete reaches both consumers, and reset afterwards."""
    installation = _load_installation(options)
    return _to_records(
        DeletePropagationCheck(installation, _generate_seed_orders(installation)).run()
    )


def compact(options: argparse.Namespace) -> Records:
    """Fold the source's history and the layers of both targets, and list the files that they no longer need."""
    return [
        {"replaced_files": pattern} for pattern in _load_installation(options).compact()
    ]


def plans(options: argparse.Namespace) -> Records:
    """List the plans, or describe one in full."""
    if options.name:
        return [
            {"plan": options.name, "description": get_description(PLANS[options.name])}
        ]
    return (
        {"plan": name, "keeps_state": keeps_state(job), "purpose": get_summary(job)}
        for name, job in PLANS.items()
    )


def plan(options: argparse.Namespace) -> Records:
    """Run a plan over a folder of tables, and print its result or write it as Parquet."""
    job = PLANS[options.name]
    spark = build_session(options.master)
    if options.work and not keeps_state(job):
        raise ValueError(f"{options.name} keeps no state, so it takes no work folder")
    folders = [options.data, options.work] if options.work else [options.data]
    last_steps = {
        step: True for step in ("publish", "compact") if getattr(options, step)
    }
    if unknown := last_steps.keys() - inspect.signature(job).parameters.keys():
        raise ValueError(
            f"{options.name} has nothing to {' or '.join(sorted(unknown))}"
        )
    return _print_or_write(
        spark, lambda: job(spark, *folders, **last_steps), options.output
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ripplefeed", description=__doc__)
    parser.add_argument("--root", help="shared folder that holds the installations")
    parser.add_argument(
        "--catalog", default="main", help="first part of the installation's name"
    )
    parser.add_argument(
        "--schema", default="orders", help="second part of the installation's name"
    )
    parser.add_argument("--master", help="Spark master, if not set by spark-submit")
    parser.add_argument(
        "--publish",
        action="store_true",
        help="end each run by publishing a plain copy of its target",
    )
    parser.add_argument(
        "--verbose", action="store_true", help="log every write and run"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    add(init).add_argument(
        "--rows", type=int, default=DEFAULT_SEED_SIZE, help="number of seed orders"
    )
    add(delete).add_argument("ids", help="order ids, separated by commas")
    add(rollback).add_argument("version", type=int)
    add(run).add_argument("action", choices=ACTIONS)
    add(state).add_argument(
        "--focus", default=DEFAULT_FOCUS, help="order ids, separated by commas"
    )
    add(runs).add_argument("--last", type=int, default=10)
    querying = add(sql)
    querying.add_argument("query")
    querying.add_argument("--output", help="new folder for the result")
    watching = add(watch)
    watching.add_argument("--seconds", type=float, default=60)
    watching.add_argument(
        "--interval", type=float, default=10, help="seconds between samples"
    )
    for command in (counts, pending, audit, repair, verify, compact):
        add(command)
    add(plans).add_argument("name", nargs="?", choices=PLANS, metavar="name")
    planning = add(plan)
    planning.add_argument("name", choices=PLANS, metavar="name")
    planning.add_argument("--data", required=True, help="folder of input tables")
    planning.add_argument(
        "--work", help="folder in which the plan keeps its state between runs"
    )
    planning.add_argument(
        "--compact",
        action="store_true",
        help="end by folding the batches of the plan's state",
    )
    planning.add_argument("--output", help="new folder for the result")
    return parser


def _load_installation(
    options: argparse.Namespace, must_exist: bool = True
) -> Installation:
    if not options.root:
        raise ValueError("name the folder of the installations with --root")
    folder = resolve_namespace_path(
        Folder(build_session(options.master), options.root),
        options.catalog,
        options.schema,
    )
    installation = Installation(folder, options.publish)
    if must_exist and _get_seed_row_count(installation) is None:
        raise FileNotFoundError(
            f"there is no installation in {folder.path}; run init first"
        )
    return installation


def _get_seed_row_count(installation: Installation) -> int | None:
    return installation.source.baseline()["master_rows"]


def _generate_seed_orders(installation: Installation) -> DataFrame:
    return generate_seed_orders(
        installation.folder.spark, _get_seed_row_count(installation)
    )


def _print_or_write(
    spark: SparkSession, compute: Callable[[], DataFrame], output: str | None
) -> Records:
    """An `output` that exists is refused before anything is computed."""
    if not output:
        return _to_records(compute())
    if Folder(spark, output).exists():
        raise FileExistsError(f"{output} exists already")
    compute().write.parquet(output)
    return []


def _to_records(result: DataFrame) -> Records:
    rows = result.take(MAX_REPORT_ROWS + 1)
    if len(rows) > MAX_REPORT_ROWS:
        raise ValueError(
            f"the result has more than {MAX_REPORT_ROWS} rows, too many to print"
        )
    return (row.asDict(recursive=True) for row in rows)
