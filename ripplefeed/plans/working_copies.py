"""Installations that resume from a data directory's tables, reading them in place and writing only to `work_dir`."""

from functools import partial

from ripplefeed.installation import Installation
from ripplefeed.session import run_concurrently
from ripplefeed.sources.tables import InputTables
from ripplefeed.streaming.consumer import Consumer
from ripplefeed.workspace import get_work_folder


def create_consumer(
    name: str, tables: InputTables, work_dir: str | None, publish: bool = False
) -> Consumer:
    """Create a consumer that is independent of the stored ledgers and targets."""
    return Installation(get_work_folder(tables.spark, work_dir), publish).consumers[
        name
    ]


def load_stored_consumer(
    name: str, tables: InputTables, work_dir: str | None, publish: bool = False
) -> Consumer:
    """Return a consumer that resumes from its stored ledger and target."""
    return take_over(create_consumer(name, tables, work_dir, publish), tables)


def create_installation_from_feed(
    tables: InputTables, work_dir: str | None, version: int | None = None
) -> Installation:
    """Create an installation with new consumers whose source resumes from the stored feed, or `version` if higher."""
    installation = Installation(get_work_folder(tables.spark, work_dir))
    installation.source.create(tables.path("order_feed"), version)
    return installation


def create_installation_from_tables(
    tables: InputTables, work_dir: str | None
) -> Installation:
    """Create an installation that resumes from the stored feed, ledgers and targets."""
    installation = Installation(get_work_folder(tables.spark, work_dir))
    run_concurrently(
        tables.spark,
        [
            partial(take_over, consumer, tables)
            for consumer in installation.consumers.values()
        ],
    )
    # A ledger can contain commits that are missing from the feed, and their versions must not be reused.
    max_consumed_version = max(
        consumer.position() or 0 for consumer in installation.consumers.values()
    )
    installation.source.create(tables.path("order_feed"), max_consumed_version)
    return installation


def take_over(consumer: Consumer, tables: InputTables) -> Consumer:
    """Initialize the consumer from its stored ledger and target."""
    consumer.take_over(
        tables.path(f"ledger_{consumer.name}"), tables.path(f"target_{consumer.name}")
    )
    return consumer
