"""Monitor the state and lag of long-running consumers as commits arrive."""

import time
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql.streaming import StreamingQuery

from ripplefeed.folder import Folder
from ripplefeed.functions.times import utc_now
from ripplefeed.schemas import BIGINT, INT, TEXT, UTC_TIME, schema_of
from ripplefeed.sources.change_log import ChangeLog
from ripplefeed.sources.journal import Journal
from ripplefeed.streaming.consumer import Consumer

CATCHING_UP = "catching_up"
CAUGHT_UP = "caught_up"
FAILED = "failed"
STOPPED = "stopped"

SAMPLE_SCHEMA = schema_of(
    sample_number=INT,
    observed_at=UTC_TIME,
    consumer=TEXT,
    run_state=TEXT,
    source_version=BIGINT,
    position=BIGINT,
    pending_events=BIGINT,
    ledger_rows=BIGINT,
    target_rows=BIGINT,
)


class LiveMonitor:
    """Runs streaming consumers on a feed and writes their metrics to `series`, one row per sample and consumer."""

    def __init__(
        self,
        folder: Folder,
        feed: ChangeLog,
        consumers: Iterable[Consumer],
        interval_seconds: float = 10,
    ):
        self.feed = feed
        self.consumers = list(consumers)
        self.interval_seconds = interval_seconds
        self.series = Journal(folder, SAMPLE_SCHEMA)
        self._queries: dict[str, StreamingQuery] = {}

    @contextmanager
    def running(self) -> Iterator[None]:
        """Run the consumers until the context exits, and take a final sample after they stop."""
        interval = f"{int(self.interval_seconds * 1000)} milliseconds"
        try:
            with ExitStack() as stack:
                for consumer in self.consumers:
                    changes = self.feed.stream(consumer.start_version())
                    self._queries[consumer.name] = stack.enter_context(
                        consumer.following(changes, interval)
                    )
                yield
        finally:
            self.sample()

    def watch(self) -> None:
        """Sample at every interval until no consumer is still catching up."""
        while any(row["run_state"] == CATCHING_UP for row in self.sample()):
            time.sleep(self.interval_seconds)

    def sample(self) -> list[dict[str, object]]:
        """Record one metrics sample and return its rows."""
        common_fields = {
            "sample_number": self.series.count() + 1,
            "observed_at": utc_now(),
        }
        rows = [
            {**common_fields, **self._observe(consumer)} for consumer in self.consumers
        ]
        self.series.append(*rows)
        return rows

    def _observe(self, consumer: Consumer) -> dict[str, object]:
        # Retry if a batch commits between reads, so the position and ledger row count are consistent.
        ledger_rows = None
        while ledger_rows != (current_count := consumer.ledger.row_count()):
            ledger_rows = current_count
            position = consumer.position()
        pending_events = self.feed.count_since(position)
        return {
            "consumer": consumer.name,
            "run_state": self._run_state(consumer, pending_events),
            "source_version": self.feed.last_version(),
            "position": position,
            "pending_events": pending_events,
            "ledger_rows": ledger_rows,
            "target_rows": consumer.target.row_count(),
        }

    def _run_state(self, consumer: Consumer, pending_events: int) -> str:
        query = self._queries.get(consumer.name)
        if query is None or not query.isActive:
            return FAILED if query and query.exception() else STOPPED
        return (
            CATCHING_UP
            if pending_events or consumer.unapplied_segments()
            else CAUGHT_UP
        )
