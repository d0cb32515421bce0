"""Schema and record type for a consumer's run log."""

from dataclasses import dataclass
from datetime import datetime

from ripplefeed.schemas import BIGINT, INT, TEXT, UTC_TIME, schema_of

RUN_LOG = schema_of(
    consumer=TEXT,
    run_number=INT,
    started_at=UTC_TIME,
    from_version=BIGINT,
    end_version=BIGINT,
    first_version=BIGINT,
    events_read=BIGINT,
    ledger_segments=BIGINT,
    target_segments=BIGINT,
    outcome=TEXT,
    duration_ms=BIGINT,
    message=TEXT,
)


@dataclass
class RunReport:
    """Metrics and outcome of a single consumer run.

    `from_version` and `end_version` are the consumer's position before and after the run, and `first_version` is the
    lowest version read. `ledger_segments` and `target_segments` are each table's segment count after the run.

    `outcome` is 'success', 'failed' (with the error in `message`), 'canceled' (interrupted) or 'killed'. A killed
    run cannot log itself. If it appended events, the next run writes its entry, using the detection time as
    `started_at` and leaving the duration unset.
    """

    consumer: str
    run_number: int
    started_at: datetime
    from_version: int | None
    end_version: int | None = None
    first_version: int | None = None
    events_read: int = 0
    ledger_segments: int = 0
    target_segments: int = 0
    outcome: str = "canceled"
    duration_ms: int | None = None
    message: str | None = None
