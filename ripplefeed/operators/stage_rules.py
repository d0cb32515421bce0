"""Expected metric values for each stage of a delete check.

The check deletes one order and then runs consumer A, consumer B, both, and a reset. The same rules validate both
running checks and saved ones.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import Column

Number = TypeVar("Number", int, Column)

STAGES = ("baseline", "deleted", "a_run", "b_run", "noop", "reset")


@dataclass(frozen=True)
class ExpectedMetric:
    """An expected value: `factor * (metric from an earlier stage) + offset`, or just `offset` if `stage` is None."""

    stage: str | None = None
    metric: str | None = None
    factor: int = 1
    offset: int = 0

    def value(self, get_metric: Callable[[str, str], Number]) -> Number | int:
        """Compute the expected value, using `get_metric(stage, metric)` to look up the observed value it depends on."""
        return (
            self.offset
            if self.stage is None
            else self.factor * get_metric(self.stage, self.metric) + self.offset
        )


def build_stage_rules(
    num_deleted: int = 1, num_restored: int = 1
) -> dict[str, dict[str, ExpectedMetric]]:
    """Build the expected metrics per stage for a check that deletes and restores the given numbers of orders."""

    def expect_row_count(
        order_delta: int = 0, rows_per_order: int = 1
    ) -> ExpectedMetric:
        return ExpectedMetric(
            "baseline", "source_rows", rows_per_order, rows_per_order * order_delta
        )

    def expect_table_counts(
        source_delta: int, target_delta: int
    ) -> dict[str, ExpectedMetric]:
        return {
            "source_rows": expect_row_count(source_delta),
            "a_rows": expect_row_count(target_delta),
            "b_rows": expect_row_count(target_delta, rows_per_order=2),
        }

    def expect_new_events(
        since_stage: str, **event_counts: int
    ) -> dict[str, ExpectedMetric]:
        ledger_deltas = {
            f"{consumer}_total_events": count
            for consumer, count in event_counts.items()
        }
        return {
            metric: ExpectedMetric(since_stage, metric, offset=count)
            for metric, count in ledger_deltas.items()
        }

    net_deleted = num_deleted - num_restored
    num_changes = num_deleted + num_restored
    return {
        "baseline": expect_table_counts(0, 0),
        "deleted": {
            **expect_table_counts(-num_deleted, 0),
            "source_round_events": ExpectedMetric(offset=num_deleted),
        },
        "a_run": {
            "a_rows": expect_row_count(-num_deleted),
            "b_rows": expect_row_count(rows_per_order=2),
            **expect_new_events("baseline", a=num_deleted, b=0),
        },
        "b_run": {
            "b_rows": expect_row_count(-num_deleted, rows_per_order=2),
            **expect_new_events("baseline", b=num_deleted),
        },
        "noop": expect_new_events("b_run", a=0, b=0),
        "reset": {
            **expect_table_counts(-net_deleted, -net_deleted),
            **expect_new_events("baseline", a=num_changes, b=num_changes),
        },
    }
