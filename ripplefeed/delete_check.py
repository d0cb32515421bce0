"""End-to-end check on persisted tables that a delete propagates to each consumer when, and only when, it runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripplefeed.installation import Installation
from ripplefeed.operators.observation import METRICS
from ripplefeed.operators.stage_rules import STAGES, build_stage_rules
from ripplefeed.schemas import BIGINT, TEXT, schema_of
from ripplefeed.sources.journal import Journal

PROBE_ORDER_ID = 42
OBSERVATION_SCHEMA = schema_of(stage=TEXT, **dict.fromkeys(METRICS, BIGINT))


class CheckFailed(AssertionError):
    """Raised when a count does not match the expected value for its stage."""


class DeletePropagationCheck:
    """Deletes one order and validates the counts at each stage: both consumer runs, a no-op run and a reset."""

    def __init__(
        self,
        installation: Installation,
        master: DataFrame,
        order_id: int = PROBE_ORDER_ID,
    ):
        self.installation = installation
        self.master = master
        self.order_id = order_id
        checks_dir = installation.folder / "checks"
        self.observations = Journal(
            checks_dir / f"{len(checks_dir.names()) + 1:06d}", OBSERVATION_SCHEMA
        )
        self._seen: dict[str, dict[str, int]] = {}

    def run(self) -> DataFrame:
        """Run the check and return its observations, also saved as JSON. The final reset runs even if a stage fails."""
        self.installation.run("reset", self.master)
        is_probe = F.col("order_id") == self.order_id
        deleted_count = self.installation.source.rows().filter(is_probe).count()
        restored_count = self.master.filter(is_probe).count()
        try:
            self._observe("baseline")
            self.installation.delete(str(self.order_id))
            self._observe("deleted", deleted_count)
            # Run A before B to verify that B's tables stay unchanged until B runs.
            for stage, action in (("a_run", "a"), ("b_run", "b"), ("noop", "both")):
                self.installation.run(action)
                self._observe(stage, deleted_count)
        finally:
            self.installation.run("reset", self.master)
        self._observe("reset", deleted_count, restored_count)
        return self.observations.read().orderBy(
            F.array_position(F.lit(list(STAGES)), F.col("stage"))
        )

    def _observe(
        self, stage: str, deleted_count: int = 0, restored_count: int = 0
    ) -> None:
        counts = self._seen[stage] = self.installation.metrics()
        self.observations.append({"stage": stage, **counts})
        for metric, rule in build_stage_rules(deleted_count, restored_count)[
            stage
        ].items():
            expected = rule.value(
                lambda ref_stage, ref_metric: self._seen[ref_stage][ref_metric]
            )
            if counts[metric] != expected:
                raise CheckFailed(
                    f"at stage {stage}, {metric} is {counts[metric]} instead of {expected}"
                )
