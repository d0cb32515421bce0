"""Registry of plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ripplefeed.plans import (
    checks,
    consumers,
    estimates,
    history,
    propagation,
    reports,
    runs,
    source,
    streams,
)

Plan = Callable[..., DataFrame]

PLANS: dict[str, Plan] = {
    name: plan
    for module in (
        consumers,
        source,
        propagation,
        reports,
        checks,
        history,
        streams,
        runs,
        estimates,
    )
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}


def get_summary(plan: Plan) -> str:
    """Return the first line of the plan's docstring."""
    return inspect.getdoc(plan).splitlines()[0]


def get_description(plan: Plan) -> str:
    """Return the plan's full docstring as a single line."""
    return " ".join(inspect.getdoc(plan).split())


def keeps_state(plan: Plan) -> bool:
    """Return whether the plan persists state from which a later run can resume."""
    return "work_dir" in inspect.signature(plan).parameters
