"""Column expressions for filtering change events and determining their precedence.

Nearly every job uses these expressions many times, so each is parsed from SQL text in a single call to the JVM.
"""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from ripplefeed.schemas import CHANGE_TYPE, VERSION

# Change feed event types.
INSERT = "insert"
PREIMAGE = "update_preimage"
POSTIMAGE = "update_postimage"
DELETE = "delete"
CHANGE_TYPES = (INSERT, PREIMAGE, POSTIMAGE, DELETE)


def has_change_type(*change_types: str) -> Column:
    """Return whether the event has one of the given change types, or null if its type is null."""
    return F.expr(f"{CHANGE_TYPE} IN ({', '.join(map(repr, change_types))})")


def is_delete() -> Column:
    """Return whether the event is a delete, or null if its type is null."""
    return has_change_type(DELETE)


def is_effective() -> Column:
    """Return whether the event can affect a row's state. Preimages and events with a null type cannot."""
    return F.expr(f"{CHANGE_TYPE} IS NOT NULL AND {CHANGE_TYPE} != '{PREIMAGE}'")


def is_after_version(version: int | None) -> Column:
    """Return whether the event is newer than `version`. None means before the first commit."""
    return F.lit(True) if version is None else F.expr(f"{VERSION} > {version:d}")


def is_at_or_before_version(version: int | None) -> Column:
    """Return whether the event is at or before `version`; the negation of `is_after_version`."""
    return F.lit(False) if version is None else F.expr(f"{VERSION} <= {version:d}")


def is_after_any_version(versions: Collection[int | None]) -> Column:
    """Return whether the event is newer than at least one of `versions`."""
    return is_after_version(None if None in versions else min(versions))


def ranked_event(*values: Column | str) -> Column:
    """Return the event as a struct that sorts by precedence, with `values` as additional fields.

    The higher version takes precedence. Within a version, a non-delete ranks above a delete, because an overwrite is
    recorded as a delete and an insert. Remaining ties go to the lexicographically greater change type.
    """
    return F.struct(
        VERSION,
        F.expr(f"{CHANGE_TYPE} != '{DELETE}' AS keeps_row"),
        CHANGE_TYPE,
        *values,
    )


def latest_event(*values: Column | str, among: Column | None = None) -> Column:
    """Aggregate: return the group's latest effective event as a `ranked_event` struct, or null if it has none."""
    return F.max(F.when(_effective_event_filter(among), ranked_event(*values)))


def is_live_after_events(among: Column | None = None) -> Column:
    """Aggregate: return whether the group's latest effective event exists and is not a delete.

    This needs only two numbers per group, so Spark can use hash aggregation, whereas `latest_event` requires a sort.
    """
    is_eligible = _effective_event_filter(among)
    max_version = F.max(F.when(is_eligible, F.expr(VERSION)))
    max_upsert_version = F.max(
        F.when(
            is_eligible,
            F.expr(f"CASE WHEN {CHANGE_TYPE} != '{DELETE}' THEN {VERSION} END"),
        )
    )
    return F.coalesce(max_upsert_version == max_version, F.lit(False))


def is_live_event(event_col: str) -> Column:
    """Return whether the `ranked_event` struct in `event_col` is non-null and leaves its row live."""
    return F.expr(f"{event_col}.keeps_row IS TRUE")


def _effective_event_filter(among: Column | None) -> Column:
    return is_effective() if among is None else is_effective() & among
