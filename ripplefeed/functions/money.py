"""Exact decimal arithmetic on monetary amounts. Results are rounded to cents, with ties away from zero (HALF_UP)."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ripplefeed.schemas import INT, MONEY, MONEY_TOTAL

TAX_FACTOR = Decimal("1.10")


def with_tax(amount: Column) -> Column:
    """Return the amount including tax, or null on overflow so that a single order cannot fail a consumer."""
    return (amount * F.lit(TAX_FACTOR)).try_cast(MONEY)


def split_amount_evenly(amount: Column, num_parts: Column) -> Column:
    """Return one of `num_parts` equal shares. Shares are rounded identically, so they may not sum to the amount."""
    return (amount / num_parts).cast(MONEY)


def count_required_parts(amount: Column, part_size: int, max_parts: int) -> Column:
    """Return `ceil(amount / part_size)` clamped between 1 and `max_parts`, or 1 for a null amount."""
    return F.least(
        F.greatest(F.ceil(amount / part_size), F.lit(1)), F.lit(max_parts)
    ).cast(INT)


def total(amount: Column) -> Column:
    """Aggregate: return the exact sum of the non-null amounts, or 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL)
