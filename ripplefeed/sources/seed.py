"""Deterministic seed orders for initializing a new source."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplefeed.schemas import INT, MONEY

# Seed data parameters: the allowed row counts and the values that each column cycles through.
SEED_SIZES = range(50, 100_001)
DEFAULT_SEED_SIZE = 1000
CUSTOMER_COUNT = 100
REGIONS = ("NSW", "VIC", "QLD", "WA")
MIN_CENTS = 2000
CENTS_STEP = 37
CENTS_CYCLE = 9800
FIRST_DATE = date(2026, 1, 1)
DAY_COUNT = 30


def generate_seed_orders(
    spark: SparkSession, size: int, allowed_sizes: range = SEED_SIZES
) -> DataFrame:
    """Generate orders with IDs 1 to `size`. Each row depends only on its ID, so a reset can regenerate any order."""
    if size not in allowed_sizes:
        raise ValueError(
            f"a seed has {allowed_sizes.start} to {allowed_sizes.stop - 1} orders, not {size}"
        )
    index = F.col("id")
    cents = MIN_CENTS + index * CENTS_STEP % CENTS_CYCLE
    return spark.range(size).select(
        (index + 1).alias("order_id"),
        F.format_string("Customer %03d", index % CUSTOMER_COUNT + 1).alias("customer"),
        F.get(F.lit(list(REGIONS)), (index % len(REGIONS)).cast(INT)).alias("region"),
        (cents * F.lit(Decimal("0.01"))).cast(MONEY).alias("amount"),
        (F.lit(FIRST_DATE) + (index % DAY_COUNT).cast(INT)).alias("order_date"),
    )
