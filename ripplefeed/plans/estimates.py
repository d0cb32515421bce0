"""Estimates and predictions for sizing merges and setting retention."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplefeed.functions.events import is_after_version, is_at_or_before_version
from ripplefeed.operators import sketches
from ripplefeed.operators.deletion_risk import DeletionRiskModel, get_first_inserts
from ripplefeed.operators.fold import get_deleted_order_ids
from ripplefeed.schemas import VERSION
from ripplefeed.sources.key_screen import KeyBloomFilter
from ripplefeed.sources.tables import InputTables
from ripplefeed.workspace import get_work_folder

LIFETIME_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}

# Midpoint between 0.5% (must be reported) and 0.4% (must not be); the sketch error is less than half the gap.
HEAVY_HITTER_MIN_SHARE = 0.0045


def approx_changed_keys_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct orders and customers changed per day, and the distinct orders over the trailing week.

    A merge writes one row per changed key, so this helps size daily versus weekly runs. The standard error is under 1%.
    """
    return sketches.estimate_changed_keys_per_day(InputTables(spark, data_dir).feed())


def approx_order_lifetime_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of the time until an order's first delete, per region.

    Useful for setting retention and catch-up policy. Orders that were never deleted are excluded.
    """
    return sketches.estimate_lifetime_quantiles(
        InputTables(spark, data_dir).feed(), LIFETIME_QUANTILES
    )


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers that account for roughly 0.5% or more of the change events, with estimated counts.

    These are the hot keys of any table keyed by customer. The error in each count is less than 0.1% of all events.
    """
    return sketches.find_heavy_hitter_customers(
        InputTables(spark, data_dir).feed(), HEAVY_HITTER_MIN_SHARE
    )


def approx_deleted_key_screen(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish a Bloom filter of deleted order IDs and return the orders in B's target that match it.

    To check other tables without reading the feed, open a `KeyBloomFilter` on `deleted_keys` in the work folder.
    """
    tables = InputTables(spark, data_dir)
    bloom_filter = KeyBloomFilter(get_work_folder(spark, work_dir) / "deleted_keys")
    bloom_filter.publish(get_deleted_order_ids(tables.feed()))
    return bloom_filter.flagged_orders(tables.read("target_b")).withColumnRenamed(
        "row_count", "stored_lines"
    )


def predict_order_deletion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the risk of deletion within 14 days for each order first inserted after the baseline.

    Indicates how many new rows the consumers will soon have to delete. The model is trained on events up to the
    baseline, and its only features are the region and amount of the order's first insert.
    """
    tables = InputTables(spark, data_dir)
    feed = tables.feed()
    baseline = tables.baseline_version()
    model = DeletionRiskModel.fit(feed.filter(is_at_or_before_version(baseline)))
    predictions = model.score(
        get_first_inserts(feed).filter(is_after_version(baseline))
    )
    return predictions.select("order_id", F.col(VERSION).alias("birth_version"), "risk")
