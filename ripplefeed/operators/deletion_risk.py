"""A model that predicts which new orders will be deleted soon."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripplefeed.functions.events import DELETE, INSERT, has_change_type
from ripplefeed.functions.times import SECONDS_PER_DAY, seconds_between
from ripplefeed.operators.fold import get_effective_deletes
from ripplefeed.operators.skew import salted_join
from ripplefeed.schemas import COMMIT_TIME, VERSION
from ripplefeed.workspace import materialize

HORIZON_SECONDS = 14 * SECONDS_PER_DAY
# Smoothing: pseudo-count of deletes added to each region at the overall rate, to shrink rare regions toward that rate.
PRIOR_DELETES = 2.0
# L2 regularization strength, expressed as a number of orders.
PRIOR_STRENGTH = 2.0
TYPICAL_AMOUNT = 100


def get_first_inserts(feed: DataFrame) -> DataFrame:
    """Return the version, commit time and model inputs of each order's first insert."""
    first_insert = F.min(F.struct(VERSION, COMMIT_TIME, "region", "amount"))
    return (
        feed.filter(has_change_type(INSERT))
        .groupBy("order_id")
        .agg(first_insert.alias("birth"))
        .select("order_id", "birth.*")
    )


def label_first_inserts(feed: DataFrame) -> DataFrame:
    """Return first inserts whose full horizon is covered by the feed, with `label` 1 if deleted within the horizon."""
    last_commit_time = feed.agg(F.max(COMMIT_TIME)).scalar()
    inserts = get_first_inserts(feed).withColumnsRenamed(
        {VERSION: "birth_version", COMMIT_TIME: "born_at"}
    )
    fully_observed = inserts.filter(
        seconds_between(F.col("born_at"), last_commit_time) >= HORIZON_SECONDS
    )
    deletes = get_effective_deletes(
        feed.filter(has_change_type(INSERT, DELETE)), [COMMIT_TIME]
    )
    age_seconds = seconds_between(F.col("born_at"), F.col(COMMIT_TIME))
    deleted_within_horizon = (F.col(VERSION) > F.col("birth_version")) & (
        age_seconds <= HORIZON_SECONDS
    )
    return (
        fully_observed.join(deletes, "order_id", "left")
        .groupBy(*fully_observed.columns)
        .agg((F.count_if(deleted_within_horizon) > 0).cast("double").alias("label"))
    )


@dataclass(frozen=True)
class DeletionRiskModel:
    """A logistic regression on an order's initial amount and the `region_effect` of its region.

    `regions` holds the effect for each `region_name` seen in training: its log-odds of deletion minus the overall
    log-odds.
    """

    regions: DataFrame
    weights: Sequence[float]
    intercept: float

    @classmethod
    def fit(cls, history: DataFrame) -> "DeletionRiskModel":
        """Fit the model on `history`.

        Orders with the same features and label are aggregated into one weighted row, so `history` is scanned only
        once. Unless the training data contains both classes, every order gets the same risk.
        """
        feature_columns = _feature_columns()
        counts = materialize(
            label_first_inserts(history)
            .withColumns(feature_columns)
            .groupBy(*feature_columns, "label")
            .count()
        )
        num_orders, num_deleted = counts.selectExpr(
            "zeroifnull(sum(count))", "zeroifnull(sum(count * label))"
        ).first()
        if num_deleted in (0, num_orders):
            empty_regions = counts.select(
                "region_name", F.lit(0.0).alias("region_effect")
            ).limit(0)
            return cls(
                empty_regions,
                weights=(),
                intercept=math.log((num_deleted + 1) / (num_orders - num_deleted + 1)),
            )

        overall_odds = num_deleted / (num_orders - num_deleted)
        positives = F.expr("sum(count * label)")
        negatives = F.expr("sum(count * (1 - label))")
        region_effect = F.log(
            (positives + PRIOR_DELETES) / (negatives * overall_odds + PRIOR_DELETES)
        )
        regions = materialize(
            counts.groupBy("region_name").agg(region_effect.alias("region_effect"))
        )
        estimator = LogisticRegression(
            weightCol="count",
            regParam=PRIOR_STRENGTH / num_orders,
            standardization=False,
            tol=1e-4,
        )
        train_df = counts.join(regions, "region_name").withColumn(
            "features", array_to_vector(F.array(*_features()))
        )
        model = estimator.fit(train_df)
        return cls(regions, model.coefficients.toArray().tolist(), model.intercept)

    def score(self, new_orders: DataFrame) -> DataFrame:
        """Add `risk`, the probability of deletion within the prediction horizon."""
        terms = (
            weight * feature
            for weight, feature in zip(self.weights, _features(), strict=False)
        )
        risk = 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))
        with_features = materialize(new_orders.withColumns(_feature_columns()))
        with_effects = salted_join(
            with_features, self.regions, ["region_name"], "order_id", "left"
        )
        return with_effects.select(*new_orders.columns, risk.alias("risk"))


def _feature_columns() -> dict[str, Column]:
    amount = F.col("amount")
    return {
        "region_name": F.coalesce(
            F.translate(F.trim("region"), ascii_uppercase, ascii_lowercase),
            F.lit("MISSING"),
        ),
        "amount_kind": F.when(amount.isNull(), "missing")
        .when(amount > 0, "positive")
        .otherwise("not positive"),
        "log_amount": F.when(
            amount > 0, F.round(F.log10(amount / TYPICAL_AMOUNT), 1)
        ).otherwise(0.0),
    }


def _features() -> list[Column]:
    indicators = [
        (F.col("amount_kind") == kind).cast("double")
        for kind in ("missing", "not positive")
    ]
    return [F.zeroifnull("region_effect"), *indicators, F.col("log_amount")]
