"""Predict a shipment's delay probability at booking time."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_if, floor, lit

from freightlake.functions.rules import is_delivery
from freightlake.models.evaluation import is_held_out, report_metrics
from freightlake.models.features import (
    BOOKING_COLUMNS,
    FEATURES,
    booking_features,
    with_hashed_features,
    with_prior,
)
from freightlake.operators.keyed import drop_nulls
from freightlake.runtime.scratch import materialize

_NUM_FEATURES = 2**14
# Train until the relative change in loss falls below this tolerance, with no iteration limit.
_TOLERANCE = 1e-7
_NO_LIMIT = 2**31 - 1
# The L2 penalty acts as a Gaussian prior on each weight, so it weakens as the training set grows.
_PRIOR_PRECISION = 0.5
_ROC_BINS = 1_000


@dataclass(frozen=True)
class DelayRiskModel:
    """Logistic regression on lane, fragility, promised time, and booking hour and day."""

    _regression: LogisticRegressionModel

    @classmethod
    def fit(cls, deliveries_df: DataFrame, path: str) -> "DelayRiskModel":
        """Fit on deliveries with a non-null ``is_delayed`` and save the model to a new folder."""
        train_df = _with_features(deliveries_df).select(
            FEATURES,
            col("is_delayed").cast("double").alias("label"),
            lit(1.0).alias("weight"),
        )
        estimator = LogisticRegression(
            maxIter=_NO_LIMIT,
            tol=_TOLERANCE,
            regParam=_PRIOR_PRECISION / (deliveries_df.count() + 1),
            standardization=False,
            weightCol="weight",
        )
        estimator.fit(with_prior(train_df, _NUM_FEATURES, 0.0, 1.0)).save(path)
        return cls.load(path)

    @classmethod
    def load(cls, path: str) -> "DelayRiskModel":
        """Load a model saved by :meth:`fit`."""
        return cls(LogisticRegressionModel.load(path))

    def score(self, events_df: DataFrame) -> DataFrame:
        """Add ``delay_probability`` to a batch or stream of classified events."""
        scored_df = self._regression.transform(_with_features(events_df))
        # Round off floating-point noise caused by the completion order of training tasks.
        probability = F.round(vector_to_array(col("probability"))[1], 6)
        return scored_df.select(
            *events_df.columns, probability.alias("delay_probability")
        )


def labelled_deliveries(silver: DataFrame) -> DataFrame:
    """Return deliveries with a known outcome. ``is_test`` flags those sent in the last week."""
    deliveries_df = drop_nulls(silver, "is_delayed").where(is_delivery())
    is_test = is_held_out("kafka_timestamp", silver).alias("is_test")
    labelled_df = deliveries_df.select(
        "event_id", is_test, "is_delayed", "destination", *BOOKING_COLUMNS
    )
    # Rebalance once, or every training iteration would launch one task per Silver input split.
    return materialize(labelled_df.hint("rebalance"))


def train(silver: DataFrame, path: str) -> DelayRiskModel:
    """Fit a model to all but the last week's deliveries and save it at ``path``."""
    return DelayRiskModel.fit(labelled_deliveries(silver).where(~col("is_test")), path)


def train_and_evaluate(silver: DataFrame, path: str) -> DataFrame:
    """Train as in :func:`train` and report ROC AUC on the held-out deliveries.

    Returns every labelled delivery with its score.
    """
    labelled_df = labelled_deliveries(silver)
    scored_df = DelayRiskModel.fit(labelled_df.where(~col("is_test")), path).score(
        labelled_df
    )
    report_metrics(
        silver.sparkSession, path, roc_area=compute_roc_auc(scored_df.where("is_test"))
    )
    return scored_df.select("event_id", "is_test", "is_delayed", "delay_probability")


def compute_roc_auc(scored_df: DataFrame) -> float | None:
    """Compute ROC AUC from binned delay probabilities. Return None if either class is missing."""
    bins_df = scored_df.groupBy(floor(col("delay_probability") * _ROC_BINS)).agg(
        count_if("is_delayed"), count_if(~col("is_delayed"))
    )
    u_statistic = total_positives = cumulative_negatives = 0
    for _, positives, negatives in sorted(bins_df.collect()):
        u_statistic += positives * (cumulative_negatives + negatives / 2)
        total_positives += positives
        cumulative_negatives += negatives
    return (
        u_statistic / (total_positives * cumulative_negatives)
        if total_positives and cumulative_negatives
        else None
    )


def _with_features(events_df: DataFrame) -> DataFrame:
    # Whether the promised time is achievable depends on the lane, so each lane has its own weight.
    lane = concat("warehouse", lit(">"), "destination")
    return with_hashed_features(
        events_df, {**booking_features(), "lane": lane}, _NUM_FEATURES
    )
