"""Predict the remaining minutes to delivery at each tracking event."""

from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from freightlake.analytics.events import latest_sent_at
from freightlake.functions.clock import minutes_between
from freightlake.functions.rules import is_delivery, is_in_progress
from freightlake.models.evaluation import is_held_out, report_metrics
from freightlake.models.features import (
    BOOKING_COLUMNS,
    FEATURES,
    booking_features,
    estimate_minutes,
    with_hashed_features,
    with_prior,
)
from freightlake.operators.asof import asof_join
from freightlake.operators.keyed import drop_nulls
from freightlake.runtime.scratch import materialize
from freightlake.schema import CREATED, EVENT_ORDER, STAGES

_OPEN_STAGES = range(1, len(STAGES))
_TIMING = ("event_timestamp", "elapsed_minutes", "estimated_delivery_minutes")
_INPUTS = ("event_id", "delivery_progress", *BOOKING_COLUMNS)
_NUM_FEATURES = 2**9
# Log-space distance from the stage median at which an example's weight drops to 0.25.
_OUTLIER_DISTANCE = 1.0
_PERCENTILE_ACCURACY = 500


@dataclass(frozen=True)
class DeliveryTimeModel:
    """Linear regression on the log ratio of remaining time to estimated delivery time."""

    _regression: LinearRegressionModel

    @classmethod
    def fit(cls, examples: DataFrame, path: str) -> "DeliveryTimeModel":
        """Train on events labelled with ``actual_minutes`` and save the model to a new directory.

        Clock errors inflate some labels to years, and reused ids shrink others to seconds. Rather
        than dropping outliers, examples get Geman-McClure weights based on their distance from
        the stage median.
        """
        stage = col("delivery_progress")
        label = log(col("actual_minutes") / estimate_minutes())
        # Binned labels have low cardinality, so their exact median is cheap and deterministic.
        medians = dict(
            examples.groupBy(stage).agg(F.median(floor(label * 10) / 10)).collect()
        )
        median = lit([medians.get(index, 0.0) for index in range(len(STAGES))])[stage]
        sqrt_weight = 1 / (1 + F.pow((label - median) / _OUTLIER_DISTANCE, 2))
        weighted = _with_features(examples).select(
            FEATURES, label.alias("label"), F.pow(sqrt_weight, 2).alias("weight")
        )
        # The normal equation solver needs only one pass over the training data.
        estimator = LinearRegression(solver="normal", regParam=1e-3, weightCol="weight")
        estimator.fit(with_prior(weighted, _NUM_FEATURES, -1.0, 0.0)).save(path)
        return cls.load(path)

    @classmethod
    def load(cls, path: str) -> "DeliveryTimeModel":
        """Load a model saved by :meth:`fit`."""
        return cls(LinearRegressionModel.load(path))

    def predict(self, events: DataFrame, max_ratio: float = 150.0) -> DataFrame:
        """Add ``predicted_minutes`` to a batch or stream of classified events.

        Predictions are capped at ``max_ratio`` times the booked estimate to guard against outliers.
        """
        ratio = least(exp("prediction"), lit(max_ratio))
        minutes = (ratio * estimate_minutes()).alias("predicted_minutes")
        return self._regression.transform(_with_features(events)).select(
            *events.columns, minutes
        )


def labelled_events(silver: DataFrame) -> DataFrame:
    """Return tracking events that precede a delivery, labelled with ``actual_minutes`` remaining.

    ``is_test`` flags events whose delivery falls in the last week.
    """
    with_delivery = asof_join(
        _filter_open_events(silver).select("shipment_id", *_INPUTS),
        silver.where(is_delivery()).select("shipment_id", "event_timestamp"),
        ["shipment_id"],
        row_time="event_timestamp",
        candidate_time="event_timestamp",
        forward=True,
        strict=True,
        name="delivery",
    )
    return drop_nulls(with_delivery, "delivery").select(
        *_INPUTS,
        is_held_out("delivery.event_timestamp", silver).alias("is_test"),
        minutes_between("event_timestamp", "delivery.event_timestamp").alias(
            "actual_minutes"
        ),
    )


def train_and_evaluate(silver: DataFrame, path: str) -> DataFrame:
    """Train on all but the last week, save the model to ``path`` and score every labelled event.

    Reports the holdout error of the model, with the booked estimate as a baseline.
    """
    examples = materialize(labelled_events(silver))
    model = DeliveryTimeModel.fit(examples.where(~col("is_test")), path)
    predictions = model.predict(examples)
    errors = compute_median_errors(predictions.where("is_test"))
    report_metrics(silver.sparkSession, path, **errors.asDict())
    return predictions.select(
        "event_id", "is_test", "actual_minutes", "predicted_minutes"
    )


def predict_arrivals(model: DeliveryTimeModel, silver: DataFrame) -> DataFrame:
    """Predict the ETA of each open shipment and flag those expected to be late.

    A delivery closes a shipment even without an event timestamp, and only a later creation event
    reopens its id. ETAs earlier than the table's latest message are clamped to that message's time.
    """
    event_time = col("event_timestamp")
    event = struct(
        *EVENT_ORDER, "status", *(c for c in _INPUTS if c not in EVENT_ORDER)
    )
    # A delivery must close its shipment even if the scanner timestamp is missing or wrong.
    delivered_at = F.max(when(is_delivery(), greatest(event_time, "kafka_timestamp")))
    created_at = F.max(when(col("status") == CREATED, event_time))
    latest = (
        silver.groupBy("shipment_id")
        .agg(
            F.max(event).alias("latest"),
            is_in_progress(created_at, delivered_at).alias("is_open"),
        )
        .where("is_open")
        .select("shipment_id", "latest.*", latest_sent_at(silver).alias("now"))
    )
    predicted_at = timestamp_seconds(
        unix_seconds(event_time) + ceil(col("predicted_minutes") * 60)
    )
    eta = greatest(predicted_at, "now")
    return model.predict(_filter_open_events(latest)).select(
        "shipment_id",
        "status",
        event_time.alias("last_event_at"),
        eta.alias("expected_at"),
        (minutes_between(event_time, eta) > _estimated_remaining_minutes()).alias(
            "is_expected_late"
        ),
    )


def compute_median_errors(predictions: DataFrame) -> Row:
    """Return the median absolute error, in minutes, of the model and of the booked estimate."""
    estimates = {
        "model_error": col("predicted_minutes"),
        "booked_error": _estimated_remaining_minutes(),
    }
    errors = {
        name: F.abs(estimate - col("actual_minutes"))
        for name, estimate in estimates.items()
    }
    return predictions.agg(
        *(
            percentile_approx(errors[name], 0.5, _PERCENTILE_ACCURACY).alias(name)
            for name in errors
        )
    ).first()


def _filter_open_events(events: DataFrame) -> DataFrame:
    return drop_nulls(events, *_TIMING).where(
        col("delivery_progress").isin(*_OPEN_STAGES)
    )


def _estimated_remaining_minutes() -> Column:
    return col("estimated_delivery_minutes").cast("long") - col("elapsed_minutes")


def _with_features(events: DataFrame) -> DataFrame:
    stage = col("delivery_progress")
    log_elapsed_ratio = log(
        (greatest("elapsed_minutes", lit(0)) + 1.0) / estimate_minutes()
    )
    # Pace is more predictive in later stages, so each stage gets its own coefficient.
    pace = {
        f"pace_{n}": when(stage == n, log_elapsed_ratio).otherwise(0.0)
        for n in _OPEN_STAGES
    }
    features = {**booking_features(), "stage": stage.cast("string"), **pace}
    return with_hashed_features(events, features, _NUM_FEATURES)
