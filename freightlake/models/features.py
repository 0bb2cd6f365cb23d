"""Model features available at booking time."""

from collections.abc import Mapping

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    log,
    timestamp_seconds,
    unix_seconds,
    weekday,
    when,
)

from freightlake.functions.clock import utc_date, utc_hour

FEATURES = "features"

# Event columns required by :func:`booking_features`.
BOOKING_COLUMNS = (
    "warehouse",
    "is_fragile",
    "event_timestamp",
    "elapsed_minutes",
    "estimated_delivery_minutes",
)

_DEFAULT_ESTIMATE_MINUTES = 720
_HOURS_PER_DAYPART = 4
_PRIOR_WEIGHT = 0.01


def estimate_minutes() -> Column:
    """Return the estimated delivery minutes, or a default if null or non-positive."""
    estimate = col("estimated_delivery_minutes")
    return when(estimate > 0, estimate).otherwise(_DEFAULT_ESTIMATE_MINUTES)


def booking_features() -> dict[str, Column]:
    """Derive booking features from an event. String features are categorical."""
    elapsed_seconds = col("elapsed_minutes").cast("long") * 60
    booked_at = timestamp_seconds(unix_seconds("event_timestamp") - elapsed_seconds)
    return {
        "warehouse": col("warehouse"),
        "fragile": col("is_fragile").cast("string"),
        "weekday": weekday(utc_date(booked_at)).cast("string"),
        "daypart": floor(utc_hour(booked_at) / _HOURS_PER_DAYPART).cast("string"),
        "log_estimate": log(estimate_minutes() / _DEFAULT_ESTIMATE_MINUTES),
    }


def with_hashed_features(
    df: DataFrame, features: Mapping[str, Column], num_features: int
) -> DataFrame:
    """Hash ``features`` into a vector of length ``num_features``, in batch or streaming mode.

    Feature hashing needs no vocabulary, so the model does not grow with the data, and null or
    unseen values need no special handling.
    """
    columns = {f"_input_{name}": value for name, value in features.items()}
    hasher = FeatureHasher(
        inputCols=list(columns), outputCol=FEATURES, numFeatures=num_features
    )
    return hasher.transform(df.withColumns(columns)).drop(*columns)


def with_prior(examples: DataFrame, num_features: int, *labels: float) -> DataFrame:
    """Append one pseudo-observation per ``label``, with a zero vector and negligible ``weight``.

    These determine the prediction when the training set is empty or has only one distinct label.
    """
    prior = examples.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(labels))).alias("label"), lit(_PRIOR_WEIGHT).alias("weight")
    )
    return examples.unionByName(
        with_hashed_features(prior, {"nothing": lit(0.0)}, num_features)
    )
