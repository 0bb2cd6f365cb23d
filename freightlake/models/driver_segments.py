"""Cluster drivers by driving style."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count_if, lit, stddev_pop

from freightlake.analytics.events import filter_moving_events
from freightlake.functions.rules import DEFAULT_LIMITS, RiskLimits
from freightlake.runtime.scratch import materialize

PROFILE_FEATURES = ("avg_speed", "high_speed_rate", "low_fuel_rate")


def driver_profiles(
    silver: DataFrame, min_events: int = 5, limits: RiskLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute ``PROFILE_FEATURES`` for each driver with at least ``min_events`` moving events."""
    speed = col("vehicle_speed_kmh")
    event_count = F.count("*")
    is_low_fuel = col("fuel_level_pct") < limits.min_fuel_pct
    profiles = (
        filter_moving_events(silver)
        .groupBy("driver_id")
        .agg(
            avg(speed).alias("avg_speed"),
            (count_if(speed > limits.max_speed_kmh) / event_count).alias(
                "high_speed_rate"
            ),
            (count_if(is_low_fuel) / event_count).alias("low_fuel_rate"),
            event_count.alias("events"),
        )
    )
    return profiles.where(col("events") >= min_events).drop("events")


def segment(profiles: DataFrame, num_segments: int = 4, seed: int = 0) -> DataFrame:
    """Assign each profile a ``segment`` using k-means on standardized features."""
    # Seeded centroid initialization depends on row order, so the order must be deterministic too.
    profiles = materialize(profiles.sortWithinPartitions(*PROFILE_FEATURES))
    count, means, stddevs = profiles.agg(
        F.count("*"),
        array(*map(avg, PROFILE_FEATURES)),
        array(*map(stddev_pop, PROFILE_FEATURES)),
    ).first()
    if not count:
        return profiles.withColumn("segment", lit(0))
    scaled = [
        (col(feature) - mean) / stddev if stddev > 1e-12 else lit(0.0)
        for feature, mean, stddev in zip(PROFILE_FEATURES, means, stddevs, strict=True)
    ]
    vectorized = profiles.withColumn("features", array_to_vector(array(*scaled)))
    estimator = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=5e-3, predictionCol="segment"
    )
    return estimator.fit(vectorized).transform(vectorized).drop("features")
