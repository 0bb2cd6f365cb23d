"""Detect anomalous telemetry readings against per-vehicle baselines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    lit,
    nanvl,
    percentile_approx,
    struct,
    when,
)

from freightlake.analytics.events import group_ordered_events
from freightlake.functions.clock import hours_between
from freightlake.functions.rules import NORMAL
from freightlake.operators.keyed import drop_nulls, union_all
from freightlake.operators.ordered import previous_row
from freightlake.operators.skew import skew_join
from freightlake.runtime.scratch import materialize

# Maps each measure to its fixed-threshold risk column and minimum spread (the sensor resolution).
_MEASURES = {
    "temperature_c": ("temperature_risk", 0.5),
    "vehicle_speed_kmh": ("speed_risk", 2.0),
    "fuel_pct_per_hour": ("fuel_risk", 1.0),
}
_IDENTITY_COLUMNS = ("event_id", "vehicle_id", "shipment_id", "event_timestamp")
# Interdecile range (p90 - p10) of a normal distribution, in standard deviations.
_DECILE_SPAN = 2.563
_RANK_ACCURACY = 1_000


def extract_telemetry(silver: DataFrame) -> DataFrame:
    """Extract the measures of each event with a vehicle id, setting uninformative values to null.

    Speed is null for a stationary vehicle, as it does not reflect driving behaviour. Fuel level
    fluctuates all day, so the consumption rate since the previous reading is used instead. The rate
    is null after refuelling.
    """
    speed = col("vehicle_speed_kmh")
    fuel_used = col("before.fuel_level_pct").cast("double") - col("fuel_level_pct")
    # The gauge reports whole percentage points, too coarse for a rate over less than an hour.
    elapsed_hours = greatest(
        hours_between("before.event_timestamp", "event_timestamp"), lit(1)
    )
    previous_reading = previous_row("fuel_level_pct", "event_timestamp")
    timestamped_df = (
        group_ordered_events(silver, "vehicle_id").scan(before=previous_reading).rows
    )
    null_timestamp_df = drop_nulls(silver, "vehicle_id").where(
        col("event_timestamp").isNull()
    )
    return union_all([timestamped_df, null_timestamp_df]).select(
        *_IDENTITY_COLUMNS,
        nanvl("temperature_c", lit(None)).alias("temperature_c"),
        when(speed > 0, speed).cast("double").alias("vehicle_speed_kmh"),
        when(fuel_used >= 0, fuel_used / elapsed_hours).alias("fuel_pct_per_hour"),
        *(risk_column for risk_column, _ in _MEASURES.values()),
    )


def compute_vehicle_baselines(
    readings_df: DataFrame, min_readings: int = 12
) -> DataFrame:
    """Compute each vehicle's ``typical`` value and ``spread`` per measure.

    These use the median and interdecile range, which are robust to outliers. Measures with fewer
    than ``min_readings`` fall back to the fleet-wide baseline, flagged by ``is_fleet_baseline``.
    """

    def build_baseline(measure: str, is_fleet: bool) -> Column:
        deciles = percentile_approx(measure, [0.1, 0.5, 0.9], _RANK_ACCURACY)
        spread = greatest(
            (deciles[2] - deciles[0]) / _DECILE_SPAN, lit(_MEASURES[measure][1])
        )
        fleet_flag = lit(is_fleet).alias("is_fleet_baseline")
        return struct(deciles[1].alias("typical"), spread.alias("spread"), fleet_flag)

    def build_vehicle_baseline(measure: str) -> Column:
        baseline = when(count(measure) >= min_readings, build_baseline(measure, False))
        return baseline.alias(f"usual_{measure}")

    def apply_fleet_fallback(measure: str) -> Column:
        return coalesce(
            f"usual_{measure}", readings_df.agg(build_baseline(measure, True)).scalar()
        )

    baselines_df = readings_df.groupBy("vehicle_id").agg(
        *map(build_vehicle_baseline, _MEASURES)
    )
    return baselines_df.withColumns(
        {f"usual_{measure}": apply_fleet_fallback(measure) for measure in _MEASURES}
    )


def flag_anomalies(
    readings_df: DataFrame, baselines_df: DataFrame, threshold: float = 3.5
) -> DataFrame:
    """Return one row per reading more than ``threshold`` spreads from its vehicle's baseline.

    ``score`` is the signed robust z-score. ``missed_by_limits`` flags readings that the fixed risk
    thresholds class as normal, such as a refrigerated truck at room temperature or siphoned fuel.
    """

    def score_measure(measure: str, risk_column: str) -> Column:
        baseline = col(f"usual_{measure}")
        return struct(
            lit(measure).alias("measure"),
            col(measure).alias("reading"),
            baseline["typical"].alias("typical"),
            baseline["is_fleet_baseline"].alias("is_fleet_baseline"),
            ((col(measure) - baseline["typical"]) / baseline["spread"]).alias("score"),
            (col(risk_column) == NORMAL).alias("missed_by_limits"),
        )

    scores = array(
        *(
            score_measure(measure, risk_column)
            for measure, (risk_column, _) in _MEASURES.items()
        )
    )
    scored_df = skew_join(readings_df, baselines_df, ["vehicle_id"]).select(
        *_IDENTITY_COLUMNS, inline(scores)
    )
    return scored_df.where(F.abs("score") > threshold)


def find_anomalies(silver: DataFrame) -> DataFrame:
    """Compute baselines from a table and flag anomalous readings in that same table."""
    readings_df = materialize(extract_telemetry(silver))
    return flag_anomalies(
        readings_df, materialize(compute_vehicle_baselines(readings_df))
    )
