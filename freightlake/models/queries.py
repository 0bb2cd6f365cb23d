"""Queries that run the models on input datasets. Fitted models are saved in the scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from freightlake.models import anomalies, delay_risk, delivery_time, volume_forecast
from freightlake.models.driver_segments import driver_profiles, segment
from freightlake.runtime.scratch import materialize, scratch_folder
from freightlake.sources.datasets import SILVER, Inputs


def delay_risk_model(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Train and save the delay model; return the delay probability for every past delivery."""
    path = f"{scratch_folder(spark)}/delay_risk"
    return delay_risk.train_and_evaluate(SILVER.read(spark, inputs), path)


def delivery_time_model(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Train and save the remaining-time model; return a prediction for every labelled event."""
    path = f"{scratch_folder(spark)}/delivery_time"
    return delivery_time.train_and_evaluate(SILVER.read(spark, inputs), path)


def open_shipment_eta(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Train on the full history and predict the ETA of every open shipment."""
    silver = SILVER.read(spark, inputs)
    examples = materialize(delivery_time.labelled_events(silver))
    model = delivery_time.DeliveryTimeModel.fit(
        examples, f"{scratch_folder(spark)}/delivery_time"
    )
    return delivery_time.predict_arrivals(model, silver)


def daily_volume_forecast(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return forecast and actual new shipments per warehouse and day for the last week."""
    return volume_forecast.backtest_week(SILVER.read(spark, inputs))


def driver_segments(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Cluster drivers into four segments by average speed, speeding rate and low-fuel rate."""
    return segment(driver_profiles(SILVER.read(spark, inputs)))


def telemetry_anomalies(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return readings that are anomalous for their vehicle, regardless of fixed thresholds."""
    return anomalies.find_anomalies(SILVER.read(spark, inputs))
