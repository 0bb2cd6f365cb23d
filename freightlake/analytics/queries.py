"""Query entry points that run the reports on the input datasets."""

from pyspark.sql import DataFrame, SparkSession

from freightlake.analytics import fleet, lifecycle, network, sketches, warehouses
from freightlake.plans.sandbox import empty_lakehouse
from freightlake.sources.datasets import BRONZE, SILVER, Inputs


def shipment_elapsed(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each event's time since shipment start and the drift in the sender's reported time."""
    return lifecycle.compute_elapsed_time(SILVER.read(spark, inputs))


def status_transitions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Validate each event against the expected status sequence."""
    return lifecycle.build_status_transitions(SILVER.read(spark, inputs))


def shipment_state(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each shipment's furthest status and whether it is still active."""
    return lifecycle.compute_current_states(SILVER.read(spark, inputs))


def shipment_milestones(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each shipment's first timestamp per stage and its delivery duration."""
    return lifecycle.compute_milestones(SILVER.read(spark, inputs))


def shipment_journeys(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Split reused shipment ids into journeys and return their status paths."""
    return lifecycle.split_journeys(SILVER.read(spark, inputs))


def overdue_shipments(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return undelivered shipments that are past their estimated delivery time."""
    return lifecycle.find_overdue_shipments(SILVER.read(spark, inputs))


def temperature_excursions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the periods when a shipment was too cold or too hot."""
    return lifecycle.detect_temperature_excursions(SILVER.read(spark, inputs))


def stage_dwell_times(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return dwell times between statuses for each warehouse."""
    return warehouses.compute_dwell_times(SILVER.read(spark, inputs))


def delivery_funnel(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the delivery funnel for each warehouse's weekly shipment cohorts."""
    return warehouses.compute_delivery_funnel(SILVER.read(spark, inputs))


def daily_backlog(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each warehouse's open shipment count at the end of each day."""
    return warehouses.compute_daily_backlog(SILVER.read(spark, inputs))


def delay_onset(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count each warehouse's shipments by the status in which they were first delayed."""
    return warehouses.compute_delay_onset(SILVER.read(spark, inputs))


def delivery_survival_curve(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate each warehouse's share of shipments still undelivered after each hour."""
    return warehouses.estimate_survival_curve(SILVER.read(spark, inputs))


def risk_cube(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return delay and risk counts by warehouse, destination and fragility, with subtotals."""
    return warehouses.build_risk_cube(SILVER.read(spark, inputs))


def warehouse_rolling_kpi(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each warehouse's volume and delay rate over a rolling 7-day window."""
    return warehouses.compute_rolling_kpi(SILVER.read(spark, inputs))


def driver_speeding_ranking(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the top ten drivers per warehouse by speeding rate."""
    return fleet.rank_speeding_drivers(SILVER.read(spark, inputs))


def vehicle_refuels(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each refuel with the prior fuel level and the time since the previous refuel."""
    return fleet.detect_refuels(SILVER.read(spark, inputs))


def vehicle_utilisation(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each vehicle's loaded time and peak number of concurrent shipments."""
    return fleet.compute_utilisation(SILVER.read(spark, inputs))


def vehicle_driver_history(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each vehicle's driver assignments with their validity intervals."""
    return fleet.build_driver_history(SILVER.read(spark, inputs))


def fleet_pools(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the pools of drivers and vehicles connected by shared assignments."""
    return fleet.find_fleet_pools(SILVER.read(spark, inputs))


def lane_performance(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each lane's on-time rate, median delivery time and estimate error."""
    return network.compute_lane_performance(SILVER.read(spark, inputs))


def fastest_routes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the fastest route from each warehouse to every reachable destination."""
    return network.find_fastest_routes(SILVER.read(spark, inputs))


def knock_on_delays(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Trace each late delivery to the root of its delay chain."""
    return network.trace_delay_propagation(SILVER.read(spark, inputs))


def delivery_odds(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the probability of eventual delivery from each status."""
    return network.compute_delivery_probabilities(SILVER.read(spark, inputs))


def approx_telemetry_quantiles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the min, max and approximate quantiles of each warehouse's telemetry."""
    return sketches.estimate_telemetry_quantiles(SILVER.read(spark, inputs))


def approx_shipment_counts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Upsert daily summaries, then estimate distinct shipments per period from them alone."""
    table = sketches.summary_table(empty_lakehouse(spark))
    table.merge(sketches.build_daily_summaries(SILVER.read(spark, inputs)))
    return sketches.estimate_shipment_counts(table.read())


def approx_hot_keys(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the shipment, driver and vehicle ids that are hot keys in Bronze."""
    return sketches.find_hot_keys(BRONZE.read(spark, inputs))
