"""Business rules for event validation, shipment progress and risk classification."""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, col, lit

from freightlake.functions.labels import first_matching_label
from freightlake.schema import DELIVERED, STAGES

# The values of the risk columns.
NORMAL = "NORMAL"
LOW_FUEL = "LOW_FUEL"
HIGH_SPEED = "HIGH_SPEED"
COLD_RISK = "COLD_RISK"
HEAT_RISK = "HEAT_RISK"


@dataclass(frozen=True)
class RiskLimits:
    """Thresholds for flagging an event as at risk. A reading equal to a threshold is normal."""

    min_fuel_pct: int = 15
    max_speed_kmh: int = 100
    min_temperature_c: float = 0.0
    max_temperature_c: float = 22.0

    def fuel_risk(self) -> Column:
        """Classify the fuel level as ``LOW_FUEL`` or ``NORMAL``."""
        return first_matching_label(
            {LOW_FUEL: col("fuel_level_pct") < self.min_fuel_pct}, NORMAL
        )

    def speed_risk(self) -> Column:
        """Classify the vehicle speed as ``HIGH_SPEED`` or ``NORMAL``."""
        return first_matching_label(
            {HIGH_SPEED: col("vehicle_speed_kmh") > self.max_speed_kmh}, NORMAL
        )

    def temperature_risk(self) -> Column:
        """Classify the temperature as ``COLD_RISK``, ``HEAT_RISK`` or ``NORMAL``.

        A null reading is ``NORMAL``; NaN is ``HEAT_RISK``.
        """
        temperature = col("temperature_c")
        risks = {
            COLD_RISK: temperature < self.min_temperature_c,
            HEAT_RISK: temperature > self.max_temperature_c,
        }
        return first_matching_label(risks, NORMAL)


DEFAULT_LIMITS = RiskLimits()


def in_range(column: str, low: float, high: float | None = None) -> Column:
    """Return whether a value is non-null and within inclusive bounds. Never returns null."""
    value = col(column)
    in_bounds = value >= low if high is None else value.between(low, high)
    return value.isNotNull() & in_bounds


def validation_failures() -> dict[str, Column]:
    """Return Silver's rejection conditions, keyed by reason. Empty strings are valid."""
    return {
        "no_event_id": col("event_id").isNull(),
        "no_shipment_id": col("shipment_id").isNull(),
        "no_status": col("status").isNull(),
        "bad_fuel": ~in_range("fuel_level_pct", 0, 100),
        "bad_speed": ~in_range("vehicle_speed_kmh", 0),
    }


def is_valid() -> Column:
    """Return whether an event passes every validation rule. Never returns null."""
    return ~reduce(or_, validation_failures().values())


def stage_number() -> Column:
    """Map the event's status to its stage number from 1 to 6, or 0 for any other status."""
    return coalesce(array_position(lit(list(STAGES)), col("status")), lit(0)).cast(
        "int"
    )


def is_delayed() -> Column:
    """Return whether the elapsed time exceeds the delivery estimate, or null if either is null."""
    return col("elapsed_minutes") > col("estimated_delivery_minutes")


def is_delivery() -> Column:
    """Return whether the event reports a delivery."""
    return col("status") == DELIVERED


def is_in_progress(last_created_at: Column, last_delivered_at: Column) -> Column:
    """Return whether a shipment ID is active: never delivered, or recreated after delivery."""
    return coalesce(last_created_at > last_delivered_at, last_delivered_at.isNull())
