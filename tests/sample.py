"""Nineteen hand-written events covering every threshold, validation failure and redelivery case."""

from tests.builders import DAY, bronze_row, payload

_FIRST_SHIPMENT = {"shipment_id": "S1", "warehouse": "North"}
_SECOND_SHIPMENT = {
    "shipment_id": "S2",
    "warehouse": "East",
    "vehicle_id": "V2",
    "destination": "West",
}
_UNASSIGNED_SHIPMENT = {
    "shipment_id": "S3",
    "warehouse": None,
    "vehicle_id": None,
    "destination": None,
}


def _make_shipment_event(event_id, elapsed_minutes, status, temperature, speed, fuel):
    readings = {
        "temperature_c": temperature,
        "vehicle_speed_kmh": speed,
        "fuel_level_pct": fuel,
    }
    return payload(
        event_id,
        elapsed_minutes,
        status=status,
        elapsed_minutes=elapsed_minutes,
        **readings,
        **_FIRST_SHIPMENT
    )


EVENTS = [
    _make_shipment_event("e01", 0, "CREATED", 0.0, 0, 100),
    _make_shipment_event("e02", 30, "PICKED_UP", -0.01, 0, 15),
    _make_shipment_event("e03", 60, "IN_TRANSIT", 22.0, 100, 14),
    _make_shipment_event("e04", 120, "ARRIVED_AT_HUB", 22.01, 0, 0),
    _make_shipment_event("e05", 121, "OUT_FOR_DELIVERY", 10.0, 101, 50),
    _make_shipment_event("e06", 150, "DELIVERED", 5.0, 0, 99),
    _make_shipment_event("e06", 150, "DELIVERED", 5.0, 0, 40),
    _make_shipment_event("e07", 160, "DELIVERED", 5.0, 0, 30),
    payload(
        "e08",
        driver_id=None,
        event_time="2025-01-08T01:30:00+02:00",
        **_SECOND_SHIPMENT
    ),
    payload(
        "e09",
        2 * DAY - 15,
        driver_id="D2",
        status="LOST",
        elapsed_minutes=None,
        **_SECOND_SHIPMENT
    ),
    payload("e10", driver_id="D2", event_time="not-a-time", **_UNASSIGNED_SHIPMENT),
    payload(None),
    payload("e11", shipment_id=None),
    payload("e12", status=None),
    payload("e13", fuel_level_pct=101),
    payload("e14", fuel_level_pct=None),
    payload("e15", vehicle_speed_kmh=-1),
    payload("e16"),
    payload("e16", fuel_level_pct=-1),
]

BRONZE_ROWS = [bronze_row(offset, event) for offset, event in enumerate(EVENTS)]
