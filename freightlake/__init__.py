"""Shipment-event analytics on Spark, from the message topic to published KPIs."""

__version__ = "0.1.0"
