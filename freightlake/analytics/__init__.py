"""Shipment, warehouse, fleet and network reports built on the Silver layer."""
