"""Availability, alert and support analytics for fleets of signage displays, on Apache Spark."""

__version__ = "0.1.0"
