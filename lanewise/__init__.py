"""Lanewise: traffic and emission analytics for vehicle telemetry, on Apache Spark."""

__version__ = "0.1.0"
