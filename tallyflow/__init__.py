"""Clickstream, meter telemetry and text corpus jobs for Apache Spark."""

__version__ = "0.1.0"
