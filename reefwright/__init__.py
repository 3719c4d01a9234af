"""Reef heat-stress monitoring and restoration budgeting on Apache Spark."""

__version__ = "0.1.0"
