"""Cohort analytics for structural variants on Apache Spark."""

__version__ = "0.2.0"
