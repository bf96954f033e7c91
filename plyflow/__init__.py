"""Batch and streaming analytics for chess game feeds on Apache Spark."""

__version__ = "0.1.0"
