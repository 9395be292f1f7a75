"""Batch and streaming Spark jobs for bike-share station feeds."""

__version__ = "0.1.0"
