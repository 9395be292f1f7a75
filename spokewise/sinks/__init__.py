"""Fault-tolerant sinks that are safe to rerun and never overwrite existing files."""
