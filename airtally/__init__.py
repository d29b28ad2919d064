"""Spark jobs that store, validate and analyse snapshots of live air traffic."""

__version__ = "0.1.0"
