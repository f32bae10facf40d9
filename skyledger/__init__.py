"""Collect, store, validate and analyse weather observations with Spark."""

__version__ = "0.1.0"
