"""Trend analytics on Spark for periodic snapshots of ranked lists."""

__version__ = "0.1.0"
