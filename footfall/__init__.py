"""Footfall: batch and streaming analytics for web access logs, on PySpark."""

__version__ = "0.1.0"
