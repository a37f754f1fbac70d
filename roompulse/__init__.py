"""Popularity and influence analytics for live-video sites, on PySpark."""

__version__ = "0.1.0"
