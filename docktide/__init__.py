"""Docktide: an Apache Spark pipeline that turns raw bike-share feed snapshots into forecasts."""

__version__ = "0.1.0"
