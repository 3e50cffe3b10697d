"""Larder: staple-food prices, basket costs and inflation on Apache Spark."""

__version__ = "0.1.0"
