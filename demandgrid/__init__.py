"""Spark jobs for travel-demand analytics and forecasting on a geohash grid."""

__version__ = "0.1.0"
