"""Hourly demand forecasting per zone on Spark: features, training, scoring, monitoring, retraining."""

__version__ = "0.1.0"
