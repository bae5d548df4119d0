"""Retail sales auditing, feature engineering and demand forecasting on Apache Spark."""

from demandcast.settings import Settings

__all__ = ["Settings"]
