"""Market ticks, indicators, price-direction models and drift monitoring on Apache Spark."""

__version__ = "0.2.0"
