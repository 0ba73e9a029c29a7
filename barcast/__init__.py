"""Market indicators, per-ticker price models and next-day forecasts on Apache Spark."""

__version__ = "0.1.0"
