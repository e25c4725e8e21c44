"""Card-fraud detection on Spark: random forest training, CDC stream scoring, storage, alerting and monitoring."""

__version__ = "0.1.0"
