"""PySpark medallion pipeline for retail order event analytics: landing, Bronze, Silver, Gold."""

__version__ = "2.0.0"
