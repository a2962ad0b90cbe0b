"""restate: versioned ingestion, data rules and time-series tables on Apache Spark."""

__version__ = "0.1.0"
