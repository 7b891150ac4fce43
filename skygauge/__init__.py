"""Weather telemetry on Spark: ingestion, storage, search, warehouse loads and models."""

__version__ = "0.1.0"
