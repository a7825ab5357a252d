"""Sensor readings on Spark: ingest export files and a keyed topic into a
table partitioned by sensor type and day, and answer counts, slices and
statistics over it with the DataFrame, SQL and Structured Streaming APIs."""

__version__ = "0.1.0"
