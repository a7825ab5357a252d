"""Runnable jobs.  Each takes ``(spark, folder)``, where ``folder`` holds the
feed's tables as ``<name>.parquet``, plus keyword parameters with defaults,
and returns the result as a DataFrame."""
