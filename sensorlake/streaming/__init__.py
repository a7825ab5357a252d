"""Structured Streaming jobs: the topic and the export-file folder streamed
into the stored reading table, live hourly counts and ingest throughput."""
