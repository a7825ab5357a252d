"""Read-side plans over the stored reading table and the feed's inputs:
counts, slices, profiles, tenant statistics and ingest reports."""
