"""Data sources and sinks: tables, topics, buckets and the persistent cache."""
