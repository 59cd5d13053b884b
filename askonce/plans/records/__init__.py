"""Record ingestion and export: serialization, size limits, file handling and data quality."""
