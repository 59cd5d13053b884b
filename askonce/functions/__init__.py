"""Column expressions for cache keys, request ids, text normalization and timestamp arithmetic."""
