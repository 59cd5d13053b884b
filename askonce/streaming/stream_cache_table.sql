SELECT cache_key, seq, level IS NULL AS deleted, level AS seniority FROM last_log_rows
