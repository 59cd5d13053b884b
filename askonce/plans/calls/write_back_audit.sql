SELECT call_id, request_no, sent_at, cache_key, answer AS seniority
FROM logged_requests asked
WHERE answer <> 0
  AND NOT EXISTS (
      SELECT 1 FROM log_rows
      WHERE log_rows.cache_key = asked.cache_key
        AND level = answer
        AND written_at BETWEEN sent_at AND sent_at + INTERVAL 60 SECOND
  )
