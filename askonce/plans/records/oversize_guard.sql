SELECT seq,
       coalesce(strlen(record_key), 0) + coalesce(length(hex(payload)) // 2, 0) AS record_bytes,
       record_bytes <= 1048576 AS accepted
FROM posting_feed
