SELECT cache_key, seq, request_id, company, title
FROM snapshot_probed
WHERE askable AND level = 0
QUALIFY seq = min(seq) OVER (PARTITION BY cache_key)
