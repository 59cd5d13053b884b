SELECT cache_key, seq AS first_seq, request_id, company, title,
       count(*) OVER (PARTITION BY cache_key) AS waiting
FROM probed
WHERE level = 0
QUALIFY seq = min(seq) FILTER (askable) OVER (PARTITION BY cache_key)
