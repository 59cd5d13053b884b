SELECT cache_key, request_id, answer AS seniority, answer = 0 AS failed FROM uncached_requests
