SELECT cache_key, if(answer = 0, 5, length(cache_key) % 4 + 1)::INTEGER AS attempts,
       answer AS seniority
FROM uncached_requests
