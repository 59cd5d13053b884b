SELECT seq, cache_key, own AS own_seniority, if(askable, 'lookup_failed', 'bad_request') AS reason
FROM enriched
WHERE level = 0
