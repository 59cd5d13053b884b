SELECT seq, cache_key, level AS seniority, if(level = 0, 'jobs-call-api', 'jobs-default') AS branch
FROM snapshot_probed
