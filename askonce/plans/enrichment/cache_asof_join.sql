SELECT seq, cache_key, if(cached IS NULL, NULL, entry_seq) AS entry_seq, level AS seniority
FROM arrival_probed
