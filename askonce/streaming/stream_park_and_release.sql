SELECT parked.seq, parked.cache_key, good.seq AS release_seq, good.level AS seniority
FROM (SELECT * FROM arrival_probed WHERE level = 0) parked
ASOF LEFT JOIN (SELECT * FROM log_rows WHERE level <> 0) good
    ON parked.cache_key = good.cache_key AND parked.seq <= good.seq
