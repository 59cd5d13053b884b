SELECT date_trunc('hour', produced_at) AS hour_start,
       count(*) AS postings,
       count(*) FILTER (cached <> 0) AS hits,
       count(*) FILTER (cached IS NULL AND own <> 0) AS passthroughs,
       count(*) FILTER (level = 0) AS misses,
       hits / count(*) AS hit_rate
FROM snapshot_probed
GROUP BY hour_start
