SELECT own AS own_seniority, cached AS cached_seniority, count(*) AS postings,
       count(DISTINCT cache_key) AS distinct_keys,
       count(*) / sum(count(*)) OVER (PARTITION BY own) AS share
FROM probed
WHERE own <> 0 AND cached IS NOT NULL
GROUP BY own, cached
