SELECT cache_key, own AS seniority, count(*) AS agreeing,
       (sum(count(*)) OVER (PARTITION BY cache_key))::BIGINT AS votes
FROM probed
WHERE company IS NOT NULL AND title IS NOT NULL AND own BETWEEN 1 AND 7 AND coalesce(cached, 0) = 0
GROUP BY cache_key, own
QUALIFY 2 * agreeing > votes
