WITH gaps AS (
    SELECT cache_key, produced_at,
           produced_at - lag(produced_at) OVER (PARTITION BY cache_key ORDER BY produced_at) AS gap
    FROM snapshot_probed
    WHERE level = 0
),
numbered AS (
    SELECT *,
           count(*) FILTER (gap > INTERVAL 60 SECOND) OVER (PARTITION BY cache_key ORDER BY produced_at)
               AS burst
    FROM gaps
)
SELECT cache_key, min(produced_at) AS started_at, max(produced_at) AS ended_at, count(*) AS misses
FROM numbered
GROUP BY cache_key, burst
HAVING misses > 1
