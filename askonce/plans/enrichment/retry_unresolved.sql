WITH key_days AS (
    SELECT cache_key, produced_at::DATE AS run_date, bool_or(level = 0) AS misses
    FROM snapshot_probed
    WHERE askable
    GROUP BY ALL
),
chances AS (
    SELECT *, if((length(cache_key) + day(run_date)) % 3 = 0, 0, 1 + length(cache_key) % 7) AS answer
    FROM key_days
    QUALIFY run_date >= min(run_date) FILTER (misses) OVER (PARTITION BY cache_key)
)
SELECT run_date, cache_key,
       (row_number() OVER (PARTITION BY cache_key ORDER BY run_date))::INTEGER AS attempt,
       answer::INTEGER AS seniority
FROM chances
QUALIFY sum(answer) OVER (PARTITION BY cache_key ORDER BY run_date) = answer
