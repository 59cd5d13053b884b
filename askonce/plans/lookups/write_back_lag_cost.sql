WITH aged AS (
    SELECT cache_key,
           epoch_us(produced_at) - min(epoch_us(produced_at)) OVER (PARTITION BY cache_key) AS age
    FROM keyed
    WHERE own = 0 AND company IS NOT NULL AND title IS NOT NULL
),
asked AS (
    SELECT lag_seconds, cache_key, count(*) AS times
    FROM aged JOIN unnest([1, 10, 60, 600, 3600]) lags(lag_seconds) ON age < lag_seconds * 1e6
    GROUP BY ALL
)
SELECT lag_seconds, sum(times)::BIGINT AS requests, requests - count(*) AS wasted,
       count(*) FILTER (times > 1) AS keys_affected, wasted / requests AS wasted_share
FROM asked
GROUP BY lag_seconds
