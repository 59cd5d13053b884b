WITH bad_hours AS (
    SELECT date_trunc('hour', sent_at) AS hour_start,
           hour_start - to_hours(row_number() OVER (ORDER BY hour_start)) AS outage
    FROM distinct_calls
    GROUP BY hour_start
    HAVING 2 * count(*) FILTER (status <> 'OK') > count(*)
)
SELECT min(hour_start) AS started_at,
       max(hour_start) + INTERVAL 1 HOUR AS ended_at,
       count(DISTINCT call_id) AS calls,
       count(DISTINCT call_id) FILTER (status <> 'OK') AS failed_calls,
       count(DISTINCT cache_key) FILTER (status <> 'OK') AS keys_hit
FROM distinct_calls
JOIN bad_hours ON date_trunc('hour', sent_at) = hour_start
LEFT JOIN (SELECT call_id, cache_key FROM logged_requests) USING (call_id)
GROUP BY outage
