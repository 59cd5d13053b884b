WITH memberships AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, sent_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start,
           status
    FROM distinct_calls
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS calls, count(*) FILTER (status <> 'OK') AS failed_calls
FROM memberships
GROUP BY window_start
HAVING failed_calls >= 2 AND 2 * failed_calls > calls
