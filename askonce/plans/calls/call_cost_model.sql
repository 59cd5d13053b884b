WITH fitted AS (
    SELECT worker, len(requests) AS size, duration_ms,
           CASE WHEN min(size) OVER w < max(size) OVER w
                THEN regr_slope(duration_ms, size) OVER w END AS slope,
           avg(duration_ms) OVER w - coalesce(slope, 0) * avg(size) OVER w AS base
    FROM distinct_calls
    WHERE status = 'OK' AND duration_ms IS NOT NULL
    WINDOW w AS (PARTITION BY worker)
)
SELECT worker, count(*) AS calls, any_value(base) AS base_ms, any_value(slope) AS per_request_ms,
       sqrt(avg(pow(duration_ms - base - coalesce(slope, 0) * size, 2))) AS rmse_ms
FROM fitted
GROUP BY worker
