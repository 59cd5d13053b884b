WITH answers AS (SELECT call_id, count(*) AS n FROM logged_requests WHERE answer <> 0 GROUP BY call_id)
SELECT date_trunc('hour', sent_at) AS hour_start, worker,
       count(*) AS calls,
       count(*) FILTER (status <> 'OK') AS failed_calls,
       sum(len(requests))::BIGINT AS requests,
       coalesce(sum(n), 0)::BIGINT AS answered,
       sum(duration_ms)::BIGINT AS total_ms
FROM distinct_calls LEFT JOIN answers USING (call_id)
GROUP BY hour_start, worker
