WITH loads AS (
    SELECT sent_at, len(requests) AS size,
           sum(len(requests)) OVER (ORDER BY epoch_us(sent_at) RANGE 59999999 PRECEDING) AS load
    FROM distinct_calls
)
SELECT sent_at::DATE AS call_date, sum(size)::BIGINT AS requests, max(load)::BIGINT AS peak_requests,
       first(sent_at ORDER BY load DESC, sent_at) AS peak_at
FROM loads
GROUP BY call_date
