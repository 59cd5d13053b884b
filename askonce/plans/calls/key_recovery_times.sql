WITH numbered AS (
    SELECT cache_key, sent_at, answer,
           count(*) FILTER (answer <> 0) OVER (
               PARTITION BY cache_key ORDER BY sent_at, call_id, request_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS answers_before
    FROM logged_requests
)
SELECT cache_key,
       (row_number() OVER (PARTITION BY cache_key ORDER BY answers_before))::INTEGER AS episode,
       min(sent_at) AS failed_at,
       count(*) FILTER (answer = 0) AS attempts,
       min(sent_at) FILTER (answer <> 0) AS recovered_at,
       epoch_us(recovered_at) - epoch_us(failed_at) AS wait_us
FROM numbered
GROUP BY cache_key, answers_before
HAVING attempts > 0
