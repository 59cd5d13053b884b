WITH ordered AS (
    SELECT cache_key, sent_at,
           min(sent_at) FILTER (answer <> 0) OVER (
               PARTITION BY cache_key ORDER BY sent_at, call_id, request_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS answered_at
    FROM logged_requests
)
SELECT cache_key, count(*) AS requests, min(answered_at) AS first_answered_at,
       count(answered_at) AS redundant,
       count(*) FILTER (sent_at <= answered_at + INTERVAL 1 SECOND) AS racing
FROM ordered
GROUP BY cache_key
HAVING redundant > 0
