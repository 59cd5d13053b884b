WITH compared AS (
    SELECT cache_key, sent_at, answer,
           lag(answer) OVER (PARTITION BY cache_key ORDER BY sent_at, call_id, request_no) AS earlier
    FROM logged_requests
    WHERE answer <> 0
)
SELECT sent_at::DATE AS call_date,
       count(*) AS comparisons,
       count(*) FILTER (answer > earlier) AS raised,
       count(*) FILTER (answer < earlier) AS lowered,
       count(DISTINCT cache_key) AS keys_compared,
       count(DISTINCT cache_key) FILTER (answer <> earlier) AS keys_changed,
       keys_changed / keys_compared AS drift
FROM compared
WHERE earlier IS NOT NULL
GROUP BY call_date
