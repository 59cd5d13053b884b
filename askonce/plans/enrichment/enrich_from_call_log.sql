WITH recovered AS (
    SELECT cache_key, last(answer ORDER BY sent_at, call_id, request_no) AS answer
    FROM logged_requests
    WHERE answer <> 0
    GROUP BY cache_key
)
SELECT seq, cache_key, own AS seniority, 'own' AS origin FROM keyed WHERE own <> 0
UNION ALL
SELECT seq, cache_key, answer, 'call_log' FROM keyed JOIN recovered USING (cache_key) WHERE own = 0
