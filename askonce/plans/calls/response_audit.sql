WITH ids AS (
    SELECT call_id, worker, unnest(requests).uuid AS id, true AS asked
    FROM distinct_calls WHERE status = 'OK'
    UNION ALL
    SELECT call_id, worker, unnest(responses).uuid, false
    FROM distinct_calls WHERE status = 'OK'
),
uses AS (
    SELECT call_id, worker, id, count(*) FILTER (asked) AS sent, count(*) FILTER (NOT asked) AS given
    FROM ids
    GROUP BY ALL
)
SELECT call_id, worker,
       sum(if(id IS NULL OR given = 0, sent, 0))::INTEGER AS unanswered,
       sum(if(id IS NULL OR sent = 0, given, 0))::INTEGER AS stray,
       sum(if(id IS NULL, 0, greatest(sent - 1, 0)))::INTEGER AS repeated_requests,
       sum(if(id IS NULL, 0, greatest(given - 1, 0)))::INTEGER AS repeated_responses
FROM uses
GROUP BY call_id, worker
HAVING unanswered + stray + repeated_requests + repeated_responses > 0
