SELECT call_id, request_no, request.uuid AS request_id, cache_key, answer AS seniority,
       CASE WHEN status <> 'OK' THEN 'call_failed'
            WHEN response IS NULL THEN 'no_response'
            WHEN answer = 0 THEN 'unknown'
            ELSE 'answered' END AS outcome
FROM logged_requests
