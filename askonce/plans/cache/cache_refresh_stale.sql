SELECT cache_key,
       seniority AS old_seniority,
       if(answer = 0, seniority, answer) AS new_seniority,
       CASE WHEN answer = 0 THEN 'failed' WHEN answer = seniority THEN 'confirmed' ELSE 'changed' END
           AS result
FROM cache_snapshot JOIN first_requests USING (cache_key)
WHERE written_at + INTERVAL 30 DAY < (SELECT max(written_at) FROM cache_snapshot)
