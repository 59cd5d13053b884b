SELECT cache_key,
       seniority AS old_seniority,
       if(seq IS NULL, seniority, level) AS new_seniority,
       CASE WHEN old_seniority IS NULL THEN 'insert'
            WHEN new_seniority IS NULL THEN 'delete'
            WHEN old_seniority = new_seniority THEN 'unchanged'
            ELSE 'update' END AS action
FROM cache_snapshot FULL JOIN last_log_rows USING (cache_key)
WHERE seniority IS NOT NULL OR level IS NOT NULL
