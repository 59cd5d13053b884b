WITH asked AS (
    SELECT cache_key, answer, min(seq) AS asked_seq
    FROM snapshot_probed JOIN stand_in USING (cache_key)
    WHERE askable AND level = 0
    GROUP BY ALL
)
SELECT cache_key,
       coalesce(answer, stored.seniority) AS seniority,
       CASE WHEN answer IS NULL THEN 'kept'
            WHEN stored.seniority IS NULL THEN 'inserted'
            ELSE 'retried' END AS origin,
       asked_seq
FROM cache_snapshot stored FULL JOIN asked USING (cache_key)
