WITH lost AS (
    SELECT *, min(seq) FILTER (askable AND level = 0) OVER (PARTITION BY cache_key) AS asker
    FROM probed JOIN stand_in USING (cache_key)
    WHERE seq NOT IN (SELECT posting_seq FROM output_receipts WHERE status = 'ok')
)
SELECT seq, cache_key, if(seq >= asker, answer, level) AS seniority,
       CASE WHEN seq = asker THEN 'lookup'
            WHEN seq > asker OR cached IS NOT NULL THEN 'hit'
            ELSE 'passthrough' END AS outcome
FROM lost
WHERE seniority <> 0
