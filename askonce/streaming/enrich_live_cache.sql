WITH asked AS (
    SELECT *,
           min(seq) FILTER (askable AND level = 0) OVER (PARTITION BY cache_key, entry_seq) AS asker
    FROM arrival_probed JOIN stand_in USING (cache_key)
)
SELECT seq, cache_key, if(seq >= asker, answer, level) AS seniority,
       CASE WHEN seq = asker THEN 'lookup'
            WHEN seq > asker OR cached IS NOT NULL THEN 'hit'
            ELSE 'passthrough' END AS outcome
FROM asked
WHERE seniority <> 0
