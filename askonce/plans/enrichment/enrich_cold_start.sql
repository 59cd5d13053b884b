WITH asked AS (
    SELECT *, min(seq) FILTER (askable AND own = 0) OVER (PARTITION BY cache_key) AS asker
    FROM keyed JOIN stand_in USING (cache_key)
),
runs AS (
    SELECT 1 AS run, seq, if(seq >= asker, answer, own) AS seniority,
           CASE WHEN seq = asker THEN 'lookup' WHEN seq > asker THEN 'hit' ELSE 'passthrough' END
               AS outcome
    FROM asked
    UNION ALL
    SELECT 2, seq, if(asker IS NULL, own, answer), if(asker IS NULL, 'passthrough', 'hit')
    FROM asked
)
SELECT * FROM runs WHERE seniority <> 0
