WITH since_delete AS (
    SELECT * FROM log_rows
    QUALIFY count(*) FILTER (level IS NULL) OVER (PARTITION BY cache_key ORDER BY seq DESC) = 0
),
good AS (
    SELECT cache_key, arg_max(level, seq) AS seniority, max(seq) AS good_seq
    FROM since_delete
    WHERE level <> 0
    GROUP BY cache_key
)
SELECT cache_key, seniority, good_seq, count(*) AS zero_writes
FROM good JOIN since_delete USING (cache_key)
WHERE seq > good_seq
GROUP BY ALL
