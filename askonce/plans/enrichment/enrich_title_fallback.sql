WITH votes AS (
    SELECT posting.title AS title, level AS agreed, count(*) AS agreeing,
           sum(count(*)) OVER (PARTITION BY posting.title) AS total
    FROM current_cache
    WHERE level BETWEEN 1 AND 7
    GROUP BY posting.title, level
),
consensus AS (SELECT * FROM votes WHERE total >= 3 AND 3 * agreeing > 2 * total)
SELECT seq,
       if(level <> 0, level, coalesce(agreed, 0)) AS seniority,
       CASE WHEN cached <> 0 THEN 'cache'
            WHEN level <> 0 THEN 'own'
            WHEN agreed IS NOT NULL THEN 'title'
            ELSE 'none' END AS origin
FROM probed LEFT JOIN consensus USING (title)
