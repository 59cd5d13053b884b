WITH titles AS (
    SELECT level AS seniority, title, count(DISTINCT company) AS employers, count(*) AS postings
    FROM probed
    WHERE company IS NOT NULL AND title IS NOT NULL AND level BETWEEN 1 AND 7
    GROUP BY ALL
)
SELECT seniority, (row_number() OVER ranking)::INTEGER AS place, title, employers, postings
FROM titles
WINDOW ranking AS (PARTITION BY seniority ORDER BY employers DESC, postings DESC, title)
QUALIFY place <= 10
