SELECT company,
       count(*) AS postings,
       count(*) FILTER (level BETWEEN 1 AND 7) AS graded,
       count(*) FILTER (level IN (1, 2)) AS junior,
       count(*) FILTER (level IN (3, 4)) AS middle,
       count(*) FILTER (level IN (5, 6, 7)) AS senior,
       avg(level) FILTER (level BETWEEN 1 AND 7) AS mean_level,
       (list(level ORDER BY level) FILTER (level BETWEEN 1 AND 7))[(graded + 1) // 2] AS median_level
FROM probed
WHERE company IS NOT NULL
GROUP BY company
