WITH grades AS (
    SELECT title, seniority AS grade
    FROM reviewed_titles
    WHERE seniority BETWEEN 1 AND 7
    GROUP BY title, seniority
    QUALIFY row_number() OVER (PARTITION BY title ORDER BY count(*) DESC, seniority) = 1
)
SELECT grade,
       count(*) AS entries,
       avg((level = grade)::INTEGER) AS exact_share,
       avg((level BETWEEN grade - 1 AND grade + 1)::INTEGER) AS within_one_share,
       avg(level::BIGINT - grade) AS mean_error
FROM current_cache JOIN grades ON posting.title = grades.title
WHERE level <> 0
GROUP BY grade
