WITH graded AS (
    SELECT produced_at::DATE AS posting_date, level AS seniority, seq
    FROM probed
    WHERE level BETWEEN 1 AND 7
),
dates AS (
    SELECT unnest(generate_series(min(posting_date), max(posting_date), INTERVAL 1 DAY))::DATE
               AS posting_date
    FROM graded
),
daily AS (
    SELECT posting_date, seniority, count(seq) AS postings,
           (sum(count(seq)) OVER (PARTITION BY seniority ORDER BY posting_date ROWS 6 PRECEDING))::BIGINT
               AS postings_7d
    FROM (SELECT posting_date, unnest([1, 2, 3, 4, 5, 6, 7]) AS seniority FROM dates)
    LEFT JOIN graded USING (posting_date, seniority)
    GROUP BY posting_date, seniority
)
SELECT *, postings_7d / nullif(sum(postings_7d) OVER (PARTITION BY posting_date), 0) AS share_7d
FROM daily
