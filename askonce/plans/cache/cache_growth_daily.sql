WITH moves AS (
    SELECT written_at::DATE AS log_date, level,
           lag(level) OVER (PARTITION BY cache_key ORDER BY seq) AS earlier
    FROM log_rows
),
days AS (
    SELECT log_date,
           count(level) FILTER (earlier IS NULL) AS inserts,
           count(level) FILTER (earlier IS NOT NULL) AS updates,
           count(earlier) FILTER (level IS NULL) AS deletes,
           count(*) FILTER (level IS NULL AND earlier IS NULL) AS idle_deletes
    FROM moves
    GROUP BY log_date
)
SELECT *, (sum(inserts - deletes) OVER (ORDER BY log_date))::BIGINT AS entries FROM days
