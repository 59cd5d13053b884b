WITH changes AS (
    SELECT *, level IS DISTINCT FROM lag(level) OVER (PARTITION BY cache_key ORDER BY seq) AS changed
    FROM log_rows
),
numbered AS (
    SELECT *, count(*) FILTER (changed) OVER key_order AS stretch, lead(seq) OVER key_order AS next_seq
    FROM changes
    WINDOW key_order AS (PARTITION BY cache_key ORDER BY seq)
)
SELECT cache_key,
       (row_number() OVER (PARTITION BY cache_key ORDER BY stretch))::INTEGER AS version,
       level AS seniority,
       min(seq) AS from_seq,
       last(next_seq ORDER BY seq) AS to_seq,
       count(*) AS writes
FROM numbered
WHERE level IS NOT NULL
GROUP BY cache_key, stretch, level
