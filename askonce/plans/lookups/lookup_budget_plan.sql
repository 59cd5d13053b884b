WITH candidates AS (
    SELECT cache_key, count(*) AS waiting
    FROM probed
    WHERE level = 0
    GROUP BY cache_key
    HAVING bool_or(askable)
)
SELECT (row_number() OVER ranking)::INTEGER AS priority, cache_key, waiting,
       (sum(waiting) OVER ranking)::BIGINT AS released,
       released / (SELECT count(*) FROM probed WHERE level = 0) AS released_share
FROM candidates
WINDOW ranking AS (ORDER BY waiting DESC, cache_key)
QUALIFY priority <= 1000
