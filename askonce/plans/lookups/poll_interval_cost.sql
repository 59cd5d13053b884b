WITH new_keys AS (
    SELECT min(epoch_us(produced_at)) AS seen, unnest([1, 10, 60, 600, 3600]) AS interval_seconds
    FROM keyed
    WHERE own = 0 AND company IS NOT NULL AND title IS NOT NULL
    GROUP BY cache_key
),
polls AS (
    SELECT interval_seconds, poll, count(*) AS keys, sum(poll - seen) AS waited
    FROM (
        SELECT *, interval_seconds * 1000000::BIGINT AS width, (seen // width + 1) * width AS poll
        FROM new_keys
    )
    GROUP BY ALL
)
SELECT interval_seconds, sum(keys)::BIGINT AS requests, sum(ceil(keys / 100))::BIGINT AS calls,
       max(keys) AS peak_requests, sum(waited) / requests / 1e6 AS mean_wait_seconds
FROM polls
GROUP BY interval_seconds
