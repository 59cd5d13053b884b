WITH RECURSIVE traffic AS (
    SELECT unnest([1, 7, 14]) AS ttl_days, cache_key, produced_at, seq
    FROM keyed
    WHERE company IS NOT NULL AND title IS NOT NULL AND own = 0
),
lookups AS (
    SELECT ttl_days, cache_key, min(produced_at) AS asked_at,
           first(seq ORDER BY produced_at, seq) AS seq, false AS renewal
    FROM traffic
    GROUP BY ttl_days, cache_key
    UNION ALL
    SELECT ttl_days, cache_key, min(produced_at),
           first(traffic.seq ORDER BY produced_at, traffic.seq), true
    FROM lookups JOIN traffic USING (ttl_days, cache_key)
    WHERE produced_at >= asked_at + to_days(ttl_days)
    GROUP BY ttl_days, cache_key
)
SELECT ttl_days, produced_at::DATE AS posting_date,
       count(*) FILTER (NOT renewal) AS first_lookups,
       count(*) FILTER (renewal) AS renewals,
       count(*) FILTER (renewal IS NULL) AS hits
FROM traffic LEFT JOIN lookups USING (ttl_days, seq)
GROUP BY ALL
