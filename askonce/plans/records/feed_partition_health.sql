WITH lags AS (
    SELECT feed_partition,
           epoch_us(max(produced_at) OVER (PARTITION BY feed_partition ORDER BY seq))
               - epoch_us(produced_at) AS late_us
    FROM posting_feed
),
top_keys AS (
    SELECT feed_partition, record_key, count(*) AS n
    FROM posting_feed
    WHERE record_key IS NOT NULL
    GROUP BY feed_partition, record_key
    QUALIFY row_number() OVER (PARTITION BY feed_partition ORDER BY n DESC, record_key) = 1
)
SELECT feed_partition,
       count(*) AS records,
       count(*) / avg(count(*)) OVER () AS load_factor,
       any_value(record_key) AS top_key,
       coalesce(any_value(n), 0) AS top_key_records,
       count(*) FILTER (late_us > 60000000) AS late_records,
       max(late_us) AS max_late_us
FROM lags LEFT JOIN top_keys USING (feed_partition)
GROUP BY feed_partition
