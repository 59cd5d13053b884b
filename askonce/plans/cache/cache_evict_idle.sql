SELECT cache_key, seniority, written_at, max(produced_at) AS last_used
FROM cache_snapshot LEFT JOIN keyed USING (cache_key)
GROUP BY ALL
HAVING greatest(last_used, written_at) < (
    SELECT produced_at::DATE - 14 FROM postings WHERE produced_at IS NOT NULL
    QUALIFY row_number() OVER (ORDER BY produced_at DESC)
        = least(count(*) OVER (), count(*) OVER () // 100 + 2)
)
