SELECT trim(regexp_replace(lower(nfc_normalize(cache_key)), '[\p{Z}\t-\r\x85]+', ' ', 'g')) AS new_key,
       last(level ORDER BY level <> 0, seq) AS seniority,
       last(cache_key ORDER BY level <> 0, seq) AS source_key,
       count(*) AS merged_entries,
       count(DISTINCT nullif(level, 0)) > 1 AS conflict
FROM current_cache
GROUP BY new_key
