SELECT produced_at::DATE AS posting_date,
       count(*) AS postings,
       count(*) FILTER (level <> 0 AND outcome = 'hit') AS hits,
       count(*) FILTER (level <> 0 AND outcome = 'lookup') AS lookups,
       count(*) FILTER (level <> 0 AND outcome = 'passthrough') AS passthroughs,
       count(*) FILTER (level = 0) AS unresolved,
       hits / count(*) AS hit_rate
FROM enriched
GROUP BY posting_date
