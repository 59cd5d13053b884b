SELECT produced_at::DATE AS export_date, seq, cache_key, company, location, level AS seniority,
       scraped_on, title, url, uuid
FROM probed
WHERE level <> 0
