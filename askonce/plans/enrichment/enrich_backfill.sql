SELECT seq, cache_key, company, location, level AS seniority, scraped_on, title, url, uuid, outcome
FROM enriched
WHERE level <> 0
