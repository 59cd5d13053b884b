SELECT seq, cache_key, cached IS NOT NULL AS matched, company, location, level AS seniority,
       if(cached IS NULL, scraped_on, NULL) AS scraped_on, title, url,
       if(cached IS NULL, uuid, NULL) AS uuid
FROM probed
