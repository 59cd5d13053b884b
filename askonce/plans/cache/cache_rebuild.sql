SELECT cache_key, seq, written_at, posting.company, posting.location, level AS seniority,
       posting.scraped_on, posting.title, posting.url, posting.uuid
FROM current_cache
