SELECT min(seq) AS seq, arg_min(produced_at, seq) AS produced_at,
       company, location, own AS seniority, scraped_on, title, url, uuid
FROM keyed
GROUP BY ALL
