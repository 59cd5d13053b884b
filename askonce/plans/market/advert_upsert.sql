SELECT url, seq AS last_seq, company, title, location, level AS seniority,
       min(produced_at) OVER advert AS first_seen, produced_at AS last_seen,
       count(*) OVER advert AS sightings
FROM snapshot_probed
WHERE level <> 0 AND url <> ''
WINDOW advert AS (PARTITION BY url)
QUALIFY row_number() OVER (PARTITION BY url ORDER BY produced_at DESC, seq DESC) = 1
